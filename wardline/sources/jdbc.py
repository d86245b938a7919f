"""Load the site's tables from MySQL, MariaDB or PostgreSQL in parallel slices.

Each table is read by ``numPartitions`` concurrent queries split on a numeric
or date column between its bounds, so a large table streams from the
database in slices instead of through one connection.  Filters and column
selections applied afterwards are pushed into the database's queries.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.schemas import TABLES

# Database kinds accepted (after trimming and lower-casing) and the driver,
# URL scheme and default port of each.
KINDS = {
    "mysql": ("com.mysql.cj.jdbc.Driver", "mysql", 3306),
    "mariadb": ("org.mariadb.jdbc.Driver", "mariadb", 3306),
    "postgres": ("org.postgresql.Driver", "postgresql", 5432),
    "postgresql": ("org.postgresql.Driver", "postgresql", 5432),
}

# Column each large table is sliced on.
SLICE_COLUMNS = {
    "ovst": "vstdate",
    "opitemrece": "vstdate",
    "ovstdiag": "ovst_diag_id",
    "doctor_operation": "doctor_operation_id",
}


@dataclass
class JdbcSource:
    """Connection settings of a site database."""

    kind: str = "mysql"
    host: str = "localhost"
    database: str = ""
    user: str = ""
    password: str = ""
    port: int | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def resolved_kind(self) -> str:
        k = (self.kind or "mysql").strip().lower()
        if k not in KINDS:
            raise ValueError(f"unsupported database type {self.kind!r}; use one of {sorted(KINDS)}")
        return k

    def url(self) -> str:
        driver, scheme, default_port = KINDS[self.resolved_kind()]
        port = self.port or default_port
        url = f"jdbc:{scheme}://{self.host}:{port}/{self.database}"
        if scheme in ("mysql", "mariadb"):
            url += "?characterEncoding=UTF-8"
        return url

    def options(self) -> dict[str, str]:
        driver, _, _ = KINDS[self.resolved_kind()]
        opts = {"url": self.url(), "driver": driver, "user": self.user, "password": self.password,
                "fetchsize": "10000"}
        opts.update(self.properties)
        return opts


def read_jdbc(spark: SparkSession, source: JdbcSource, table: str, slice_column: str | None = None,
              num_partitions: int = 16, bounds: tuple | None = None) -> DataFrame:
    """One table, sliced on ``slice_column`` into ``num_partitions`` parallel reads.

    Bounds default to the column's minimum and maximum, fetched with one
    small aggregate query.  Rows outside the bounds still land in the first
    or last slice; the bounds only shape the split.
    """
    reader = spark.read.format("jdbc").options(**source.options())
    if slice_column is None:
        return reader.option("dbtable", table).load()
    if bounds is None:
        b = reader.option("query", f"SELECT MIN({slice_column}) AS lo, MAX({slice_column}) AS hi FROM {table}") \
            .load().first()
        bounds = (b["lo"], b["hi"])
    lo, hi = bounds
    if lo is None:
        return reader.option("dbtable", table).load()
    return (reader.option("dbtable", table).option("partitionColumn", slice_column)
            .option("lowerBound", str(lo)).option("upperBound", str(hi))
            .option("numPartitions", str(num_partitions)).load())


def load_tables_jdbc(spark: SparkSession, source: JdbcSource, names: Iterable[str] | None = None,
                     num_partitions: int = 16) -> dict[str, DataFrame]:
    """The named tables, cast to the declared schemas so codes stay text."""
    out = {}
    for name in (list(names) if names is not None else list(TABLES)):
        df = read_jdbc(spark, source, name, SLICE_COLUMNS.get(name), num_partitions)
        schema = TABLES[name]
        out[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return out
