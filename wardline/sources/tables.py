"""Read the site's tables from Parquet with declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardline.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with a declared schema.

    Declaring the schema skips inference and keeps codes as text.  Callers
    select and filter afterwards; Catalyst pushes both into the scan.
    """
    return spark.read.schema(schema).parquet(location)


def load_tables(
    spark: SparkSession, tables_dir: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Load the named tables (all known tables by default) from ``tables_dir``."""
    chosen = list(names) if names is not None else list(TABLES)
    return {name: read_table(spark, table_path(tables_dir, name), TABLES[name]) for name in chosen}
