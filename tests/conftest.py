import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

AS_OF = "2026-05-02"
os.environ["WARDLINE_REPORT_DAY"] = AS_OF  # the extracts end around this day


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("wardline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def data_dir(scale: str) -> str:
    """Folder of one extract under TEST_DATA_DIR (which must be set)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return os.path.join(root, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def canon(rows):
    """Rows as sorted tuples of plain values, for order-free comparison."""
    out = []
    for r in rows:
        vals = []
        for v in (r.values() if isinstance(r, dict) else r):
            if v is None or isinstance(v, (bool, int, float)):
                vals.append(v)
            elif isinstance(v, (list, tuple)):
                vals.append(repr([tuple(x) if isinstance(x, (list, tuple)) else x for x in v]))
            else:
                vals.append(str(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)
