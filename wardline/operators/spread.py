"""Shuffles whose tasks keep their size however many rows there are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

TASK_ROWS = 1_000_000


def together(df: DataFrame, keys: Sequence[str], rows: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` with equal ``keys`` in one partition, and so many partitions that each gets about ``task_rows`` rows.

    ``rows`` says how many there are at most.  Where the session's number of shuffle partitions is
    enough, the planner may merge small ones.
    """
    parts = -(-rows // task_rows)
    if parts <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)
    return df.repartition(parts, *keys)
