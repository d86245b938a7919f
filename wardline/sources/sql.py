"""Replace a report's query with user SQL over the source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], statements: Sequence[str],
            params: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``statements`` in order over ``tables`` (registered as temporary views).

    Statements may use named parameters (``:as_of``).  The result is the last
    statement that returns columns; an empty script, or one where no
    statement returns columns, is an error.
    """
    if not statements:
        raise ValueError("no SQL statements to run")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result = None
    for stmt in statements:
        df = spark.sql(stmt, args=dict(params or {})) if params else spark.sql(stmt)
        if df.columns:
            result = df
    if result is None:
        raise ValueError("no statement returned a result set")
    return result
