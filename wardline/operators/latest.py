"""Top-1 per key and global ordinals without gathering a key's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` values for each ``keys`` value.

    Written as an aggregate (``max_by`` on a struct of the order columns), so
    each task keeps one candidate per key before the shuffle instead of
    sorting all of a key's rows.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    rank = F.struct(*[F.col(c) for c in order])
    top = df.groupBy(*keys).agg(F.max_by(row, rank).alias("_row"))
    return top.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def ordinal(df: DataFrame, group: str, within: Sequence[str], name: str = "ordinal") -> DataFrame:
    """Number rows 1..n in the order (``group``, ``within``...) across the whole frame.

    Rows are counted per ``group`` value, the counts turned into offsets over
    one row per group, and rows numbered inside their group.  No task ever
    holds more than one group's rows or one row per group.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(group, (F.sum("_n").over(Window.orderBy(group)) - F.col("_n")).alias("_offset"))
    inner = F.row_number().over(Window.partitionBy(group).orderBy(*within))
    numbered = df.withColumn("_inner", inner)
    return numbered.join(offsets, group).withColumn(name, F.col("_offset") + F.col("_inner")).drop("_offset", "_inner")
