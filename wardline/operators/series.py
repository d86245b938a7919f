"""Daily series: date spines, zero filling and distinct counts per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import DateLike, to_pydate


def date_spine(spark: SparkSession, start: DateLike, end: DateLike, name: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    first, last = to_pydate(start), to_pydate(end)
    if first > last:
        raise ValueError(f"date spine start {first} is after its end {last}")
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name))


def fill_days(spine: DataFrame, counts: DataFrame, day: str, values: Sequence[str],
              fill: int = 0) -> DataFrame:
    """Left-join per-day counts onto a spine; days without a count get ``fill``."""
    joined = spine.join(counts, day, "left")
    return joined.select(day, *[F.coalesce(F.col(v), F.lit(fill).cast("long")).alias(v) for v in values])


def daily_distinct(df: DataFrame, day: str, entity: str, event: str | None = None) -> DataFrame:
    """Exact distinct ``entity`` per ``day`` (and distinct ``event``s when given).

    Rows are first reduced to one per (day, entity) with partial aggregation,
    then counted per day, so a busy day is summed from pre-aggregated parts.
    """
    if event is None:
        per_entity = df.where(F.col(entity).isNotNull()).select(day, entity).distinct()
        return per_entity.groupBy(day).agg(F.count(F.lit(1)).alias("patients"))
    per_entity = (df.where(F.col(entity).isNotNull())
                  .groupBy(day, entity).agg(F.count_distinct(event).alias("_events")))
    return per_entity.groupBy(day).agg(F.count(F.lit(1)).alias("patients"),
                                       F.sum("_events").cast("long").alias("visits"))
