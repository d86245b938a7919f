"""Gap-bounded as-of joins within an entity's history.

``prior_in_band`` finds, for each event, the same entity's latest event at
least ``min_gap`` and at most ``max_gap`` days earlier.  Events nearer than
``min_gap`` are skipped rather than blocking, and older matches are never
tried once the latest one is out of band.

The plan never pairs events.  Events are first reduced to one candidate per
entity and day (the greatest tie-break wins), in the one shuffle that also
serves the window; a window over those entity-days then carries the latest day at
least ``min_gap`` back, which Spark computes in one pass over a growing frame.
An entity's window partition is bounded by the days in its history, not by
its number of events; these pass through the aggregate one by one.  The prior
found for each day is joined back to the events of that day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prior_in_band(candidates: DataFrame, by: Sequence[str], time: str, order: str,
                  carry: Sequence[str] = (), min_gap: int = 20, max_gap: int = 100,
                  queries: DataFrame | None = None, queries_in_candidates: bool = False,
                  prefix: str = "prev_") -> DataFrame:
    """Attach each query event's prior candidate inside the day band.

    ``candidates`` and ``queries`` hold ``by`` keys and a date column ``time``;
    queries default to the candidates themselves.  Among candidates of the
    same entity dated ``min_gap`` to ``max_gap`` days (inclusive) before a
    query, the latest wins, ties going to the greatest ``order`` value.
    Adds ``prefix + order``, ``prefix + time``, ``prefix + c`` for each
    ``carry`` column and ``gap_days``; all NULL when no candidate is in band.
    Set ``queries_in_candidates`` when every query's (entity, day) already has
    a candidate, which saves merging the query days into the window input.
    """
    if not 0 <= min_gap <= max_gap:
        raise ValueError("need 0 <= min_gap <= max_gap")
    by = list(by)
    target = candidates if queries is None else queries
    payload = F.struct(F.col(order).alias("o"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])
    # Dealt by entity, the events need no second shuffle for the window.
    best = (candidates.where(F.col(time).isNotNull()).repartition(*by)
            .groupBy(*by, time).agg(F.max_by(payload, F.col(order)).alias("_best")))
    if queries is not None and not queries_in_candidates:
        query_days = (queries.where(F.col(time).isNotNull()).select(*by, time).distinct()
                      .withColumn("_best", F.lit(None).cast(best.schema["_best"].dataType)))
        best = best.unionByName(query_days).groupBy(*by, time).agg(
            F.max_by("_best", F.col("_best.o")).alias("_best"))
    day = F.unix_date(F.col(time))
    frame = Window.partitionBy(*by).orderBy(day).rangeBetween(Window.unboundedPreceding, -min_gap)
    latest = F.last(F.when(F.col("_best").isNotNull(),
                           F.struct(day.alias("day"), F.col(time).alias("date"), F.col("_best").alias("b"))),
                    ignorenulls=True).over(frame)
    priors = best.select(*by, time, day.alias("_day"), latest.alias("_p"))
    in_band = F.col("_p.day") >= F.col("_day") - F.lit(max_gap)
    p = F.when(in_band, F.col("_p"))
    priors = priors.select(
        *by, time,
        p["b"]["o"].alias(prefix + order),
        p["date"].alias(prefix + time),
        *[p["b"][f"c{i}"].alias(prefix + c) for i, c in enumerate(carry)],
        (F.col("_day") - p["day"]).cast("int").alias("gap_days"),
    )
    return target.join(priors, [*by, time], "left")


def band_pairs(left: DataFrame, right: DataFrame, by: Sequence[str], time: str,
               min_gap: int = 20, max_gap: int = 100, prefix: str = "prev_") -> DataFrame:
    """Every pair of a ``left`` event and an earlier ``right`` event of the same
    entity lying ``min_gap`` to ``max_gap`` days (inclusive) apart.

    A range self-join, keyed on the entity and a time bucket ``max_gap + 1``
    days wide: each right event is also offered to the next bucket, so every
    pair meets in exactly one bucket and a long history splits into bounded
    join groups.  Right columns other than ``by`` get ``prefix``.
    """
    by = list(by)
    width = max_gap + 1
    lday = F.unix_date(F.col(time))
    lhs = left.where(F.col(time).isNotNull()).withColumn("_bucket", F.floor(lday / width))
    renamed = right.where(F.col(time).isNotNull()).select(
        *by, *[F.col(c).alias(prefix + c) for c in right.columns if c not in by])
    rday = F.unix_date(F.col(prefix + time))
    rhs = renamed.withColumn("_bucket", F.explode(F.array(F.floor(rday / width), F.floor(rday / width) + 1)))
    gap = F.datediff(F.col(time), F.col(prefix + time))
    pairs = lhs.join(rhs, [*by, "_bucket"]).where(gap.between(min_gap, max_gap))
    return pairs.drop("_bucket").withColumn("gap_days", gap.cast("int"))
