"""Keyed upserts of DataFrames: a later row replaces the whole row with its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.latest import latest_per_key


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target`` with every key of ``updates`` replaced by the update's row.

    Keys absent from ``updates`` keep their row; nothing is deleted.  Rows of
    ``updates`` must be unique per key (see ``last_write_wins``).
    """
    keys = list(keys)
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def last_write_wins(updates: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``version`` values."""
    return latest_per_key(updates, keys, version)


def versioned_merge(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                    version: Sequence[str]) -> DataFrame:
    """Merge rows that carry a version: per key, the greatest version wins.

    Commutative and idempotent, so replaying updates, or applying them in
    any batch order, gives the same table.  ``target`` rows must carry the
    version columns too (use a version below any update for original rows).
    """
    both = target.unionByName(updates.select(*target.columns))
    return latest_per_key(both, keys, version)


def changed_keys(before: DataFrame, after: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Keys present in either frame whose values differ or that only one has.

    Adds ``before_<v>`` and ``after_<v>`` for each value column.
    """
    keys = list(keys)
    b = before.select(*keys, *[F.col(v).alias(f"before_{v}") for v in values], F.lit(True).alias("_b"))
    a = after.select(*keys, *[F.col(v).alias(f"after_{v}") for v in values], F.lit(True).alias("_a"))
    j = b.join(a, keys, "full_outer")
    differs = F.lit(False)
    for v in values:
        differs = differs | ~F.col(f"before_{v}").eqNullSafe(F.col(f"after_{v}"))
    only_one = F.col("_a").isNull() | F.col("_b").isNull()
    return j.where(differs | only_one).drop("_a", "_b")
