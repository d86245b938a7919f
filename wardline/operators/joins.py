"""Joins against registers and event tables.

Small registers (drug list, arrival types, facility register, site settings)
carry no hint: the planner broadcasts them while their size in bytes is below
``spark.sql.autoBroadcastJoinThreshold`` and shuffles them beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left equi-join to a lookup table; unmatched rows stay with NULLs."""
    return df.join(dim, on, "left")


def keep_registered(df: DataFrame, register: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value appears in ``register`` (exact match).

    A semi join: a register listing a code twice does not duplicate rows.
    """
    return df.join(register.select(on), on, "left_semi")


def without(df: DataFrame, events: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` with no row of ``events`` sharing ``on`` (NOT EXISTS)."""
    return df.join(events.select(on).where(F.col(on).isNotNull()), on, "left_anti")


def config_value(config: DataFrame, col: str) -> Column:
    """The smallest non-NULL value of a settings column, as a scalar subquery.

    NULL when the table is empty.  Spark runs the subquery once and inlines
    the value, so the setting costs no join.
    """
    return config.agg(F.min(col)).scalar()
