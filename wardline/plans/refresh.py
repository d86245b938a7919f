"""Refreshing keyed destination tables from the reports.

A refresh recomputes a report for a report day and upserts it into a table
keyed by (hoscode, visit_date) and partitioned by day: report rows replace
their keys, other rows stay (nothing is deleted), and a rerun with the same
inputs changes nothing.  Keys are validated on the materialised report
before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.dates import DateLike, shift, time_lit, to_pydate
from wardline.plans import remed, visit_types
from wardline.plans.delivery import DeliveryError, normalize
from wardline.schemas import REMED_CONTRACT, STORED_REMED, STORED_VISIT_TYPE, VISIT_TYPE_CONTRACT, Contract
from wardline.sinks.tables import read_keyed, write_table, write_upsert
from wardline.workspace import settled

KEYS = ["hoscode", "visit_date"]


def _as_stored(report: DataFrame, contract: Contract, schema: T.StructType) -> DataFrame:
    """The report shaped and validated, with ``visit_date`` as a date; checkpointed once."""
    shaped = settled(normalize(report, contract))
    if not shaped.where(F.col("_bad")).isEmpty():
        raise DeliveryError(f"{contract.name}: a record is missing hoscode or visit_date")
    return shaped.select(*[F.to_date(c).alias(c) if c == "visit_date" else F.col(c)
                           for c in schema.fieldNames()])


def seed_destination(spark: SparkSession, stored: DataFrame, path: str, schema: T.StructType) -> None:
    """Create a destination table from existing stored rows (one row per key)."""
    write_table(stored.dropDuplicates(KEYS).select(*schema.fieldNames()), path, "visit_date")


def read_destination(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The destination table, or an empty frame when nothing was written yet."""
    df = read_keyed(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def refresh_visit_types(spark: SparkSession, tables: dict[str, DataFrame], as_of: DateLike,
                        destination: str) -> None:
    """Upsert the visit-type report for ``as_of`` into ``destination``."""
    report = visit_types.visit_type_daily_counts(tables["ovst"], tables["ovstist"], tables["opdconfig"], as_of)
    updates = _as_stored(report, VISIT_TYPE_CONTRACT, STORED_VISIT_TYPE)
    write_upsert(spark, updates, destination, KEYS, STORED_VISIT_TYPE)


def refresh_touched_visit_types(spark: SparkSession, tables: dict[str, DataFrame], as_of: DateLike,
                                changed_since, destination: str) -> None:
    """Recompute only the facility-days with visit rows written after ``changed_since``."""
    ovst = tables["ovst"]
    late = ovst.where(F.col("last_update") > time_lit(changed_since))
    touched = visit_types.touched_facility_days(late, tables["opdconfig"], as_of)
    report = visit_types.visit_type_daily_counts(ovst, tables["ovstist"], tables["opdconfig"], as_of,
                                                 only=touched)
    updates = _as_stored(report, VISIT_TYPE_CONTRACT, STORED_VISIT_TYPE)
    write_upsert(spark, updates, destination, KEYS, STORED_VISIT_TYPE)


def refresh_remed(spark: SparkSession, tables: dict[str, DataFrame], as_of: DateLike, destination: str) -> None:
    """Upsert the 15-day re-medication summary for ``as_of`` into ``destination``."""
    report = remed.remed_summary_15d(tables["opitemrece"], tables["drugitems"], tables["ovstdiag"],
                                     tables["doctor_operation"], tables["opdconfig"], as_of)
    updates = _as_stored(report, REMED_CONTRACT, STORED_REMED)
    write_upsert(spark, updates, destination, KEYS, STORED_REMED)


def remed_refresh_for(tables: dict[str, DataFrame], first: DateLike, last: DateLike):
    """``refresh_remed`` for report days from ``first`` to ``last``, which share one assessment of the visits.

    A visit's prior and eligibility do not depend on the report day; each refresh takes the visits of its window.
    """
    paired = settled(remed.assess_current_visits(
        tables["opitemrece"], tables["drugitems"], tables["ovstdiag"], tables["doctor_operation"], last,
        first_day=shift(first, -(remed.WINDOW_DAYS - 1))))

    def refresh(spark: SparkSession, tables: dict[str, DataFrame], as_of: DateLike, destination: str) -> None:
        window = paired.where(F.col("vstdate").between(shift(as_of, -(remed.WINDOW_DAYS - 1)), to_pydate(as_of)))
        report = remed.remed_summary(remed.repeat_visits_from(window), tables["opdconfig"], as_of)
        write_upsert(spark, _as_stored(report, REMED_CONTRACT, STORED_REMED), destination, KEYS, STORED_REMED)

    return refresh


def replay(refresh, spark: SparkSession, tables: dict[str, DataFrame], first: DateLike, last: DateLike,
           destination: str) -> None:
    """Run a refresh for each report day from ``first`` to ``last``, in order, on one destination."""
    day, end = to_pydate(first), to_pydate(last)
    while day <= end:
        refresh(spark, tables, day, destination)
        day = shift(day, 1)
