"""Refresh and replay jobs that keep keyed destination tables current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import morning_run, time_lit
from wardline.jobs import AS_OF
from wardline.plans import refresh as rf
from wardline.schemas import STORED_REMED, STORED_VISIT_TYPE
from wardline.sources.tables import load_tables
from wardline.workspace import new_folder

VISIT_TABLES = ["ovst", "ovstist", "opdconfig", "visit_type_daily"]
REMED_TABLES = ["opitemrece", "drugitems", "ovstdiag", "doctor_operation", "opdconfig"]


def _seeded(spark: SparkSession, tables: dict[str, DataFrame], destination: str | None) -> str:
    """A destination path; a new one starts as a copy of the stored table."""
    if destination is not None:
        return destination
    path = new_folder(spark, "visit_type_daily") + "/table"
    rf.seed_destination(spark, tables["visit_type_daily"], path, STORED_VISIT_TYPE)
    return path


def visit_type_refresh(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF,
                       destination: str | None = None) -> DataFrame:
    """Upsert the visit-type report into the stored table; returns the table."""
    t = load_tables(spark, tables_dir, VISIT_TABLES)
    path = _seeded(spark, t, destination)
    rf.refresh_visit_types(spark, t, as_of, path)
    return rf.read_destination(spark, path, STORED_VISIT_TYPE)


def visit_type_replay(spark: SparkSession, tables_dir: str, first: str = "2026-04-25", last: str | None = AS_OF,
                      destination: str | None = None) -> DataFrame:
    """One visit-type refresh per day from ``first`` to ``last``, in order."""
    t = load_tables(spark, tables_dir, VISIT_TABLES)
    path = _seeded(spark, t, destination)
    rf.replay(rf.refresh_visit_types, spark, t, first, last, path)
    return rf.read_destination(spark, path, STORED_VISIT_TYPE)


def visit_type_incremental_refresh(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF,
                                   cutoff: str | None = None, destination: str | None = None) -> DataFrame:
    """Bring a table refreshed at ``cutoff`` up to date by recomputing only touched facility-days.

    Without a ``destination`` the starting table is built here: the stored
    table refreshed from the visit rows written at or before ``cutoff``.
    """
    t = load_tables(spark, tables_dir, VISIT_TABLES)
    if destination is None:
        destination = _seeded(spark, t, None)
        early = dict(t, ovst=t["ovst"].where(F.col("last_update") <= time_lit(cutoff or morning_run(as_of))))
        rf.refresh_visit_types(spark, early, as_of, destination)
    rf.refresh_touched_visit_types(spark, t, as_of, cutoff or morning_run(as_of), destination)
    return rf.read_destination(spark, destination, STORED_VISIT_TYPE)


def remed_summary_refresh(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF,
                          destination: str | None = None) -> DataFrame:
    """Upsert the 15-day summary into a destination keyed by facility and day."""
    t = load_tables(spark, tables_dir, REMED_TABLES)
    path = destination or new_folder(spark, "remed_summary") + "/table"
    rf.refresh_remed(spark, t, as_of, path)
    return rf.read_destination(spark, path, STORED_REMED)


def remed_summary_replay(spark: SparkSession, tables_dir: str, first: str = "2026-04-01", last: str | None = AS_OF,
                         destination: str | None = None) -> DataFrame:
    """One re-medication refresh per day from ``first`` to ``last`` into one destination.

    The runs share one assessment of all visits in their windows, which reads the item lines
    from ``max_gap + 14`` days before ``first`` to ``last`` once.
    """
    t = load_tables(spark, tables_dir, REMED_TABLES)
    path = destination or new_folder(spark, "remed_summary") + "/table"
    rf.replay(rf.remed_refresh_for(t, first, last), spark, t, first, last, path)
    return rf.read_destination(spark, path, STORED_REMED)
