"""Which scheduled run of the visit-type report first sent or later corrected each facility-day.

A visit has two times: its day, and when its row was written.  It counts from the first run
that knows both, so every visit enters the report at exactly one run.  Running sums over the runs at
which a facility-day gained visits give every run's counts in one pass, without running any report again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.dates import DateLike, between_dates, day_of, to_pydate
from wardline.operators.joins import config_value
from wardline.plans.visit_types import COUNT_COLUMNS, REPORT_START, export_code_counts, resolve_facility

# When the report runs on each day.
RUN_TIMES = ("07:30", "16:00")


def run_number(written: Column, first: DateLike, times: Sequence[str] = RUN_TIMES) -> Column:
    """The first run, from 0 for the earliest on day ``first``, that starts at a wall-clock time or after it."""
    day = F.to_date(written)
    missed = F.lit(0)
    for at in times:
        start = day.cast("timestamp_ntz") + F.expr(f"INTERVAL '{at}' HOUR TO MINUTE")
        missed = missed + (written > start).cast("int")
    return F.datediff(day, F.lit(to_pydate(first))) * len(times) + missed


def visit_type_run_history(ovst: DataFrame, ovstist: DataFrame, opdconfig: DataFrame, first: DateLike, last: DateLike,
                           start: DateLike = REPORT_START, times: Sequence[str] = RUN_TIMES) -> DataFrame:
    """Rows that a run sent and the run before it lacked or had with other counts: run_at, hoscode, visit_date, counts.

    Runs take place at ``times`` on every day from ``first`` to ``last``, and each reports the visits from
    ``start`` to its own day.  Rows never written or without a day are in no run.
    """
    begin, end = to_pydate(first), to_pydate(last)
    runs = ((end - begin).days + 1) * len(times)
    site = config_value(opdconfig, "hospitalcode")
    reported = F.datediff(day_of("vstdate"), F.lit(begin)) * len(times)
    known = ovst.where(between_dates("vstdate", start, end) & F.col("last_update").isNotNull()).select(
        resolve_facility(F.col("hcode"), site).alias("hoscode"), day_of("vstdate").alias("visit_date"), "ovstist",
        F.greatest(run_number(F.col("last_update"), begin, times), reported, F.lit(0)).alias("run"))
    gained = known.where(F.col("run") < runs).join(export_code_counts(ovstist), "ovstist", "left").groupBy(
        "hoscode", "visit_date", "run").agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in COUNT_COLUMNS])
    so_far = Window.partitionBy("hoscode", "visit_date").orderBy("run")
    more = F.greatest(*COUNT_COLUMNS) > 0
    history = gained.select("hoscode", "visit_date", "run", (more | (F.row_number().over(so_far) == 1)).alias("_sent"),
                            *[F.sum(c).over(so_far).alias(c) for c in COUNT_COLUMNS]).where("_sent")
    day = F.date_add(F.lit(begin), F.floor(F.col("run") / len(times)).cast("int"))
    at = F.element_at(F.array(*map(F.lit, times)), (F.col("run") % len(times) + 1).cast("int"))
    return history.select(F.concat_ws(" ", F.date_format(day, "yyyy-MM-dd"), at).alias("run_at"), "hoscode", "visit_date", *COUNT_COLUMNS)
