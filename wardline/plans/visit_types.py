"""Daily visit counts by facility and national arrival-type export code.

Per facility and day from a fixed start to the report day, the report counts
visits that arrived by appointment (export code 2), referral (3) or
telemedicine (5).  A visit with no facility code is the site's own.

Plan: the date filter reaches the Parquet scan; the arrival-type lookup is
reduced to one row per local type (how many lookup rows carry each export
code), which the planner broadcasts while it is small; the group-by on (facility, day) runs
partial aggregation first, so the busy own-site facility is summed from
per-task parts.  The output is one row per facility-day, tiny beside the
visits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import DateLike, between_dates, day_of, iso_text, to_pydate
from wardline.operators.joins import config_value, lookup
from wardline.operators.series import date_spine, fill_days
from wardline.operators.upsert import changed_keys

# First day the visit-type dashboard reports; every run recomputes from here.
REPORT_START = "2026-03-23"
# National export codes reported as separate columns.
REPORTED_CODES = ("2", "3", "5")
COUNT_COLUMNS = tuple(f"visit_type_{c}" for c in REPORTED_CODES)


def resolve_facility(hcode: Column, site_code: Column) -> Column:
    """The visit's facility: its own code, or the site's when NULL or exactly empty."""
    return F.coalesce(F.nullif(hcode, F.lit("")), site_code)


def export_code_counts(ovstist: DataFrame, codes: Sequence[str] = REPORTED_CODES) -> DataFrame:
    """Per local arrival type, how many lookup rows carry each reported export code.

    A local type listed twice with the same export code counts twice, as a
    join against the raw lookup would.
    """
    return ovstist.where(F.col("ovstist").isNotNull()).groupBy("ovstist").agg(
        *[F.count_if(F.col("export_code") == F.lit(c)).alias(f"visit_type_{c}") for c in codes]
    )


def visit_type_daily_counts(ovst: DataFrame, ovstist: DataFrame, opdconfig: DataFrame,
                            as_of: DateLike, start: DateLike = REPORT_START,
                            codes: Sequence[str] = REPORTED_CODES,
                            only: DataFrame | None = None) -> DataFrame:
    """The visit-type report, ordered by facility then day.

    Columns ``hoscode``, ``visit_date`` (``yyyy-MM-dd``) and ``visit_type_<c>``
    per code.  Visits of other, unknown or NULL types still create their
    facility-day (0/0/0 rows); days without visits have no row; future and
    undated visits are dropped.  ``only`` (hoscode, day) limits the report
    to those facility-days.
    """
    names = [f"visit_type_{c}" for c in codes]
    site = config_value(opdconfig, "hospitalcode")
    visits = ovst.where(between_dates("vstdate", start, as_of)).select(
        resolve_facility(F.col("hcode"), site).alias("hoscode"),
        day_of("vstdate").alias("day"),
        "ovstist",
    )
    if only is not None:
        visits = visits.join(only.select("hoscode", "day"), ["hoscode", "day"], "left_semi")
    per_type = export_code_counts(ovstist, codes)
    typed = visits.join(per_type, "ovstist", "left")
    daily = typed.groupBy("hoscode", "day").agg(
        *[F.sum(F.coalesce(F.col(n), F.lit(0))).cast("long").alias(n) for n in names]
    )
    return daily.orderBy("hoscode", "day").select("hoscode", iso_text("day").alias("visit_date"), *names)


def touched_facility_days(ovst: DataFrame, opdconfig: DataFrame, as_of: DateLike,
                          start: DateLike = REPORT_START) -> DataFrame:
    """Distinct (hoscode, day) of the given visit rows inside the report range."""
    site = config_value(opdconfig, "hospitalcode")
    rows = ovst.where(between_dates("vstdate", start, as_of))
    return rows.select(resolve_facility(F.col("hcode"), site).alias("hoscode"),
                       day_of("vstdate").alias("day")).distinct()


def visit_export_codes(ovst: DataFrame, ovstist: DataFrame, opdconfig: DataFrame) -> DataFrame:
    """Every visit with its resolved facility, day and export code, all dates.

    One row per visit and matching lookup row; a visit with no match (or no
    type) has one row with a NULL export code.
    """
    site = config_value(opdconfig, "hospitalcode")
    codes = ovstist.where(F.col("ovstist").isNotNull()).select("ovstist", "export_code")
    joined = lookup(ovst.select("vn", "hcode", "vstdate", "ovstist"), codes, "ovstist")
    return joined.select(
        "vn", resolve_facility(F.col("hcode"), site).alias("hoscode"),
        F.col("vstdate").alias("visit_date"), "ovstist", "export_code",
    )


def visit_type_all_codes(ovst: DataFrame, ovstist: DataFrame, opdconfig: DataFrame,
                         as_of: DateLike, start: DateLike = REPORT_START) -> DataFrame:
    """Visits per facility, day and export code (every code, NULL for none)."""
    rows = visit_export_codes(ovst.where(between_dates("vstdate", start, as_of)), ovstist, opdconfig)
    return rows.groupBy("hoscode", "visit_date", "export_code").agg(
        F.count(F.lit(1)).alias("visits"))


def unknown_arrival_types(ovst: DataFrame, ovstist: DataFrame) -> DataFrame:
    """Arrival-type values that can count in no visit-type column, all dates.

    ``missing`` for NULL, ``unknown`` when no lookup row matches, and
    ``no_export_code`` when every matching lookup row lacks an export code.
    Visits are aggregated per type before the (tiny) lookup join.
    """
    per_type = ovst.groupBy("ovstist").agg(
        F.count(F.lit(1)).alias("visits"), F.min("vstdate").alias("first_date"),
        F.max("vstdate").alias("last_date"))
    known = ovstist.where(F.col("ovstist").isNotNull()).groupBy("ovstist").agg(
        F.count_if(F.col("export_code").isNotNull()).alias("_with_code"))
    joined = per_type.join(known, "ovstist", "left")
    problem = (F.when(F.col("ovstist").isNull(), "missing")
               .when(F.col("_with_code").isNull(), "unknown")
               .when(F.col("_with_code") == 0, "no_export_code"))
    return joined.select("ovstist", problem.alias("problem"), "visits", "first_date", "last_date") \
        .where(F.col("problem").isNotNull())


def undated_and_future_visits(ovst: DataFrame, as_of: DateLike) -> DataFrame:
    """Visits dropped for date reasons: no visit date, or dated after the report day."""
    problem = F.when(F.col("vstdate").isNull(), "no_date").when(
        F.col("vstdate") > F.lit(to_pydate(as_of)), "future")
    return ovst.select("vn", "hn", "vstdate", "hcode", problem.alias("problem")) \
        .where(F.col("problem").isNotNull())


def unregistered_report_facilities(report: DataFrame, hospital: DataFrame) -> DataFrame:
    """Report rows whose facility code is not in the receiver's register (exact text)."""
    register = hospital.select(F.col("hospcode").alias("hoscode")).where(F.col("hoscode").isNotNull()).distinct()
    return report.join(register, "hoscode", "left_anti")


def _report_keys_as_dates(report: DataFrame) -> DataFrame:
    return report.select("hoscode", F.to_date("visit_date").alias("visit_date"), *COUNT_COLUMNS)


def stale_destination_rows(report: DataFrame, stored: DataFrame, as_of: DateLike,
                           start: DateLike = REPORT_START) -> DataFrame:
    """Stored facility-days inside the report range that the report no longer has."""
    in_range = stored.where(F.col("visit_date").between(to_pydate(start), to_pydate(as_of)))
    keys = _report_keys_as_dates(report).select("hoscode", "visit_date")
    return in_range.join(keys, ["hoscode", "visit_date"], "left_anti").select(
        "hoscode", "visit_date", *COUNT_COLUMNS)


def visit_type_changed_rows(report: DataFrame, stored: DataFrame) -> DataFrame:
    """Report rows an upsert would change: new keys, or keys with different counts."""
    new = _report_keys_as_dates(report)
    old = stored.dropDuplicates(["hoscode", "visit_date"]).select(
        "hoscode", "visit_date", *[F.col(c).alias(f"old_{c[-1]}") for c in COUNT_COLUMNS],
        F.lit(True).alias("_stored"))
    j = new.join(old, ["hoscode", "visit_date"], "left")
    differs = F.lit(False)
    for c in COUNT_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"old_{c[-1]}"))
    change = F.when(F.col("_stored").isNull(), "new").when(differs, "changed")
    return j.select(
        "hoscode", "visit_date", change.alias("change"),
        *[F.col(f"old_{c[-1]}") for c in COUNT_COLUMNS],
        *[F.col(c).alias(f"new_{c[-1]}") for c in COUNT_COLUMNS],
    ).where(F.col("change").isNotNull())


def late_corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Facility-days whose counts differ between two runs of the report."""
    diff = changed_keys(before, after, ["hoscode", "visit_date"], COUNT_COLUMNS)
    return diff.select(
        "hoscode", "visit_date",
        *[F.col(f"before_{c}").alias(f"before_{c[-1]}") for c in COUNT_COLUMNS],
        *[F.col(f"after_{c}").alias(f"after_{c[-1]}") for c in COUNT_COLUMNS],
    )


def daily_visits_zero_filled(spark: SparkSession, ovst: DataFrame, as_of: DateLike,
                             start: DateLike = REPORT_START) -> DataFrame:
    """Visits and distinct patients per day, every day of the range present."""
    kept = ovst.where(between_dates("vstdate", start, as_of)).select(day_of("vstdate").alias("day"), "hn")
    per_patient = kept.groupBy("day", "hn").agg(F.count(F.lit(1)).alias("_n"))
    per_day = per_patient.groupBy("day").agg(
        F.sum("_n").cast("long").alias("visits"), F.count("hn").alias("patients"))
    return fill_days(date_spine(spark, start, as_of), per_day, "day", ["visits", "patients"])


def visit_day_spine(ovst: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest visit date."""
    bounds = ovst.agg(F.min("vstdate").alias("_lo"), F.max("vstdate").alias("_hi"))
    spine = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("day"), "_lo")
    return spine.select("day", (F.datediff("day", "_lo") + 1).cast("int").alias("day_no"),
                        (F.weekday("day") + 1).cast("int").alias("weekday"))
