"""The reports for several sites at once, whose patient, visit and register codes are their own.

Every code is joined to its site's name, so codes of two sites never meet in a join, a window or
a group, and the rules of the single-site reports apply unchanged.  Tables carry a column
``site``; rows without one belong to no report.  ``sites`` has one row per site with its own
facility code, ``hospitalcode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.dates import DateLike
from wardline.plans import remed
from wardline.plans.visit_types import COUNT_COLUMNS, REPORT_START, resolve_facility, visit_type_daily_counts

BETWEEN = "\x1f"  # a separator that occurs in no code


def scoped(df: DataFrame, codes: Sequence[str]) -> DataFrame:
    """``df`` with each of its ``codes`` preceded by the row's site; NULL stays NULL."""
    return df.withColumns({c: F.concat("site", F.lit(BETWEEN), c) for c in codes})


def site_of(code: str) -> Column:
    return F.substring_index(code, BETWEEN, 1)


def code_of(code: str) -> Column:
    """A scoped code without its site; NULL if only the site is there."""
    return F.get(F.split(code, BETWEEN), 1)


def remed_summary_pooled(opitemrece: DataFrame, drugitems: DataFrame, ovstdiag: DataFrame, doctor_operation: DataFrame,
                         sites: DataFrame, as_of: DateLike, days: int = remed.WINDOW_DAYS) -> DataFrame:
    """The re-medication summary of every site: ``days`` rows each, even for a site without visits."""
    first, end, _ = remed._window(as_of, days, 0)
    repeats = remed.repeat_visits(scoped(opitemrece, ["hn", "vn", "icode"]), scoped(drugitems, ["icode"]),
                                  scoped(ovstdiag, ["vn"]), scoped(doctor_operation, ["vn"]), as_of, days)
    counts = repeats.select("visit_date", "hn").distinct().groupBy(site_of("hn").alias("site"), "visit_date").agg(
        F.count(F.lit(1)).alias("_patients"))
    spine = sites.where(F.col("site").isNotNull()).groupBy("site").agg(F.min("hospitalcode").alias("hoscode")).select(
        "site", "hoscode", F.explode(F.sequence(F.lit(first), F.lit(end))).alias("visit_date"))
    return spine.join(counts, ["site", "visit_date"], "left").select(
        "site", "hoscode", "visit_date", F.coalesce("_patients", F.lit(0).cast("long")).alias(remed.COUNT_COLUMN))


def visit_type_pooled(ovst: DataFrame, ovstist: DataFrame, sites: DataFrame, as_of: DateLike,
                      start: DateLike = REPORT_START) -> DataFrame:
    """The visit-type report of every site, each with its own arrival types and facility code."""
    own = sites.groupBy("site").agg(F.min("hospitalcode").alias("_own"))
    visits = ovst.join(own, "site").withColumn(
        "hcode", F.concat_ws(BETWEEN, "site", resolve_facility(F.col("hcode"), F.col("_own"))))
    report = visit_type_daily_counts(scoped(visits, ["ovstist"]), scoped(ovstist, ["ovstist"]), sites.limit(0), as_of, start)
    return report.select(site_of("hoscode").alias("site"), code_of("hoscode").alias("hoscode"),
                         F.to_date("visit_date").alias("visit_date"), *COUNT_COLUMNS)
