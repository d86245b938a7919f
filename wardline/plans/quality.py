"""Data-quality checks on the source tables: rows the reports drop or treat specially."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.dates import in_session_zone
from wardline.operators.joins import without
from wardline.operators.spread import together
from wardline.plans.remed import dispensing_item_totals, dispensing_visits

ITEM_LINE_COLUMNS = ("hn", "vn", "vstdate", "icode", "qty", "unitprice", "last_modified")


def orphan_item_lines(opitemrece: DataFrame, ovst: DataFrame) -> DataFrame:
    """Item lines whose visit number is not in the visit table (repeats each kept)."""
    return in_session_zone(without(opitemrece, ovst, "vn").select(*ITEM_LINE_COLUMNS))


def item_lines_without_patient(opitemrece: DataFrame) -> DataFrame:
    """Item lines with a NULL patient number; empty text is not NULL."""
    return in_session_zone(opitemrece.where(F.col("hn").isNull()).select(*ITEM_LINE_COLUMNS))


def duplicate_item_lines(opitemrece: DataFrame) -> DataFrame:
    """Item lines entered more than once, equal in every column (NULL equals NULL)."""
    # A price is a float, which is compared in another form than it is dealt by.
    lines = together(opitemrece, [c for c in ITEM_LINE_COLUMNS if c != "unitprice"], opitemrece.count())
    groups = lines.groupBy(*ITEM_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return in_session_zone(groups.where(F.col("copies") >= 2))


def null_basket_visits(opitemrece: DataFrame, drugitems: DataFrame) -> DataFrame:
    """Dispensing visits whose every registered drug has an unknown total quantity."""
    totals = dispensing_item_totals(opitemrece, drugitems)
    per_visit = totals.groupBy("hn", "vn", "vstdate").agg(
        F.count_if(F.col("total_qty").isNotNull()).alias("_known"),
        F.sum("n_lines").cast("long").alias("n_lines"))
    return per_visit.where(F.col("_known") == 0).select("hn", "vn", "vstdate", "n_lines")


def visits_without_diagnosis(opitemrece: DataFrame, drugitems: DataFrame, ovstdiag: DataFrame) -> DataFrame:
    """Dispensing visits whose visit number has no non-NULL diagnosis code."""
    visits = dispensing_visits(opitemrece, drugitems)
    return without(visits, ovstdiag.where(F.col("icd10").isNotNull()), "vn").select("hn", "vn", "vstdate")


def split_day_visits(opitemrece: DataFrame, drugitems: DataFrame) -> DataFrame:
    """Visit numbers whose registered drug lines fall on two or more days."""
    visits = dispensing_visits(opitemrece, drugitems)
    spans = visits.groupBy("hn", "vn").agg(
        F.count(F.lit(1)).alias("days"), F.min("vstdate").alias("first_day"),
        F.max("vstdate").alias("last_day"))
    return spans.where(F.col("days") >= 2)


def orphan_procedures(doctor_operation: DataFrame, ovst: DataFrame) -> DataFrame:
    """Procedure rows whose visit number is not in the visit table."""
    return in_session_zone(without(doctor_operation, ovst, "vn").select(
        "doctor_operation_id", "vn", "icd9", "doctor", "begin_datetime"))
