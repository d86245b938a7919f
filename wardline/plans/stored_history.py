"""What the receiver's table says over time: versions of each facility-day, gaps, and regional figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.dates import DateLike, in_session_zone, shift, to_pydate
from wardline.operators.latest import latest_per_key
from wardline.plans.receiver import COUNTS, KEYS, applied_records
from wardline.plans.visit_types import REPORT_START


def stored_history(payloads: DataFrame, stored: DataFrame, hospital: DataFrame) -> DataFrame:
    """Every value that each facility-day has had, the body that set it, and from when to when it stood.

    A body counts as a whole: of its records for a facility-day the last one applies.  A body that
    repeats the values that stand starts no version.
    """
    applied = applied_records(payloads, hospital).select(*KEYS, "payload_id", "position", F.col("received_at").alias("valid_from"), *COUNTS)
    per_body = latest_per_key(applied, [*KEYS, "payload_id"], ["position"]).drop("position")
    start = stored.dropDuplicates(list(KEYS)).select(
        *KEYS, F.lit(None).cast("long").alias("payload_id"), F.col("updated_at").alias("valid_from"), *COUNTS)
    order = Window.partitionBy(*KEYS).orderBy(F.col("payload_id").asc_nulls_first())
    values = F.struct(*COUNTS)
    marked = start.unionByName(per_body).withColumn("_before", F.lag(values).over(order)).withColumn("_first", F.row_number().over(order) == 1)
    versions = marked.where(F.col("_first") | ~values.eqNullSafe(F.col("_before")))
    return in_session_zone(versions.select(
        *KEYS, F.row_number().over(order).cast("long").alias("version"), "payload_id", "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), *COUNTS))


def reporting_gaps(stored: DataFrame, hospital: DataFrame, as_of: DateLike, start: DateLike = REPORT_START) -> DataFrame:
    """Unbroken runs of days for which a registered facility has no stored row: hoscode, first_day, last_day, days."""
    first, last = to_pydate(start), to_pydate(as_of)
    facilities = hospital.where(F.col("hospcode").isNotNull()).select(F.col("hospcode").alias("hoscode")).distinct()
    known = stored.where(F.col("visit_date").between(first, last)).select(*KEYS).distinct().join(facilities, "hoscode", "left_semi")
    around = F.explode(F.array(F.lit(shift(first, -1)), F.lit(shift(last, 1)))).alias("visit_date")
    days = known.unionByName(facilities.select("hoscode", around))
    following = F.lead("visit_date").over(Window.partitionBy("hoscode").orderBy("visit_date"))
    gaps = days.withColumn("_next", following).where(F.datediff("_next", "visit_date") > 1)
    return gaps.select("hoscode", F.date_add("visit_date", 1).alias("first_day"), F.date_sub("_next", 1).alias("last_day"),
                       (F.datediff("_next", "visit_date") - 1).alias("days"))


def regional_summary(stored: DataFrame, hospital: DataFrame) -> DataFrame:
    """Visits by type and the share of telemedicine per month, for facilities, provinces and the region."""
    provinces = hospital.groupBy(F.col("hospcode").alias("hoscode")).agg(F.min("province_code").alias("province_code"))
    monthly = stored.groupBy("hoscode", F.trunc("visit_date", "month").alias("month")).agg(
        *[F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c) for c in COUNTS]).join(provinces, "hoscode", "left")
    levels = F.array(*[F.struct(F.lit(level).alias("level"), area.alias("area")) for level, area in (
        ("facility", F.col("hoscode")), ("province", F.col("province_code")), ("region", F.lit("all")))])
    # A month has one row per facility, so each level counts rows.
    sums = monthly.select("month", *COUNTS, F.inline(levels)).groupBy("level", "area", "month").agg(
        F.count(F.lit(1)).alias("facilities"), *[F.sum(c).alias(c) for c in COUNTS])
    total = sum((F.col(c) for c in COUNTS), F.lit(0))
    return sums.withColumn("telemedicine_share", F.when(total != 0, F.col("visit_type_5") / total))
