"""Exact numbers of patients under treatment in any range of days, from stored bitmaps.

Patients are numbered once.  A day's patients are bits in bitmaps of fixed size, and bitmaps of
neighbouring days are merged in pairs, the pairs again, and so on: ``level`` k holds the patients of the
2^k days from ``day`` on.  Any range is covered by two such blocks, which may overlap, since a
patient in both is still one bit.  So a range of any length reads two bitmaps for every 32,768
patients, and never the item lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.latest import ordinal

INDEX = "level int, day date, part long, patients binary"
GROUPS = 4096  # patients are numbered in as many groups side by side


def store_patient_days(visits: DataFrame, folder: str, longest: int) -> None:
    """Write the bitmaps of ``visits`` (hn, day) for ranges of up to ``longest`` days below ``folder``."""
    spark = visits.sparkSession
    visits.select("hn", "day").distinct().write.parquet(f"{folder}/visits")
    seen = spark.read.schema("hn string, day date").parquet(f"{folder}/visits")
    people = seen.select("hn").distinct().withColumn("_group", F.pmod(F.xxhash64("hn"), F.lit(GROUPS)))
    ordinal(people, "_group", ["hn"], "number").select("hn", "number").write.parquet(f"{folder}/patients")
    numbers = spark.read.schema("hn string, number long").parquet(f"{folder}/patients")
    level = seen.join(numbers, "hn").groupBy("day", F.bitmap_bucket_number("number").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("patients"))
    level.write.parquet(f"{folder}/days/level=0")
    for k in range(1, longest.bit_length()):
        below = spark.read.schema("day date, part long, patients binary").parquet(f"{folder}/days/level={k - 1}")
        starts = F.explode(F.array("day", F.date_sub("day", 1 << k - 1))).alias("day")
        below.select(starts, "part", "patients").groupBy("day", "part").agg(
            F.bitmap_or_agg("patients").alias("patients")).write.parquet(f"{folder}/days/level={k}")


def read_patient_days(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bitmaps."""
    return spark.read.schema(INDEX).parquet(f"{folder}/days")


def patients_in(ranges: DataFrame, index: DataFrame) -> DataFrame:
    """``ranges`` (first, last, both included) with ``patients``, the distinct ones from the first to the last day."""
    level = F.floor(F.log2(F.datediff("last", "first") + F.lit(1.5))).cast("int")  # between whole numbers, so safe to round
    asked = ranges.select("first", "last").distinct().withColumn("level", level)
    ends = F.expr("date_sub(last, shiftleft(1, level) - 1)")
    blocks = asked.select("first", "last", "level", F.explode(F.array_distinct(F.array("first", ends))).alias("day"))
    merged = blocks.join(index, ["level", "day"]).groupBy("first", "last", "part").agg(F.bitmap_or_agg("patients").alias("_all"))
    counts = merged.groupBy("first", "last").agg(F.sum(F.bitmap_count("_all")).alias("patients"))
    return ranges.join(counts, ["first", "last"], "left").withColumn("patients", F.coalesce("patients", F.lit(0).cast("long")))


def active_patients_trailing(visits: DataFrame, index: DataFrame, short: int = 15, long: int = 100) -> DataFrame:
    """For every day between the first and last visit, the patients of the ``short`` and ``long`` days that end on it."""
    bounds = visits.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where("lo is not null")
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("last"))
    asked = spine.select("last", F.explode(F.array(F.lit(short), F.lit(long))).alias("days")).select(
        "last", "days", F.expr("date_sub(last, days - 1)").alias("first"))
    return patients_in(asked, index).groupBy(F.col("last").alias("day")).agg(
        F.max(F.when(F.col("days") == short, F.col("patients"))).alias(f"patients_{short}d"),
        F.max(F.when(F.col("days") == long, F.col("patients"))).alias(f"patients_{long}d"))
