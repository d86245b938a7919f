"""Patients and visits over their whole history: visit facts, recall list, and how long a treatment is unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.codes import in_cohort
from wardline.functions.dates import DateLike, shift, to_pydate
from wardline.operators.asof import prior_in_band
from wardline.operators.joins import keep_registered
from wardline.plans import remed
from wardline.plans.visit_types import visit_export_codes
from wardline.workspace import settled


def visit_facts(ovst: DataFrame, ovstist: DataFrame, opdconfig: DataFrame, ovstdiag: DataFrame, doctor_operation: DataFrame,
                opitemrece: DataFrame, drugitems: DataFrame) -> DataFrame:
    """One wide row per visit: facility, arrival type, diagnoses, procedures, drugs and charge.

    Each table is reduced to a row per visit number before it is joined.
    """
    arrivals = visit_export_codes(ovst, ovstist, opdconfig).select("vn", "visit_date", "hoscode", "export_code")
    codes = remed.diagnosis_sets(ovstdiag).select("vn", F.col("codes").alias("dx_codes"), in_cohort("codes").alias("_cohort"))
    procedures = doctor_operation.groupBy("vn").agg(F.count(F.lit(1)).alias("procedures"))
    drugs = keep_registered(opitemrece, drugitems, "icode").groupBy("vn").agg(F.count_distinct("icode").alias("drugs"))
    charges = opitemrece.groupBy("vn").agg(F.sum(F.coalesce(F.col("qty") * F.col("unitprice"), F.lit(0.0))).alias("charge"))
    wide = ovst.select("vn", "hn").join(arrivals, "vn")
    for part in (codes, procedures, drugs, charges):
        wide = wide.join(part, "vn", "left")
    none = F.lit(0).cast("long")
    return wide.select("vn", "hn", "visit_date", "hoscode", "export_code", "dx_codes", F.coalesce("_cohort", F.lit(False)).alias("in_cohort"),
                       F.coalesce("procedures", none).alias("procedures"), F.coalesce("drugs", none).alias("drugs"),
                       F.coalesce("charge", F.lit(0.0)).alias("charge"))


def lost_to_follow_up(opitemrece: DataFrame, drugitems: DataFrame, ovstdiag: DataFrame, export_codes: DataFrame, as_of: DateLike,
                      max_gap: int = remed.MAX_GAP) -> DataFrame:
    """Cohort patients whose latest medicine lies more than ``max_gap`` days back, and who saw them last."""
    day = to_pydate(as_of)
    visits = remed.dispensing_visits(opitemrece.where(F.to_date("vstdate") <= F.lit(day)), drugitems)
    cohort = remed.cohort_visits(ovstdiag).select("vn", F.lit(True).alias("_cohort"))
    patients = visits.join(cohort, "vn", "left").groupBy("hn").agg(
        F.max(F.struct("vstdate", "vn")).alias("_last"), F.max("_cohort").alias("_cohort"))
    lost = patients.where(F.col("_cohort") & (F.col("_last.vstdate") < F.lit(shift(day, -max_gap)))).select(
        "hn", F.col("_last.vn").alias("last_vn"), F.col("_last.vstdate").alias("last_date"))
    return lost.join(export_codes.select(F.col("vn").alias("last_vn"), "hoscode"), "last_vn", "left").select(
        "hn", "last_vn", "last_date", F.datediff(F.lit(day), "last_date").alias("days_since"), "hoscode")


def unchanged_since(repeats: DataFrame, opitemrece: DataFrame, drugitems: DataFrame, ovstdiag: DataFrame, as_of: DateLike) -> DataFrame:
    """For every repeat visit, the oldest visit reached from prior to prior with equal drugs and diagnoses.

    Links between visits are doubled in every round, so a history of n steps takes log n rounds.
    """
    repeats = settled(repeats)
    patients = repeats.select("hn").distinct()
    lines = opitemrece.where(F.to_date("vstdate") <= F.lit(to_pydate(as_of))).join(patients, "hn", "left_semi")
    baskets = remed.drug_baskets(lines, drugitems).select("hn", "vn", "vstdate", "items")
    sets = remed.diagnosis_sets(ovstdiag.join(baskets.select("vn"), "vn", "left_semi")).select("vn", "codes")
    paired = prior_in_band(baskets.join(sets, "vn", "left"), ["hn"], "vstdate", "vn", carry=["items", "codes"],
                           min_gap=remed.MIN_GAP, max_gap=remed.MAX_GAP)
    links = settled(paired.where((F.col("items") == F.col("prev_items")) & (F.col("codes") == F.col("prev_codes"))).select(
        "hn", "vn", "vstdate", F.col("prev_vn").alias("to_vn"), F.col("prev_vstdate").alias("to_date"), F.lit(1).cast("long").alias("steps")))
    while True:
        beyond = links.select("hn", F.col("vn").alias("to_vn"), F.col("vstdate").alias("to_date"), F.col("to_vn").alias("_vn"),
                              F.col("to_date").alias("_date"), F.col("steps").alias("_steps"))
        ahead = settled(links.join(beyond, ["hn", "to_vn", "to_date"], "left"))
        links = ahead.select("hn", "vn", "vstdate", F.coalesce("_vn", "to_vn").alias("to_vn"), F.coalesce("_date", "to_date").alias("to_date"),
                             (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"))
        if ahead.where(F.col("_vn").isNotNull()).isEmpty():
            break
    start = repeats.select("hn", F.col("vn").alias("_of"), "visit_date", F.col("prev_vn").alias("vn"), F.col("prev_date").alias("vstdate"))
    found = start.join(links, ["hn", "vn", "vstdate"], "left")
    since = F.coalesce("to_date", "vstdate")
    return found.select("hn", F.col("_of").alias("vn"), "visit_date", F.coalesce("to_vn", "vn").alias("since_vn"), since.alias("since_date"),
                        (F.coalesce("steps", F.lit(0)) + 2).alias("visits"), F.datediff("visit_date", since).alias("days"))
