"""Re-medication: chronic-care visits that repeat the previous visit.

A dispensing visit is a (patient, visit number, day) with at least one billed
line of a registered drug.  Its basket is the set of (drug, total quantity)
pairs and its diagnosis set the distinct ICD-10 codes of the visit number.  A
current visit lies in the trailing window (15 days by default), has a
diagnosis set with a hypertension or diabetes code and no procedure.  Its
prior is the patient's latest dispensing visit 20 to 100 days earlier, found
among all dispensing visits (a prior may have had a procedure or lack a
diagnosis).  The visit repeats its prior when both baskets and both diagnosis
sets are equal; NULL never matches.

Plan at scale: only item lines of the last ``days + max_gap`` days are read
(the date filter reaches the scan), and once: the baskets made from them are kept in
a checkpoint, and every later step starts from these.  Diagnoses are reduced to the
kept visits before they are gathered into sets, so neither grows with the site's history.
The as-of join runs over one candidate per patient-day (see ``wardline.operators.asof``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.codes import cohort_codes, in_cohort, qualifies, repaired_code
from wardline.functions.dates import DateLike, between_dates, iso_text, shift, to_pydate
from wardline.operators.asof import band_pairs, prior_in_band
from wardline.operators.joins import config_value, keep_registered, without
from wardline.operators.latest import latest_per_key
from wardline.operators.series import daily_distinct, date_spine, fill_days
from wardline.operators.signatures import basket_signature, item_totals, set_signature
from wardline.workspace import settled

# Window and gap of the re-medication rule, in days.
WINDOW_DAYS = 15
MIN_GAP = 20
MAX_GAP = 100
COUNT_COLUMN = "count_case_dx_rx_same_prev_vst"


def registered_lines(opitemrece: DataFrame, drugitems: DataFrame) -> DataFrame:
    """Item lines of registered drugs that name a patient: hn, vn, vstdate, icode, qty."""
    lines = keep_registered(opitemrece.where(F.col("hn").isNotNull()), drugitems, "icode")
    return lines.select("hn", "vn", F.to_date("vstdate").alias("vstdate"), "icode", "qty")


def dispensing_visits(opitemrece: DataFrame, drugitems: DataFrame) -> DataFrame:
    """Every (hn, vn, vstdate) with a line of a registered drug."""
    return registered_lines(opitemrece, drugitems).select("hn", "vn", "vstdate").distinct()


def dispensing_item_totals(opitemrece: DataFrame, drugitems: DataFrame, since: DateLike | None = None,
                           until: DateLike | None = None, together: bool = False) -> DataFrame:
    """Total quantity per (hn, vn, vstdate, icode) of registered drugs, optionally for a day range."""
    lines = opitemrece
    if since is not None and until is not None:
        lines = lines.where(between_dates("vstdate", since, until))
    lines = lines.select("hn", "vn", F.to_date("vstdate").alias("vstdate"), "icode", "qty")
    return item_totals(lines, drugitems, together=together)


def drug_baskets(opitemrece: DataFrame, drugitems: DataFrame,
                 since: DateLike | None = None, until: DateLike | None = None) -> DataFrame:
    """Basket signature of every dispensing visit: hn, vn, vstdate, items, basket_text."""
    return basket_signature(dispensing_item_totals(opitemrece, drugitems, since, until, together=True))


def diagnosis_sets(ovstdiag: DataFrame) -> DataFrame:
    """Diagnosis set of every visit number with a code: vn, codes, dx_text, n_codes."""
    return set_signature(ovstdiag, "vn", "icd10")


def cohort_visits(ovstdiag: DataFrame) -> DataFrame:
    """Visit numbers with a hypertension or diabetes code, and those codes in order."""
    sets = diagnosis_sets(ovstdiag)
    return sets.where(in_cohort("codes")).select("vn", cohort_codes("codes").alias("cohort_codes"))


def cohort_code_near_misses(ovstdiag: DataFrame) -> DataFrame:
    """Stored codes that miss the cohort rule only by case, outer white space or a dot."""
    misses = ovstdiag.where(F.col("icd10").isNotNull() & ~qualifies("icd10")
                            & qualifies(repaired_code("icd10")))
    per_visit = misses.groupBy("icd10", "vn").agg(F.count(F.lit(1)).alias("_n"))
    return per_visit.groupBy("icd10").agg(
        F.sum("_n").cast("long").alias("rows"), F.count("vn").alias("visits")
    ).select("icd10", repaired_code("icd10").alias("canonical"), "rows", "visits")


def _window(as_of: DateLike, days: int, max_gap: int) -> tuple:
    end = to_pydate(as_of)
    first = shift(end, -(days - 1))
    return first, end, shift(first, -max_gap)


def assess_current_visits(opitemrece: DataFrame, drugitems: DataFrame, ovstdiag: DataFrame,
                          doctor_operation: DataFrame, as_of: DateLike, days: int = WINDOW_DAYS,
                          min_gap: int = MIN_GAP, max_gap: int = MAX_GAP,
                          first_day: DateLike | None = None) -> DataFrame:
    """Eligible current visits with their prior visit (NULLs when none in band).

    Current visits lie from ``first_day`` (default ``as_of - days + 1``) to
    ``as_of``.  Columns: hn, vn, vstdate, items, codes, prev_vn, prev_vstdate,
    prev_items, prev_codes, gap_days.  Only item lines from ``max_gap`` days before the
    first current day up to ``as_of`` are read: no other line can be a
    current visit or its prior.
    """
    first, end, scan_from = _window(as_of, days, max_gap)
    if first_day is not None:
        first = to_pydate(first_day)
        scan_from = shift(first, -max_gap)
    baskets = settled(drug_baskets(opitemrece, drugitems, since=scan_from, until=end).select(
        "hn", "vn", "vstdate", "items"))
    sets = diagnosis_sets(ovstdiag.join(baskets.select("vn"), "vn", "left_semi")).select("vn", "codes")
    visits = baskets.join(sets, "vn", "left")
    current = without(visits.where(F.col("vstdate").between(first, end)), doctor_operation, "vn")
    return prior_in_band(visits, ["hn"], "vstdate", "vn", carry=["items", "codes"], min_gap=min_gap,
                         max_gap=max_gap, queries=current.where(in_cohort("codes")), queries_in_candidates=True)


def _repeats() -> Column:
    return F.coalesce((F.col("items") == F.col("prev_items")) & (F.col("codes") == F.col("prev_codes")),
                      F.lit(False))


def eligible_current_visits(opitemrece: DataFrame, drugitems: DataFrame, ovstdiag: DataFrame,
                            doctor_operation: DataFrame, as_of: DateLike, days: int = WINDOW_DAYS,
                            min_gap: int = MIN_GAP, max_gap: int = MAX_GAP) -> DataFrame:
    """Every eligible current visit, its prior and the comparison outcome.

    ``outcome`` is ``no_prior``, ``repeat`` or ``differs``.  A visit number
    dispensed on two days keeps a row for each day.
    """
    paired = assess_current_visits(opitemrece, drugitems, ovstdiag, doctor_operation, as_of, days,
                                   min_gap, max_gap)
    outcome = F.when(F.col("prev_vn").isNull(), "no_prior").when(_repeats(), "repeat").otherwise("differs")
    return paired.select("hn", "vn", F.col("vstdate").alias("visit_date"), "prev_vn",
                    F.col("prev_vstdate").alias("prev_date"), outcome.alias("outcome"))


def repeat_visits_from(paired: DataFrame) -> DataFrame:
    """The repeat visits among assessed current visits.

    Per (hn, vn) only the pair with the latest prior (day, then visit
    number), then the latest current day, is compared; an older pair is not
    tried when it differs.
    """
    with_prior = paired.where(F.col("prev_vn").isNotNull())
    top = latest_per_key(with_prior, ["hn", "vn"], ["prev_vstdate", "prev_vn", "vstdate"])
    return top.where(_repeats()).select("hn", "vn", F.col("vstdate").alias("visit_date"), "prev_vn",
                                      F.col("prev_vstdate").alias("prev_date"))


def repeat_visits(opitemrece: DataFrame, drugitems: DataFrame, ovstdiag: DataFrame,
                  doctor_operation: DataFrame, as_of: DateLike, days: int = WINDOW_DAYS,
                  min_gap: int = MIN_GAP, max_gap: int = MAX_GAP) -> DataFrame:
    """Current visits whose diagnoses and drugs equal those of their prior visit."""
    paired = assess_current_visits(opitemrece, drugitems, ovstdiag, doctor_operation, as_of, days,
                                   min_gap, max_gap)
    return repeat_visits_from(paired)


def remed_summary(repeats: DataFrame, opdconfig: DataFrame, as_of: DateLike,
                  days: int = WINDOW_DAYS) -> DataFrame:
    """Distinct patients with a repeat visit per day of the window, newest first.

    Always ``days`` rows; ``hoscode`` is the site's code on every row.
    """
    first, end, _ = _window(as_of, days, 0)
    spark = repeats.sparkSession
    counts = daily_distinct(repeats.withColumnRenamed("visit_date", "day"), "day", "hn")
    filled = fill_days(date_spine(spark, first, end), counts, "day", ["patients"])
    return filled.orderBy(F.col("day").desc()).select(
        config_value(opdconfig, "hospitalcode").alias("hoscode"),
        iso_text("day").alias("visit_date"),
        F.col("patients").alias(COUNT_COLUMN),
    )


def remed_summary_15d(opitemrece: DataFrame, drugitems: DataFrame, ovstdiag: DataFrame,
                      doctor_operation: DataFrame, opdconfig: DataFrame, as_of: DateLike,
                      days: int = WINDOW_DAYS) -> DataFrame:
    """The re-medication summary: per day of the window, patients who repeated."""
    repeats = repeat_visits(opitemrece, drugitems, ovstdiag, doctor_operation, as_of, days)
    return remed_summary(repeats, opdconfig, as_of, days)


def remed_funnel_daily(opitemrece: DataFrame, drugitems: DataFrame, ovstdiag: DataFrame,
                       doctor_operation: DataFrame, as_of: DateLike, days: int = WINDOW_DAYS) -> DataFrame:
    """Per day of the window: eligible visits, those with a prior, repeats and patients."""
    paired = assess_current_visits(opitemrece, drugitems, ovstdiag, doctor_operation, as_of, days)
    first, end, _ = _window(as_of, days, 0)
    stages = paired.groupBy(F.col("vstdate").alias("day")).agg(
        F.count(F.lit(1)).alias("eligible"), F.count("prev_vn").alias("with_prior"))
    repeats = repeat_visits_from(paired).withColumnRenamed("visit_date", "day")
    per_patient = repeats.groupBy("day", "hn").agg(F.count(F.lit(1)).alias("_n"))
    outcome = per_patient.groupBy("day").agg(F.sum("_n").cast("long").alias("repeats"),
                                             F.count(F.lit(1)).alias("patients"))
    spine = date_spine(paired.sparkSession, first, end)
    filled = fill_days(spine, stages.join(outcome, "day", "full_outer"), "day",
                       ["eligible", "with_prior", "repeats", "patients"])
    return filled.select(F.col("day").alias("visit_date"), "eligible", "with_prior", "repeats", "patients")


def remed_daily_backfill(opitemrece: DataFrame, drugitems: DataFrame, ovstdiag: DataFrame,
                         doctor_operation: DataFrame, opdconfig: DataFrame, from_day: DateLike,
                         to_day: DateLike, days: int = WINDOW_DAYS, min_gap: int = MIN_GAP,
                         max_gap: int = MAX_GAP) -> DataFrame:
    """Per day d of a long range, the count the daily report run on d gives for d.

    One distributed pass instead of one run per day: eligibility and priors
    do not depend on the report day, and the one rule that does (a visit
    number dispensed on several days keeps only its best pair) is applied by
    comparing each pair with the same visit number's pairs of the
    ``days - 1`` days before it, a window over a handful of rows per visit.
    """
    first, end = to_pydate(from_day), to_pydate(to_day)
    # Pairs of the days - 1 days before the range compete with its first days.
    paired = assess_current_visits(opitemrece, drugitems, ovstdiag, doctor_operation, end, days,
                                   min_gap, max_gap, first_day=shift(first, -(days - 1)))
    with_prior = paired.where(F.col("prev_vn").isNotNull())
    rank = F.struct(F.col("prev_vstdate"), F.col("prev_vn"))
    earlier = Window.partitionBy("hn", "vn").orderBy(F.unix_date("vstdate")).rangeBetween(-(days - 1), -1)
    best_earlier = F.max(rank).over(earlier)
    kept = with_prior.withColumn("_best_earlier", best_earlier).where(
        F.col("_best_earlier").isNull() | (F.col("_best_earlier") <= rank))
    counts = daily_distinct(kept.where(_repeats()).withColumnRenamed("vstdate", "day"), "day", "hn")
    filled = fill_days(date_spine(paired.sparkSession, first, end), counts, "day", ["patients"])
    return filled.orderBy(F.col("day").desc()).select(
        config_value(opdconfig, "hospitalcode").alias("hoscode"), F.col("day").alias("visit_date"),
        F.col("patients").alias(COUNT_COLUMN))


def remed_summary_by_facility(repeats: DataFrame, ovst: DataFrame, opdconfig: DataFrame) -> DataFrame:
    """Distinct repeating patients per recording facility and day."""
    from wardline.plans.visit_types import resolve_facility
    site = config_value(opdconfig, "hospitalcode")
    facility = ovst.select("vn", "hcode", F.lit(True).alias("_in_ovst"))
    j = repeats.join(facility, "vn", "left")
    hoscode = F.when(F.col("_in_ovst"), resolve_facility(F.col("hcode"), site))
    per_patient = j.select(hoscode.alias("hoscode"), "visit_date", "hn").distinct()
    return per_patient.groupBy("hoscode", "visit_date").agg(F.count(F.lit(1)).alias("patients"))


def remed_summary_by_facility_15d(by_facility: DataFrame, as_of: DateLike, days: int = WINDOW_DAYS) -> DataFrame:
    """``remed_summary_by_facility`` with every day of the window for each of its facilities, zero where it has none."""
    first, end, _ = _window(as_of, days, 0)
    known = by_facility.groupBy("hoscode").agg(
        F.map_from_entries(F.collect_list(F.struct("visit_date", "patients"))).alias("_known"))
    daily = known.select("hoscode", "_known", F.explode(F.sequence(F.lit(first), F.lit(end))).alias("visit_date"))
    return daily.select("hoscode", "visit_date",
                        F.coalesce(F.try_element_at("_known", F.col("visit_date")), F.lit(0).cast("long")).alias("patients"))


def remed_telemedicine_uptake(repeats: DataFrame, export_codes: DataFrame) -> DataFrame:
    """Per facility, the repeat visits and how many of them were held by telemedicine (export code 5)."""
    held = repeats.join(export_codes.select("vn", "hoscode", "export_code"), "vn", "left")
    counts = held.groupBy("hoscode").agg(F.count(F.lit(1)).alias("repeats"),
                                         F.count_if(F.col("export_code") == "5").alias("telemedicine"))
    return counts.withColumn("share", F.col("telemedicine") / F.col("repeats"))


def remed_visit_differences(paired: DataFrame) -> DataFrame:
    """Each drug and diagnosis in which an assessed visit differs from its prior visit.

    ``change`` is ``added``, ``dropped`` or, for a drug given both times, ``quantity``.
    """
    differs = paired.where(F.col("prev_vn").isNotNull() & ~_repeats())
    nothing = F.array().cast("array<string>")
    no_items = F.array().cast(paired.schema["items"].dataType)
    now, before = (F.map_from_entries(F.coalesce(c, no_items)) for c in ("items", "prev_items"))
    codes, prev_codes = (F.coalesce(c, nothing) for c in ("codes", "prev_codes"))
    unknown = F.lit(None).cast("long")

    def diagnosis(found: Column, change: str) -> Column:
        return F.transform(found, lambda c: F.struct(
            F.lit("diagnosis").alias("item"), c.alias("code"), F.lit(change).alias("change"),
            unknown.alias("qty"), unknown.alias("prev_qty")))

    def drug(code: Column) -> Column:
        qty, prev_qty = F.try_element_at("_now", code), F.try_element_at("_before", code)
        change = F.when(prev_qty.isNull(), "added").when(qty.isNull(), "dropped").when(qty != prev_qty, "quantity")
        return F.struct(F.lit("drug").alias("item"), code.alias("code"), change.alias("change"),
                        qty.alias("qty"), prev_qty.alias("prev_qty"))

    kept = ["hn", "vn", F.col("vstdate").alias("visit_date"), "prev_vn", F.col("prev_vstdate").alias("prev_date")]
    sides = differs.select(*kept, now.alias("_now"), before.alias("_before"), F.concat(
        diagnosis(F.array_except(codes, prev_codes), "added"),
        diagnosis(F.array_except(prev_codes, codes), "dropped")).alias("_diagnoses"))
    drugs = F.transform(F.array_union(F.map_keys("_now"), F.map_keys("_before")), drug)
    rows = sides.select("hn", "vn", "visit_date", "prev_vn", "prev_date",
                        F.explode(F.concat(drugs, "_diagnoses")).alias("_d"))
    return rows.where(F.col("_d.change").isNotNull()).select("hn", "vn", "visit_date", "prev_vn", "prev_date", "_d.*")


def prior_visit_in_band(opitemrece: DataFrame, drugitems: DataFrame, min_gap: int = MIN_GAP,
                        max_gap: int = MAX_GAP) -> DataFrame:
    """Every dispensing visit with its latest same-patient visit 20-100 days earlier."""
    visits = dispensing_visits(opitemrece, drugitems)
    paired = prior_in_band(visits, ["hn"], "vstdate", "vn", min_gap=min_gap, max_gap=max_gap)
    return paired.where(F.col("prev_vn").isNotNull()).select(
        "hn", "vn", F.col("vstdate").alias("visit_date"), "prev_vn",
        F.col("prev_vstdate").alias("prev_date"), "gap_days")


def visit_pairs_in_band(opitemrece: DataFrame, drugitems: DataFrame, min_gap: int = MIN_GAP,
                        max_gap: int = MAX_GAP) -> DataFrame:
    """Every ordered pair of one patient's dispensing visits 20-100 days apart."""
    visits = dispensing_visits(opitemrece, drugitems)
    pairs = band_pairs(visits, visits, ["hn"], "vstdate", min_gap, max_gap)
    return pairs.select("hn", "vn", F.col("vstdate").alias("visit_date"), "prev_vn",
                        F.col("prev_vstdate").alias("prev_date"), "gap_days")


def daily_distinct_patients(opitemrece: DataFrame, drugitems: DataFrame) -> DataFrame:
    """Distinct patients and visits that received registered drugs, per day."""
    visits = dispensing_visits(opitemrece, drugitems).withColumnRenamed("vstdate", "day")
    return daily_distinct(visits, "day", "hn", event="vn")


def approx_daily_distinct_patients(opitemrece: DataFrame, drugitems: DataFrame,
                                   lg_nominal_entries: int = 14) -> DataFrame:
    """Estimated distinct patients per day from mergeable theta sketches.

    Reads only the registered lines with a patient, never builds baskets, and
    merges fixed-size sketches across tasks, so its cost stays flat as history
    grows.  A sketch keeps up to ``2 ** lg_nominal_entries`` patient hashes, so
    a day with fewer patients is counted exactly; beyond that the relative
    standard error is about ``1 / sqrt(2 ** lg_nominal_entries)`` (0.8 %).
    """
    lines = keep_registered(opitemrece.where(F.col("hn").isNotNull()), drugitems, "icode")
    per_day = lines.select("hn", F.to_date("vstdate").alias("day")).groupBy("day").agg(
        F.theta_sketch_agg("hn", lg_nominal_entries).alias("_sketch"))
    return per_day.select("day", F.theta_sketch_estimate("_sketch").cast("double").alias("patients_approx"))
