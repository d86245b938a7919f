"""Report and data-quality jobs over the site's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import morning_run, time_lit, to_pydate
from wardline.jobs import AS_OF
from wardline.plans import patient_days, patients, quality, remed, run_history, visit_types
from wardline.sources.tables import load_tables
from wardline.workspace import new_folder


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    tables = load_tables(spark, tables_dir, names)
    return [tables[n] for n in names]


# --- visit types -----------------------------------------------------------

def visit_type_daily_counts(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF,
                            start: str = visit_types.REPORT_START) -> DataFrame:
    """Visits by appointment, referral and telemedicine per facility and day."""
    ovst, ovstist, opdconfig = _t(spark, tables_dir, "ovst", "ovstist", "opdconfig")
    return visit_types.visit_type_daily_counts(ovst, ovstist, opdconfig, as_of, start)


def visit_export_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit with its resolved facility, day and export code."""
    ovst, ovstist, opdconfig = _t(spark, tables_dir, "ovst", "ovstist", "opdconfig")
    return visit_types.visit_export_codes(ovst, ovstist, opdconfig)


def visit_type_all_codes(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Visits per facility, day and every export code."""
    ovst, ovstist, opdconfig = _t(spark, tables_dir, "ovst", "ovstist", "opdconfig")
    return visit_types.visit_type_all_codes(ovst, ovstist, opdconfig, as_of)


def unknown_arrival_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival types that count in no visit-type column."""
    ovst, ovstist = _t(spark, tables_dir, "ovst", "ovstist")
    return visit_types.unknown_arrival_types(ovst, ovstist)


def undated_and_future_visits(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Visits dropped for having no date or a date after the report day."""
    (ovst,) = _t(spark, tables_dir, "ovst")
    return visit_types.undated_and_future_visits(ovst, as_of)


def unregistered_report_facilities(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Report rows whose facility the receiver's register lacks."""
    (hospital,) = _t(spark, tables_dir, "hospital")
    report = visit_type_daily_counts(spark, tables_dir, as_of)
    return visit_types.unregistered_report_facilities(report, hospital)


def stale_destination_rows(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Stored facility-days in range that the current report no longer produces."""
    (stored,) = _t(spark, tables_dir, "visit_type_daily")
    report = visit_type_daily_counts(spark, tables_dir, as_of)
    return visit_types.stale_destination_rows(report, stored, as_of)


def visit_type_changed_rows(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Report rows an upsert would add or change in the stored table."""
    (stored,) = _t(spark, tables_dir, "visit_type_daily")
    report = visit_type_daily_counts(spark, tables_dir, as_of)
    return visit_types.visit_type_changed_rows(report, stored)


def visit_type_run_history(spark: SparkSession, tables_dir: str, first: str = visit_types.REPORT_START,
                           last: str | None = AS_OF) -> DataFrame:
    """Which scheduled run first sent each facility-day, and which later runs corrected it."""
    return run_history.visit_type_run_history(*_t(spark, tables_dir, "ovst", "ovstist", "opdconfig"), first, last)


def visit_type_late_corrections(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF,
                                cutoff: str | None = None) -> DataFrame:
    """Facility-days that change once visits written after ``cutoff`` are included."""
    ovst, ovstist, opdconfig = _t(spark, tables_dir, "ovst", "ovstist", "opdconfig")
    early = ovst.where(F.col("last_update") <= time_lit(cutoff or morning_run(as_of)))
    before = visit_types.visit_type_daily_counts(early, ovstist, opdconfig, as_of)
    after = visit_types.visit_type_daily_counts(ovst, ovstist, opdconfig, as_of)
    return visit_types.late_corrections(before, after)


def daily_visits_zero_filled(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Visits and patients per day of the report range, zero on empty days."""
    (ovst,) = _t(spark, tables_dir, "ovst")
    return visit_types.daily_visits_zero_filled(spark, ovst, as_of)


def visit_day_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar day over the span of recorded visits."""
    (ovst,) = _t(spark, tables_dir, "ovst")
    return visit_types.visit_day_spine(ovst)


# --- re-medication ---------------------------------------------------------

def item_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total dispensed quantity per patient, visit, day and registered drug."""
    opitemrece, drugitems = _t(spark, tables_dir, "opitemrece", "drugitems")
    return remed.dispensing_item_totals(opitemrece, drugitems)


def drug_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug basket signature of every dispensing visit."""
    opitemrece, drugitems = _t(spark, tables_dir, "opitemrece", "drugitems")
    return remed.drug_baskets(opitemrece, drugitems)


def diagnosis_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis set signature of every visit with a diagnosis."""
    (ovstdiag,) = _t(spark, tables_dir, "ovstdiag")
    return remed.diagnosis_sets(ovstdiag)


def cohort_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits with a hypertension or diabetes code, and their qualifying codes."""
    (ovstdiag,) = _t(spark, tables_dir, "ovstdiag")
    return remed.cohort_visits(ovstdiag)


def cohort_code_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes failing the cohort rule only by case, outer white space or a dot."""
    (ovstdiag,) = _t(spark, tables_dir, "ovstdiag")
    return remed.cohort_code_near_misses(ovstdiag)


def eligible_current_visits(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Eligible current visits of the window, their prior and the outcome."""
    tabs = _t(spark, tables_dir, "opitemrece", "drugitems", "ovstdiag", "doctor_operation")
    return remed.eligible_current_visits(*tabs, as_of)


def repeat_visits(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Visits repeating the diagnoses and drugs of the patient's prior visit."""
    tabs = _t(spark, tables_dir, "opitemrece", "drugitems", "ovstdiag", "doctor_operation")
    return remed.repeat_visits(*tabs, as_of)


def remed_summary_15d(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Patients with a repeat visit per day of the 15-day window, newest first."""
    tabs = _t(spark, tables_dir, "opitemrece", "drugitems", "ovstdiag", "doctor_operation", "opdconfig")
    return remed.remed_summary_15d(*tabs, as_of)


def remed_funnel_daily(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Per day of the window: eligible, with prior, repeats and patients."""
    tabs = _t(spark, tables_dir, "opitemrece", "drugitems", "ovstdiag", "doctor_operation")
    return remed.remed_funnel_daily(*tabs, as_of)


def remed_daily_backfill(spark: SparkSession, tables_dir: str, from_day: str = "2026-01-01",
                         to_day: str | None = AS_OF) -> DataFrame:
    """Re-medication count of every day of a long range, as each day's run gave it."""
    tabs = _t(spark, tables_dir, "opitemrece", "drugitems", "ovstdiag", "doctor_operation", "opdconfig")
    return remed.remed_daily_backfill(*tabs, from_day, to_day)


def remed_summary_by_facility(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Repeating patients per recording facility and day."""
    ovst, opdconfig = _t(spark, tables_dir, "ovst", "opdconfig")
    return remed.remed_summary_by_facility(repeat_visits(spark, tables_dir, as_of), ovst, opdconfig)


def remed_summary_by_facility_15d(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Repeating patients per facility and day, every day of the window present."""
    return remed.remed_summary_by_facility_15d(remed_summary_by_facility(spark, tables_dir, as_of), as_of)


def remed_telemedicine_uptake(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Per facility, how many repeat visits were already held by telemedicine."""
    return remed.remed_telemedicine_uptake(repeat_visits(spark, tables_dir, as_of), visit_export_codes(spark, tables_dir))


def remed_visit_differences(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """What keeps eligible visits from repeating their prior visit."""
    tabs = _t(spark, tables_dir, "opitemrece", "drugitems", "ovstdiag", "doctor_operation")
    return remed.remed_visit_differences(remed.assess_current_visits(*tabs, as_of))


def remed_late_corrections(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF,
                           cutoff: str | None = None) -> DataFrame:
    """How each day's count changes once item lines written after ``cutoff`` are included."""
    opitemrece, drugitems, ovstdiag, doctor_operation, opdconfig = _t(
        spark, tables_dir, "opitemrece", "drugitems", "ovstdiag", "doctor_operation", "opdconfig")
    early = opitemrece.where(F.col("last_modified") <= time_lit(cutoff or morning_run(as_of)))
    before = remed.remed_summary_15d(early, drugitems, ovstdiag, doctor_operation, opdconfig, as_of)
    after = remed.remed_summary_15d(opitemrece, drugitems, ovstdiag, doctor_operation, opdconfig, as_of)
    b = before.select(F.to_date("visit_date").alias("visit_date"), F.col(remed.COUNT_COLUMN).alias("before"))
    a = after.select(F.to_date("visit_date").alias("visit_date"), F.col(remed.COUNT_COLUMN).alias("after"))
    return b.join(a, "visit_date").select(
        "visit_date", "before", "after", (F.col("before") != F.col("after")).alias("changed"))


def prior_visit_in_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dispensing visit's latest same-patient visit 20-100 days before."""
    opitemrece, drugitems = _t(spark, tables_dir, "opitemrece", "drugitems")
    return remed.prior_visit_in_band(opitemrece, drugitems)


def visit_pairs_in_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of one patient's dispensing visits 20-100 days apart."""
    opitemrece, drugitems = _t(spark, tables_dir, "opitemrece", "drugitems")
    return remed.visit_pairs_in_band(opitemrece, drugitems)


def daily_distinct_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct patients and visits receiving registered drugs per day."""
    opitemrece, drugitems = _t(spark, tables_dir, "opitemrece", "drugitems")
    return remed.daily_distinct_patients(opitemrece, drugitems)


def visit_facts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The wide visit table, written to ``folder`` for later queries and read back."""
    names = ["ovst", "ovstist", "opdconfig", "ovstdiag", "doctor_operation", "opitemrece", "drugitems"]
    folder = folder or new_folder(spark, "visit-facts")
    facts = patients.visit_facts(*_t(spark, tables_dir, *names))
    facts.write.mode("overwrite").parquet(folder)
    return spark.read.schema(facts.schema).parquet(folder)


def cohort_lost_to_follow_up(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Hypertension or diabetes patients without medicine for more than 100 days, to be recalled."""
    return patients.lost_to_follow_up(*_t(spark, tables_dir, "opitemrece", "drugitems", "ovstdiag"),
                                      visit_export_codes(spark, tables_dir), as_of)


def remed_unchanged_since(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Since when each repeat patient's medicines and diagnoses have been unchanged."""
    return patients.unchanged_since(repeat_visits(spark, tables_dir, as_of), *_t(spark, tables_dir, "opitemrece", "drugitems", "ovstdiag"), as_of)


def active_patients_trailing(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Exact patients under treatment in the 15 and the 100 days up to each day.

    The bitmaps below ``folder`` serve any other range too, see ``wardline.plans.patient_days``.
    """
    visits = remed.dispensing_visits(*_t(spark, tables_dir, "opitemrece", "drugitems")).withColumnRenamed("vstdate", "day")
    folder = folder or new_folder(spark, "patient-days")
    patient_days.store_patient_days(visits, folder, longest=100)
    index = patient_days.read_patient_days(spark, folder)
    return patient_days.active_patients_trailing(index.where("level = 0"), index)


def approx_daily_distinct_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct patients receiving registered drugs per day."""
    opitemrece, drugitems = _t(spark, tables_dir, "opitemrece", "drugitems")
    return remed.approx_daily_distinct_patients(opitemrece, drugitems)


# --- data quality ----------------------------------------------------------

def orphan_item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item lines naming a visit number missing from the visit table."""
    opitemrece, ovst = _t(spark, tables_dir, "opitemrece", "ovst")
    return quality.orphan_item_lines(opitemrece, ovst)


def item_lines_without_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item lines with no patient number."""
    (opitemrece,) = _t(spark, tables_dir, "opitemrece")
    return quality.item_lines_without_patient(opitemrece)


def duplicate_item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item lines entered more than once with identical values."""
    (opitemrece,) = _t(spark, tables_dir, "opitemrece")
    return quality.duplicate_item_lines(opitemrece)


def null_basket_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispensing visits whose basket can never match (all totals unknown)."""
    opitemrece, drugitems = _t(spark, tables_dir, "opitemrece", "drugitems")
    return quality.null_basket_visits(opitemrece, drugitems)


def visits_without_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispensing visits with no recorded diagnosis."""
    opitemrece, drugitems, ovstdiag = _t(spark, tables_dir, "opitemrece", "drugitems", "ovstdiag")
    return quality.visits_without_diagnosis(opitemrece, drugitems, ovstdiag)


def split_day_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit numbers with registered drug lines on more than one day."""
    opitemrece, drugitems = _t(spark, tables_dir, "opitemrece", "drugitems")
    return quality.split_day_visits(opitemrece, drugitems)


def orphan_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedure rows naming a visit number missing from the visit table."""
    doctor_operation, ovst = _t(spark, tables_dir, "doctor_operation", "ovst")
    return quality.orphan_procedures(doctor_operation, ovst)


# --- user SQL ----------------------------------------------------------------

# An example of a site's own report: how often registered drugs were dispensed each month,
# by whether the drug is still in use.
DISPENSING_STATEMENTS = (
    "CREATE OR REPLACE TEMPORARY VIEW drug_state AS SELECT icode, istatus = 'Y' AS in_use FROM drugitems",
    """SELECT trunc(vstdate, 'MM') AS month, in_use, count(*) AS lines, sum(qty) AS quantity
       FROM opitemrece JOIN drug_state USING (icode)
       WHERE vstdate <= to_date(:as_of) AND (:start IS NULL OR vstdate >= to_date(:start))
       GROUP BY ALL ORDER BY month, in_use""",
)


def custom_sql_report(spark: SparkSession, tables_dir: str, statements=DISPENSING_STATEMENTS,
                      as_of: str | None = AS_OF, start: str | None = None) -> DataFrame:
    """Run user SQL statements over the source tables; the last result set is the report.

    Statements may use ``:as_of`` and ``:start``, which is NULL unless given: all days up to the report day.
    """
    from wardline.sources.sql import run_sql
    names = ["ovst", "opitemrece", "ovstdiag", "doctor_operation", "drugitems", "ovstist", "opdconfig"]
    return run_sql(spark, load_tables(spark, tables_dir, names), statements, {"as_of": str(to_pydate(as_of)), "start": start})
