"""Receiver jobs: decode, check, acknowledge and apply posted bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.jobs import AS_OF
from wardline.jobs.delivery import visit_type_payload_batches
from wardline.operators.latest import latest_per_key
from wardline.plans import receiver as rc
from wardline.plans import rescue, stored_history
from wardline.plans.refresh import read_destination, seed_destination
from wardline.schemas import STORED_VISIT_TYPE
from wardline.sinks.tables import read_keyed, write_upsert
from wardline.sources.tables import load_tables
from wardline.workspace import new_folder, settled


def payload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted or rejected, and why, for every posted body."""
    return rc.payload_validation(load_tables(spark, tables_dir, ["payloads"])["payloads"])


def payload_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every decodable body, values as sent."""
    return rc.payload_records(load_tables(spark, tables_dir, ["payloads"])["payloads"])


def payload_record_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility, date and count checks of every record of an accepted body."""
    t = load_tables(spark, tables_dir, ["payloads", "hospital"])
    return rc.payload_record_checks(t["payloads"], t["hospital"])


def payload_records_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable records shaped to the stored row."""
    t = load_tables(spark, tables_dir, ["payloads", "hospital"])
    return rc.payload_records_normalized(t["payloads"], t["hospital"])


def payload_acknowledgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receiver's answer to every body."""
    t = load_tables(spark, tables_dir, ["payloads", "hospital"])
    return rc.payload_acknowledgements(t["payloads"], t["hospital"])


def repeated_payload_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body texts posted more than once."""
    return rc.repeated_payload_bodies(load_tables(spark, tables_dir, ["payloads"])["payloads"])


def payload_count_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applied records that reset a stored non-zero count to zero by omitting it."""
    t = load_tables(spark, tables_dir, ["payloads", "visit_type_daily", "hospital"])
    return rc.payload_count_resets(t["payloads"], t["visit_type_daily"], t["hospital"])


def payload_daily_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies and records received per arrival day."""
    t = load_tables(spark, tables_dir, ["payloads", "hospital"])
    return rc.payload_daily_intake(t["payloads"], t["hospital"])


def payload_receiver_ingest(spark: SparkSession, tables_dir: str, destination: str | None = None,
                            acknowledgements: str | None = None) -> DataFrame:
    """Apply every accepted body to the stored table; write acknowledgements and the table.

    Returns the merged destination table read back from where it was written.
    """
    t = load_tables(spark, tables_dir, ["payloads", "visit_type_daily", "hospital"])
    return receive(spark, t["payloads"], t["hospital"], t["visit_type_daily"], destination, acknowledgements)


def receive(spark: SparkSession, payloads: DataFrame, hospital: DataFrame, stored: DataFrame,
            destination: str | None = None, acknowledgements: str | None = None) -> DataFrame:
    """Answer ``payloads`` and merge their usable records into ``destination``, which starts as ``stored``."""
    run = new_folder(spark, "receiver")
    destination = destination or f"{run}/visit_type_daily"
    if read_keyed(spark, destination, STORED_VISIT_TYPE) is None:
        seed_destination(spark, stored, destination, STORED_VISIT_TYPE)
    rows = settled(rc.judged(payloads, hospital))
    rc.answers_of(rows).write.mode("overwrite").parquet(acknowledgements or f"{run}/acknowledgements")
    latest = latest_per_key(rc.applied_of(rows), list(rc.KEYS), ["payload_id", "position"])
    write_upsert(spark, latest, destination, list(rc.KEYS), STORED_VISIT_TYPE)
    return read_destination(spark, destination, STORED_VISIT_TYPE)


def visit_type_end_to_end(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """The visit-type report encoded as request bodies and received again, without a network between."""
    bodies = visit_type_payload_batches(spark, tables_dir, as_of)
    posted = bodies.select(F.col("batch_no").cast("long").alias("payload_id"),
                           F.localtimestamp().alias("received_at"), "body")
    t = load_tables(spark, tables_dir, ["visit_type_daily", "hospital"])
    return receive(spark, posted, t["hospital"], t["visit_type_daily"])


def visit_type_stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that each stored facility-day has had, and the body that set it."""
    t = load_tables(spark, tables_dir, ["payloads", "visit_type_daily", "hospital"])
    return stored_history.stored_history(t["payloads"], t["visit_type_daily"], t["hospital"])


def facility_reporting_gaps(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Stretches of days for which a registered facility has sent nothing."""
    hospital = load_tables(spark, tables_dir, ["hospital"])["hospital"]
    return stored_history.reporting_gaps(payload_receiver_ingest(spark, tables_dir), hospital, as_of)


def telemedicine_regional_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly visits by type and share of telemedicine per facility, province and region."""
    hospital = load_tables(spark, tables_dir, ["hospital"])["hospital"]
    return stored_history.regional_summary(payload_receiver_ingest(spark, tables_dir), hospital)


def payload_rescue(spark: SparkSession, tables_dir: str, destination: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Repair skipped records, store those that nothing newer has overtaken, and quarantine the unusable ones."""
    t = load_tables(spark, tables_dir, ["payloads", "visit_type_daily", "hospital"])
    run = new_folder(spark, "rescue")
    destination = destination or f"{run}/visit_type_daily"
    receive(spark, t["payloads"], t["hospital"], t["visit_type_daily"], destination)
    found = settled(rescue.rescued_records(t["payloads"], t["hospital"]))
    write_upsert(spark, found.where("outcome = 'store'"), destination, list(rc.KEYS), STORED_VISIT_TYPE)
    unusable = found.where("outcome = 'unusable'").select("payload_id", "position")
    rc.payload_records(t["payloads"]).join(unusable, ["payload_id", "position"]).write.mode("overwrite").parquet(
        quarantine or f"{run}/quarantine")
    return found
