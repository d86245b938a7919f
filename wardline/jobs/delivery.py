"""Delivery jobs: payload text, dry runs, scheduled syncs and their counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.jobs import AS_OF
from wardline.jobs.reports import remed_summary_15d, visit_type_daily_counts
from wardline.plans import delivery as dl
from wardline.schemas import REMED_CONTRACT, VISIT_TYPE_CONTRACT
from wardline.sinks import ledger as sent
from wardline.sinks.http import DEFAULT_TIMEOUT, Transport, post_bodies
from wardline.workspace import settled

# Records per request body when the visit-type report is sent in batches.
BATCH_SIZE = 500


def visit_type_payload_batches(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF,
                               batch_size: int = BATCH_SIZE) -> DataFrame:
    """The visit-type report as JSON bodies of at most ``batch_size`` records."""
    report = visit_type_daily_counts(spark, tables_dir, as_of)
    records = dl.prepared(report, VISIT_TYPE_CONTRACT)
    return dl.batched_bodies(records, VISIT_TYPE_CONTRACT, batch_size)


def remed_summary_payload(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """The re-medication summary as the single JSON body the job posts."""
    report = remed_summary_15d(spark, tables_dir, as_of)
    records = dl.prepared(report, REMED_CONTRACT)
    body = dl.single_body(records, REMED_CONTRACT, "spaced", descending=True)
    return body.select("n_records", F.col("payload").alias("body"))


def visit_type_dry_run(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """The compact visit-type payload, validated, sending nothing."""
    return dl.dry_run(visit_type_daily_counts(spark, tables_dir, as_of), VISIT_TYPE_CONTRACT)


def remed_summary_dry_run(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """The pretty-printed re-medication payload, validated, sending nothing."""
    return dl.dry_run(remed_summary_15d(spark, tables_dir, as_of), REMED_CONTRACT, pretty=True,
                      descending=True)


def sync_run_counts(spark: SparkSession, tables_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Rows fetched and records prepared by each scheduled job."""
    vt = dl.run_counts(visit_type_daily_counts(spark, tables_dir, as_of), VISIT_TYPE_CONTRACT, "visit_type")
    rs = dl.run_counts(remed_summary_15d(spark, tables_dir, as_of), REMED_CONTRACT, "remed_summary")
    return vt.unionByName(rs)


def visit_type_sync(spark: SparkSession, tables_dir: str, url: str, as_of: str | None = AS_OF,
                    transport: Transport | None = None, timeout: float = DEFAULT_TIMEOUT,
                    batch_size: int | None = BATCH_SIZE) -> dl.SyncResult:
    """Scheduled visit-type job: compute, validate and deliver strictly."""
    report = visit_type_daily_counts(spark, tables_dir, as_of)
    return dl.sync(report, VISIT_TYPE_CONTRACT, url, strict=True, transport=transport, timeout=timeout,
                   batch_size=batch_size)


def remed_summary_sync(spark: SparkSession, tables_dir: str, url: str, as_of: str | None = AS_OF,
                       transport: Transport | None = None, timeout: float = DEFAULT_TIMEOUT) -> dl.SyncResult:
    """Scheduled re-medication job: compute, validate and deliver leniently."""
    report = remed_summary_15d(spark, tables_dir, as_of)
    return dl.sync(report, REMED_CONTRACT, url, strict=False, transport=transport, timeout=timeout)


def visit_type_post(spark: SparkSession, tables_dir: str, url: str, as_of: str | None = AS_OF,
                    transport: Transport | None = None, timeout: float = DEFAULT_TIMEOUT,
                    batch_size: int = BATCH_SIZE) -> DataFrame:
    """Post the visit-type bodies and return one receipt per body (materialised once)."""
    bodies = visit_type_payload_batches(spark, tables_dir, as_of, batch_size)
    return settled(post_bodies(settled(bodies), url, timeout, transport))


def delivery_receipts(spark: SparkSession, tables_dir: str, url: str, as_of: str | None = AS_OF,
                      transport: Transport | None = None, strict: bool = True) -> DataFrame:
    """Receipts of a visit-type delivery with each body's success under the policy."""
    receipts = visit_type_post(spark, tables_dir, url, as_of, transport)
    return dl.receipt_outcomes(receipts, strict)


def deliver_visit_types(spark: SparkSession, tables_dir: str, url: str, ledger: str, as_of: str | None = AS_OF,
                        transport: Transport | None = None, timeout: float = DEFAULT_TIMEOUT,
                        batch_size: int = BATCH_SIZE) -> DataFrame:
    """Send the visit-type bodies that ``ledger`` has no answer for; returns all attempts recorded there.

    Every record is validated before any body is sent.  Raises ``DeliveryError`` when bodies are left
    without an answer; running again sends only those.
    """
    bodies = settled(visit_type_payload_batches(spark, tables_dir, as_of, batch_size))
    left = sent.deliver(bodies, url, ledger, timeout, transport)
    if left:
        raise dl.DeliveryError(f"visit_type: no answer to bodies {', '.join(map(str, left))}")
    return sent.attempts(spark, ledger)
