"""Shaping, validating, encoding and delivering a report to the receiver.

A report is shaped to its record contract (keys as text, counts as whole
numbers), validated as its own action before anything is produced or sent
(a row without facility or date fails the whole run), encoded as JSON
bodies and posted.  Visit types deliver strictly (an error status or a
non-JSON success answer fails the run); re-medication leniently (the answer
is recorded and the run succeeds).  An unreachable receiver fails both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.bodies import is_one_value
from wardline.functions.counts import as_count, as_key_text, missing_key
from wardline.functions.jsontext import array_text, json_number, json_string, object_text
from wardline.operators.latest import ordinal
from wardline.schemas import Contract
from wardline.sinks.http import DEFAULT_TIMEOUT, Transport, post_bodies
from wardline.workspace import settled


class DeliveryError(RuntimeError):
    """The run failed: invalid records, an unreachable receiver, or a strict-policy answer."""


def normalize(df: DataFrame, contract: Contract) -> DataFrame:
    """The contract's fields only, keys as text and counts as whole numbers (missing or NULL as 0).

    Adds ``_bad``: true for a row whose key is absent, NULL, empty or zero.
    """
    bad = F.lit(False)
    for k in contract.keys:
        bad = bad | missing_key(df, k)
    return df.select(*[as_key_text(df, k) for k in contract.keys],
                     *[as_count(df, c) for c in contract.counts], bad.alias("_bad"))


def prepared(df: DataFrame, contract: Contract) -> DataFrame:
    """The shaped records, computed once, so that exactly the rows checked here are sent.

    Raises ``DeliveryError`` when any record lacks a key.
    """
    shaped = settled(normalize(df, contract))
    bad = shaped.where("_bad").count()
    if bad:
        raise DeliveryError(f"{contract.name}: {bad} record(s) missing " + " or ".join(contract.keys))
    return shaped.drop("_bad")


def record_text(contract: Contract, style: str) -> Column:
    """The JSON text of one normalised record, fields in contract order."""
    fields = [(k, json_string(F.col(k))) for k in contract.keys]
    fields += [(c, json_number(F.col(c))) for c in contract.counts]
    return object_text(fields, style)


def single_body(records: DataFrame, contract: Contract, style: str,
                descending: bool = False) -> DataFrame:
    """One row: ``payload`` holding every record in key order, and ``n_records``.

    No records give ``[]``.  All records go into one text, as a dry run
    prints them; use ``batched_bodies`` to bound each body.
    """
    item = F.struct(*[F.col(k) for k in contract.keys], record_text(contract, style).alias("_text"))
    agg = records.agg(F.sort_array(F.collect_list(item), asc=not descending).alias("_items"))
    texts = F.transform("_items", lambda x: x["_text"])
    return agg.select(array_text(texts, style).alias("payload"), F.size("_items").cast("long").alias("n_records"))


def batched_bodies(records: DataFrame, contract: Contract, batch_size: int,
                   style: str = "spaced") -> DataFrame:
    """Bodies of at most ``batch_size`` records each, in key order: batch_no, n_records, body.

    Records are numbered across the whole report without gathering it in
    one task (per-facility offsets, then numbering inside each facility).
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    first, *rest = contract.keys
    numbered = ordinal(records, first, rest, "_n")
    batch = ((F.col("_n") - 1) / batch_size).cast("long") + 1
    item = F.struct(F.col("_n"), record_text(contract, style).alias("_text"))
    grouped = numbered.groupBy(batch.cast("int").alias("batch_no")).agg(
        F.sort_array(F.collect_list(item)).alias("_items"))
    texts = F.transform("_items", lambda x: x["_text"])
    return grouped.select("batch_no", F.size("_items").cast("long").alias("n_records"),
                          array_text(texts, style).alias("body"))


def dry_run(df: DataFrame, contract: Contract, pretty: bool = False, descending: bool = False) -> DataFrame:
    """The payload exactly as it would be sent, after validating keys; sends nothing."""
    return single_body(prepared(df, contract), contract, "pretty" if pretty else "compact", descending)


@dataclass
class SyncResult:
    """What a delivery run did: records sent, receipts, and the run's counts."""

    records: DataFrame
    receipts: DataFrame | None
    rows_fetched: int
    records_prepared: int


def check_receipts(receipts: DataFrame, strict: bool, name: str) -> None:
    """Raise ``DeliveryError`` for the first body whose delivery failed under the policy."""
    failed = receipt_outcomes(receipts, strict).where(~F.col("succeeded")).orderBy("batch_no").first()
    if failed:
        raise DeliveryError(f"{name}: body {failed['batch_no']} failed: " + (
            failed["error"] or f"status {failed['status_code']}, answer {failed['response']!r}"))


def sync(df: DataFrame, contract: Contract, url: str | None, *, strict: bool = True,
         transport: Transport | None = None, timeout: float = DEFAULT_TIMEOUT,
         batch_size: int | None = None, dry_run_only: bool = False) -> SyncResult:
    """Shape, validate and deliver a report; see the module description for the policy.

    Nothing is sent when a key is missing, when there are no records, or in a
    dry run.  Bodies hold at most ``batch_size`` records each, or all of them
    when it is None, which suits short reports only: one task builds that text.
    """
    records = prepared(df, contract)
    rows = records.count()
    if dry_run_only or rows == 0:
        return SyncResult(records, None, rows, rows)
    if url is None:
        raise DeliveryError(f"{contract.name}: no receiver address")
    if batch_size is None:
        bodies = single_body(records, contract, "spaced").select(
            F.lit(1).alias("batch_no"), F.col("payload").alias("body"))
    else:
        bodies = batched_bodies(records, contract, batch_size).select("batch_no", "body")
    receipts = settled(post_bodies(settled(bodies), url, timeout, transport))
    check_receipts(receipts, strict, contract.name)
    return SyncResult(records, receipts, rows, rows)


def receipt_outcomes(receipts: DataFrame, strict: bool) -> DataFrame:
    """Each receipt with ``succeeded`` under the given policy and the answer decoded.

    Strict: success needs a status below 400 and an answer of exactly one JSON value.  Lenient:
    any answer counts; only an unreachable receiver fails.
    """
    answered = F.col("error").isNull()
    ok = answered & (F.col("status_code") < 400) & is_one_value("response") if strict else answered
    return receipts.select("batch_no", "status_code", "response", "error",
                           F.lit("strict" if strict else "lenient").alias("policy"),
                           F.coalesce(ok, F.lit(False)).alias("succeeded"))


def run_counts(df: DataFrame, contract: Contract, job: str) -> DataFrame:
    """One row (job, rows_fetched, records_prepared), or none when validation would fail."""
    shaped = normalize(df, contract)
    agg = shaped.agg(F.count(F.lit(1)).alias("rows_fetched"), F.count_if(F.col("_bad")).alias("_bad"))
    return agg.where(F.col("_bad") == 0).select(
        F.lit(job).alias("job"), "rows_fetched", F.col("rows_fetched").alias("records_prepared"))
