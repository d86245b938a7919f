"""The receiving side of the visit-type dashboard, as table rules.

Posted bodies are decoded with Spark's VARIANT type, checked, acknowledged
and applied to the stored per-facility daily table.  An applied record
replaces the whole stored row with its (hoscode, visit_date); within a body a
later position wins and across bodies a larger payload id wins.  Applying is
a versioned merge (the greatest (payload_id, position) per key wins), so the
result does not depend on batch order and re-posting a body changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import bodies as B
from wardline.functions.dates import in_session_zone

KEYS = ("hoscode", "visit_date")
COUNTS = ("visit_type_2", "visit_type_3", "visit_type_5")
SHORT = {"visit_type_2": "v2", "visit_type_3": "v3", "visit_type_5": "v5"}

# Acknowledgement texts of the receiver, by outcome.
ACK_SUCCESS = (200, "success", "Data processed successfully")
ACK_MISSING_KEY = (400, "error", "hoscode and visit_date are required for each record")
ACK_EMPTY_OR_INVALID = (400, "error", "Payload is empty or invalid")

FIVE_DIGITS = r"^[0-9]{5}\z"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


RECORD_FIELDS = {"_h": "hoscode", "_d": "visit_date", "_c2": "visit_type_2", "_c3": "visit_type_3",
                 "_c5": "visit_type_5"}
COUNT_ALIAS = {"visit_type_2": "_c2", "visit_type_3": "_c3", "visit_type_5": "_c5"}


def decode(payloads: DataFrame) -> DataFrame:
    """Per body: its records (array of variants), ``valid``, ``reason`` and ``n_records``."""
    recs = B.records_of(payloads.select("payload_id", "received_at", "body"), "body")
    missing = F.exists("_recs", lambda r: B.key_missing(r, "hoscode") | B.key_missing(r, "visit_date"))
    reason = F.when(F.col("_recs").isNull(), "empty_or_invalid").when(missing, "missing_key")
    with_reason = recs.select("payload_id", "received_at", "_recs", reason.alias("reason"))
    return with_reason.select(
        "payload_id", "received_at", "_recs", F.col("reason").isNull().alias("valid"), "reason",
        F.when(F.col("_recs").isNotNull(), F.size("_recs")).cast("long").alias("n_records"),
    )


def payload_validation(payloads: DataFrame) -> DataFrame:
    """Every body: accepted (``valid``), or rejected as ``empty_or_invalid`` / ``missing_key``."""
    return decode(payloads).select("payload_id", "valid", "reason", "n_records")


def _described(rows: DataFrame) -> DataFrame:
    return B.described(rows.withColumn("position", F.col("position").cast("int")), RECORD_FIELDS)


def payload_records(payloads: DataFrame, kinds: bool = False) -> DataFrame:
    """One row per record of every decodable body, field values as sent (text).

    With ``kinds``, ``_text_<count>`` says whether a count was sent as text.
    """
    marked = payloads.select("payload_id", "body", B.numbers_as_written("body").alias("_marked"))
    texts = B.records_of(B.records_of(marked, "body"), "_marked", "_texts")
    r = _described(texts.select("payload_id", F.posexplode(F.when(F.col("_recs").isNotNull(), F.col("_texts"))).alias("position", "_rec")))
    return r.select("payload_id", "position", B.text_as_written("_h").alias("hoscode"), B.text_as_written("_d").alias("visit_date"),
                    *[B.text_as_written(COUNT_ALIAS[c]).alias(SHORT[c]) for c in COUNTS],
                    *[B.is_text(COUNT_ALIAS[c]).alias(f"_text_{c}") for c in COUNTS if kinds])


def judged(payloads: DataFrame, hospital: DataFrame) -> DataFrame:
    """Every record of the accepted bodies with its checks, and one row without ``position`` per rejected body.

    Answers, applied records and daily figures all derive from these rows, so
    a body is decoded once.
    """
    # A filter on accepted bodies would be pushed below the decoding
    # projections and parse every body again inside the predicate.
    r = _described(decode(payloads).select(
        "payload_id", "received_at", "valid", "reason", "n_records",
        F.posexplode_outer(F.when(F.col("valid"), F.col("_recs"))).alias("position", "_rec")))
    code_ok = F.coalesce(F.col("_h_s").rlike(FIVE_DIGITS), F.lit(False))
    parsed_day = F.try_to_date("_d_s", "yyyy-MM-dd")
    date_ok = F.coalesce(F.col("_d_s").rlike(ISO_DAY) & parsed_day.isNotNull(), F.lit(False))
    cut = {c: B.number_cut(COUNT_ALIAS[c]) for c in COUNTS}
    counts_ok = F.lit(True)
    for c in COUNTS:
        counts_ok = counts_ok & F.coalesce(F.col(f"_absent_{SHORT[c]}") | (F.col(f"_cut_{c}") >= 0),
                                           F.lit(False))
    body = ["payload_id", "received_at", "valid", "reason", "n_records"]
    with_cut = r.select(*body, "position", "_h_k", "_h_s", "_d_s",
                        *[B.is_absent_or_null(COUNT_ALIAS[c]).alias(f"_absent_{SHORT[c]}") for c in COUNTS],
                        *[cut[c].alias(f"_cut_{c}") for c in COUNTS])
    rows = with_cut.select(
        *body, "position",
        F.when(code_ok, F.col("_h_s")).alias("_code"), F.col("_h_s").alias("hoscode"),
        F.when(date_ok, parsed_day).alias("visit_date"),
        code_ok.alias("code_ok"), date_ok.alias("date_ok"), counts_ok.alias("counts_ok"),
        *[F.when(F.col(f"_absent_{SHORT[c]}"), F.lit(0).cast("long")).otherwise(F.col(f"_cut_{c}")).alias(c)
          for c in COUNTS],
        *[f"_absent_{SHORT[c]}" for c in COUNTS],
    )
    register = hospital.select(F.col("hospcode").alias("_code")).where(F.col("_code").isNotNull()) \
        .distinct().withColumn("_registered", F.lit(True))
    j = rows.join(register, "_code", "left")
    registered = F.col("code_ok") & F.col("_registered").isNotNull()
    return j.withColumn("registered", registered) \
        .withColumn("ok", F.col("registered") & F.col("date_ok") & F.col("counts_ok"))


def payload_record_checks(payloads: DataFrame, hospital: DataFrame) -> DataFrame:
    """Per record of an accepted body: code, register, date and count checks."""
    return judged(payloads, hospital).where(F.col("position").isNotNull()).select(
        "payload_id", "position", "code_ok", "registered", "date_ok", "counts_ok", "ok")


def applied_records(payloads: DataFrame, hospital: DataFrame) -> DataFrame:
    """The records the receiver applies, shaped to the stored row.

    Counts absent or NULL become 0, numbers are cut toward zero.  Keeps the
    ``_absent_v*`` flags for callers that report resets.
    """
    return applied_of(judged(payloads, hospital))


def applied_of(rows: DataFrame) -> DataFrame:
    """The records that the receiver applies among ``judged`` rows."""
    return rows.where(F.col("ok")).select(
        "payload_id", "position", "received_at", "hoscode", "visit_date", *COUNTS,
        *[f"_absent_{SHORT[c]}" for c in COUNTS])


def payload_records_normalized(payloads: DataFrame, hospital: DataFrame) -> DataFrame:
    """Usable records of accepted bodies with typed key and whole counts."""
    return applied_records(payloads, hospital).select("payload_id", "position", *KEYS, *COUNTS)


def payload_acknowledgements(payloads: DataFrame, hospital: DataFrame) -> DataFrame:
    """The receiver's answer to every body: code, status, message and counts."""
    return answers_of(judged(payloads, hospital))


def answers_of(rows: DataFrame) -> DataFrame:
    """One answer per body of ``judged`` rows."""
    per_body = rows.groupBy("payload_id", "valid", "reason", "n_records").agg(
        F.count_distinct(F.when(F.col("ok"), F.struct(*KEYS))).alias("_affected"))

    def pick(i: int) -> Column:
        return (F.when(F.col("valid"), F.lit(ACK_SUCCESS[i]))
                .when(F.col("reason") == "missing_key", F.lit(ACK_MISSING_KEY[i]))
                .otherwise(F.lit(ACK_EMPTY_OR_INVALID[i])))

    return per_body.select(
        "payload_id", pick(0).cast("int").alias("code"), pick(1).alias("status"), pick(2).alias("message"),
        F.when(F.col("valid"), F.col("n_records")).alias("records_processed"),
        F.when(F.col("valid"), F.col("_affected")).alias("affected_rows"),
    )


def repeated_payload_bodies(payloads: DataFrame) -> DataFrame:
    """Body texts posted two or more times, with first and last ids and arrival times."""
    groups = payloads.where(F.col("body").isNotNull()).groupBy("body").agg(
        F.min("payload_id").alias("first_payload_id"), F.max("payload_id").alias("last_payload_id"),
        F.count(F.lit(1)).alias("n_posts"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return in_session_zone(groups.where(F.col("n_posts") >= 2).drop("body"))


def payload_daily_intake(payloads: DataFrame, hospital: DataFrame) -> DataFrame:
    """Per arrival day: bodies, accepted, rejected, records applied and skipped."""
    first = F.coalesce("position", F.lit(0)) == 0  # one such row per body
    return judged(payloads, hospital).groupBy(F.to_date("received_at").alias("arrival_date")).agg(
        F.count_if(first).alias("bodies"), F.count_if(first & F.col("valid")).alias("accepted"),
        F.count_if(first & ~F.col("valid")).alias("rejected"),
        F.count_if("ok").alias("records_applied"),
        F.count_if(F.col("position").isNotNull() & ~F.col("ok")).alias("records_skipped"))


def stored_rows(stored: DataFrame) -> DataFrame:
    """The stored table reduced to one row per key with an initial version."""
    return stored.dropDuplicates(list(KEYS)).select(
        *KEYS, *COUNTS, F.lit(-1).cast("long").alias("payload_id"), F.lit(-1).alias("position"))


def payload_count_resets(payloads: DataFrame, stored: DataFrame, hospital: DataFrame) -> DataFrame:
    """Applied records that omit or null a count and so reset a stored non-zero value.

    The value replaced is the previous applied record's for the key (by
    version), or the original stored row's for the first one.
    """
    applied = applied_records(payloads, hospital)
    by_key = Window.partitionBy(*KEYS).orderBy("payload_id", "position")
    original = stored_rows(stored).select(*KEYS, *[F.col(c).alias(f"_orig_{SHORT[c]}") for c in COUNTS])
    j = applied.join(original, list(KEYS), "left").select(
        "*", F.lag("payload_id").over(by_key).isNull().alias("_first"),
        *[F.lag(c).over(by_key).alias(f"_prev_{SHORT[c]}") for c in COUNTS])
    rows = []
    for c in COUNTS:
        s = SHORT[c]
        old = F.when(F.col("_first"), F.col(f"_orig_{s}")).otherwise(F.col(f"_prev_{s}"))
        rows.append(F.when(F.col(f"_absent_{s}"), F.struct(F.lit(c).alias("field"), old.alias("old_value"))))
    exploded = j.select("payload_id", "position", *KEYS, F.explode(F.array(*rows)).alias("_r"))
    return exploded.where(F.col("_r").isNotNull() & (F.col("_r.old_value") != 0)).select(
        "payload_id", "position", F.col("_r.field").alias("field"), *KEYS,
        F.col("_r.old_value").cast("long").alias("old_value"))
