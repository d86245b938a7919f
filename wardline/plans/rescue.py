"""Records that the receiver skipped only because of how they were written.

A skipped record is written anew with its values repaired, and judged again by the receiver's own rules.
Repairs keep the meaning: white space around a value goes, digits of other scripts become ASCII
ones, facility codes get their leading zeros, months and days their zero, and a count sent as text
is the whole number that it spells.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.plans import receiver as rc

DIGITS = "".join(c for c in map(chr, range(0x80, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd")
VALUES = "".join(str(unicodedata.digit(c)) for c in DIGITS)
SPACE_AROUND = r"(?U)^\s+|\s+\z"


def _tidy(text: Column) -> Column:
    return F.translate(F.regexp_replace(text, SPACE_AROUND, ""), DIGITS, VALUES)


def _field(name: str, value: Column) -> Column:
    """A JSON field from a value's JSON text; nothing for NULL."""
    return F.concat(F.lit(f'"{name}":'), value)


def _quoted(text: Column) -> Column:
    """A text as a JSON string."""
    return F.regexp_extract(F.to_json(F.struct(text.alias("t"))), r'(?s)^\{"t":(.*)\}\z', 1)


def _repaired(records: DataFrame) -> DataFrame:
    """The repaired text of every record as a posted body; ``payload_id`` holds the record's id and position."""
    code, day = _tidy(F.col("hoscode")), _tidy(F.col("visit_date"))
    code = F.when(code.rlike(r"^[0-9]{1,4}\z"), F.lpad(code, 5, "0")).otherwise(code)
    for _ in range(2):  # a month and a day of one digit
        day = F.regexp_replace(day, r"^([0-9]{4}(?:-[0-9]{2})?)-([0-9])(-[0-9]{1,2})?\z", "$1-0$2$3")
    fields = [_field("hoscode", _quoted(code)), _field("visit_date", _quoted(day))]
    for c in rc.COUNTS:
        sent = F.col(rc.SHORT[c])
        tidy = _tidy(sent)
        number = F.when(tidy == "", F.lit("0")).when(tidy.rlike(r"^[+-]?[0-9]+\z"), tidy.try_cast("long").cast("string"))
        spelled = F.coalesce(number, _quoted(sent))
        fields.append(_field(c, F.when(F.col(f"_text_{c}"), spelled).otherwise(sent)))
    return records.select(F.struct("payload_id", "position").alias("payload_id"), "received_at",
                          F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}")).alias("body"))


def rescued_records(payloads: DataFrame, hospital: DataFrame) -> DataFrame:
    """Every skipped record of a valid body with its ``outcome`` and, unless ``unusable``, its repaired values.

    ``outdated`` records were overtaken by a later one for the same facility and day; ``store`` ones weren't.
    """
    judged = rc.judged(payloads, hospital).where(F.col("position").isNotNull())
    skipped = judged.where(~F.col("ok")).select("payload_id", "position", "received_at")
    sent = rc.payload_records(payloads, kinds=True)
    again = rc.judged(_repaired(skipped.join(sent, ["payload_id", "position"])), hospital)
    usable = F.coalesce("ok", F.lit(False))
    rows = again.select("payload_id.*", usable.alias("_usable"), *[F.when(usable, F.col(c)).alias(c) for c in (*rc.KEYS, *rc.COUNTS)])
    place = F.struct("payload_id", "position")
    good = judged.where("ok").select(*rc.KEYS, place.alias("_at")).unionByName(rows.where("_usable").select(*rc.KEYS, place.alias("_at")))
    newest = good.groupBy(*rc.KEYS).agg(F.max("_at").alias("_newest"))
    outcome = F.when(~F.col("_usable"), "unusable").when(F.col("_newest") > place, "outdated").otherwise("store")
    return rows.join(newest, list(rc.KEYS), "left").select("payload_id", "position", outcome.alias("outcome"), *rc.KEYS, *rc.COUNTS)
