"""Decoding of posted JSON bodies with Spark's VARIANT type.

A body is parsed once into a variant; its records, field kinds and field text
are read from the variant with built-in expressions, so no Python runs per
row.  Text that is not JSON, is cut short, or carries text after the JSON value,
is invalid.  An object that repeats a field name is treated as not JSON,
since its record would be ambiguous.

The helpers are used in stages (parse, then kind, then records; extract a
field, then its kind, then its text), each stage a separate projection over
named columns.  Spark keeps such projections apart when a costly expression
is referenced more than once, so every body is parsed once and every field
extracted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_body(body: str | Column) -> Column:
    """The body as a variant; NULL for NULL, blank, truncated or non-JSON text."""
    return F.try_parse_json(_c(body))


def _before_digest(text: str | Column) -> Column:
    """The text and its hash as the elements of one JSON array.

    The parser stops after the first complete value.  Wrapped like this, the text is one
    JSON value exactly when the array has two elements and ends in that hash.
    """
    wrapped = F.concat(F.lit("["), _c(text), F.lit(',"'), F.sha2(_c(text), 256), F.lit('"]'))
    return F.try_variant_get(parse_body(wrapped), "$", "array<variant>")


def is_one_value(text: str | Column) -> Column:
    """Whether a text is exactly one JSON value; false for NULL."""
    pair = _before_digest(text)
    ends_well = F.try_variant_get(F.get(pair, 1), "$", "string") == F.sha2(_c(text), 256)
    return F.coalesce((F.size(pair) == 2) & ends_well, F.lit(False))


# A JSON string, a JSON number outside strings, and the sign before a number that is kept as text.
STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
NUMBER = r"-?[0-9][0-9.eE+-]*"
AS_WRITTEN = "\ue000"


def numbers_as_written(body: str | Column) -> Column:
    """A JSON text with every number turned into a string that keeps its digits, after ``AS_WRITTEN``.

    Parsers change numbers (3.70 to 3.7, 1e2 to 100.0).  Only for text known to be JSON: a
    malformed number becomes a string as well.
    """
    between = F.transform(F.split(_c(body), STRING, -1), lambda t: F.regexp_replace(t, NUMBER, f'"{AS_WRITTEN}$0"'))
    strings = F.concat(F.regexp_extract_all(_c(body), F.lit(STRING), 0), F.array(F.lit("")))
    return F.array_join(F.zip_with(between, strings, lambda a, b: F.concat(a, b)), "")


def text_as_written(alias: str) -> Column:
    """A described field of such a text: strings decoded, numbers as written, other values as their JSON text."""
    whole = text(alias)
    return F.when(F.col(f"{alias}_k") == "STRING", F.ltrim(whole, F.lit(AS_WRITTEN))).otherwise(
        F.regexp_replace(whole, f'"{AS_WRITTEN}([^"]*)"', "$1"))


def is_text(alias: str) -> Column:
    """Whether a described field of such a text was sent as a string."""
    return F.coalesce((F.col(f"{alias}_k") == "STRING") & ~F.col(f"{alias}_s").startswith(AS_WRITTEN), F.lit(False))


def kind(v: str | Column) -> Column:
    """The JSON kind of a variant: ``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``VOID`` ..."""
    return F.schema_of_variant(_c(v))


def records_of(df: DataFrame, body: str, out: str = "_recs") -> DataFrame:
    """Adds ``out``: the body's records, or NULL unless it is one object or a
    non-empty array of objects.  Other columns are kept."""
    keep = [c for c in df.columns if c != body]
    pairs = df.select(*keep, _before_digest(body).alias("_pair"), F.sha2(F.col(body), 256).alias("_digest"))
    one = (F.size("_pair") == 2) & (F.try_variant_get(F.get("_pair", 1), "$", "string") == F.col("_digest"))
    parsed = pairs.select(*keep, F.when(one, F.get("_pair", 0)).alias("_v"))
    kinded = parsed.select(*keep, "_v", kind("_v").alias("_vk"))
    arr = F.when(F.col("_vk").startswith("OBJECT"), F.array("_v")).when(
        F.col("_vk").startswith("ARRAY"), F.try_variant_get("_v", "$", "array<variant>"))
    arrays = kinded.select(*keep, arr.alias("_arr"))
    good = (F.col("_arr").isNotNull() & (F.size("_arr") > 0)
            & F.forall("_arr", lambda r: F.schema_of_variant(r).startswith("OBJECT")))
    return arrays.select(*keep, F.when(good, F.col("_arr")).alias(out))


def key_missing(rec: Column, name: str) -> Column:
    """True when field ``name`` of a record is absent, JSON null or an empty string.

    One extraction per call, so it is cheap enough inside a lambda.
    """
    return F.coalesce(F.try_variant_get(rec, f"$.{name}", "string"), F.lit("")) == F.lit("")


def field(rec: str | Column, name: str) -> Column:
    """The value of field ``name`` of a record: SQL NULL when absent, a variant otherwise."""
    return F.variant_get(_c(rec), f"$.{name}", "variant")


def described(df: DataFrame, fields: dict[str, str], rec: str = "_rec") -> DataFrame:
    """Adds, for each ``alias -> field name``: ``alias`` (variant), ``alias_k`` (kind,
    NULL when absent or JSON null) and ``alias_s`` (decoded text of a JSON string).
    Drops ``rec``."""
    keep = [c for c in df.columns if c != rec]
    extracted = df.select(*keep, *[field(rec, name).alias(a) for a, name in fields.items()])
    kinds = []
    for a in fields:
        present = F.col(a).isNotNull() & ~F.is_variant_null(F.col(a))
        kinds.append(F.when(present, kind(a)).alias(f"{a}_k"))
    kinded = extracted.select(*keep, *fields, *kinds)
    strings = [F.when(F.col(f"{a}_k") == "STRING", F.variant_get(a, "$", "string")).alias(f"{a}_s")
               for a in fields]
    return kinded.select(*kinded.columns, *strings)


def text(alias: str) -> Column:
    """A described field as text: a JSON string decoded, any other value as its
    JSON text, NULL when absent or JSON null."""
    k = F.col(f"{alias}_k")
    return F.when(k.isNull(), F.lit(None).cast("string")).when(
        k == "STRING", F.col(f"{alias}_s")).otherwise(F.to_json(F.col(alias)))


def is_absent_or_null(alias: str) -> Column:
    return F.col(f"{alias}_k").isNull()


def is_string(alias: str) -> Column:
    return F.coalesce(F.col(f"{alias}_k") == F.lit("STRING"), F.lit(False))


def is_number(alias: str) -> Column:
    k = F.col(f"{alias}_k")
    return F.coalesce(k.isin(*NUMBER_KINDS) | k.startswith("DECIMAL"), F.lit(False))


def number_cut(alias: str) -> Column:
    """A described JSON number cut toward zero as a whole number; NULL for anything else."""
    as_decimal = F.try_variant_get(alias, "$", "decimal(38,10)")
    as_double = F.try_variant_get(alias, "$", "double")
    cut = F.coalesce(as_decimal.try_cast("long"), as_double.try_cast("long"))
    return F.when(is_number(alias), cut)
