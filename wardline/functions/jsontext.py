"""JSON text built from columns, in the three layouts the jobs emit.

``compact``  no white space outside strings: ``[{"a":1,"b":"x"}]``
``spaced``   ``', '`` between items and ``': '`` after keys, no line breaks
``pretty``   two spaces per level, one key per line

Strings are escaped by Spark's JSON writer and non-ASCII characters stay as
themselves.  Field order is the order given, which ``to_json`` alone does not
let us lay out with these separators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STYLES = ("compact", "spaced", "pretty")


def json_string(col: Column) -> Column:
    """``col`` as a JSON string literal, or ``null``."""
    quoted = F.to_json(F.array(col.cast("string")))
    return F.substring(quoted, F.lit(2), F.length(quoted) - F.lit(2))


def json_number(col: Column) -> Column:
    """``col`` as a JSON number, or ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def _key(name: str, style: str) -> str:
    sep = ":" if style == "compact" else ": "
    return '"' + name.replace("\\", "\\\\").replace('"', '\\"') + '"' + sep


def object_text(fields: Sequence[tuple[str, Column]], style: str = "compact") -> Column:
    """One JSON object from ``(name, json_value_column)`` pairs, in that order.

    For ``pretty`` the object is laid out as an element of a top-level array.
    """
    if style not in STYLES:
        raise ValueError(f"unknown JSON style {style!r}; use one of {STYLES}")
    parts: list[Column] = []
    if style == "pretty":
        parts.append(F.lit("{\n    "))
        between, close = ",\n    ", "\n  }"
    else:
        parts.append(F.lit("{"))
        between, close = ("," if style == "compact" else ", "), "}"
    for i, (name, value) in enumerate(fields):
        if i:
            parts.append(F.lit(between))
        parts.append(F.lit(_key(name, style)))
        parts.append(value)
    parts.append(F.lit(close))
    return F.concat(*parts)


def array_text(elements: Column, style: str = "compact") -> Column:
    """A JSON array from an array of element texts; an empty array gives ``[]``."""
    if style == "pretty":
        return F.when(F.size(elements) == 0, F.lit("[]")).otherwise(
            F.concat(F.lit("[\n  "), F.array_join(elements, ",\n  "), F.lit("\n]"))
        )
    sep = "," if style == "compact" else ", "
    return F.concat(F.lit("["), F.array_join(elements, sep), F.lit("]"))
