"""Coercion of report values to the receiver's record types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_count(df: DataFrame, name: str) -> Column:
    """A count column as a whole number: missing, NULL or empty gives 0.

    Numbers are cut toward zero (3.7 gives 3, -3.7 gives -3).  Text must hold a
    whole number; anything else fails the query under ANSI casting, as a bad
    count must stop the run rather than be sent.
    """
    if name not in df.columns:
        return F.lit(0).cast("long").alias(name)
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.StringType):
        col = F.nullif(F.trim(col), F.lit(""))
    return F.coalesce(col.cast("long"), F.lit(0).cast("long")).alias(name)


def as_key_text(df: DataFrame, name: str) -> Column:
    """A key column as text; dates and timestamps become ISO text."""
    if name not in df.columns:
        return F.lit(None).cast("string").alias(name)
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd").alias(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss").alias(name)
    return col.cast("string").alias(name)


def missing_key(df: DataFrame, name: str) -> Column:
    """True when a key is absent, NULL, empty text or numeric zero."""
    if name not in df.columns:
        return F.lit(True)
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.StringType):
        return col.isNull() | (col == F.lit(""))
    if isinstance(dtype, T.NumericType):
        return col.isNull() | (col == F.lit(0))
    return col.isNull()
