"""Sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, so no ring or
lookup table is kept.  Going from n to n + 1 shards moves about 1 / (n + 1) of the
keys, all of them into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every 64-bit key, for all keys at once."""
    state = keys.astype(np.int64).view(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        jump[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: str | Column, shards: int) -> Column:
    """Shard (0 to ``shards - 1``) of a key column of any type; NULL keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards))

    return jump(F.xxhash64(key))


def numbered(df: DataFrame, group: str, key: str, blocks: int = 1024) -> DataFrame:
    """Adds ``slot``: 0, 1, 2 ... without gaps within each ``group``, in an order fixed by the data.

    A group is numbered in ``blocks`` hash slices of its keys, each behind the sizes of
    the slices before it, so no task sorts a whole group.
    """
    cut = F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(blocks)).cast("int")
    rows = df.withColumn("_block", cut)
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    others = sorted(c for c in df.columns if c not in (group, key))
    place = F.row_number().over(Window.partitionBy(group, "_block").orderBy(key, *others))
    return (rows.withColumn("_place", place).join(starts, [group, "_block"])
            .withColumn("slot", F.col("_start") + F.col("_place") - 1)
            .select(*df.columns, "slot"))


def assign_shards(df: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 16) -> DataFrame:
    """Every row's shard and its place in it, ready for a writer that partitions by shard.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 1; a NULL text has none),
    ``text_crc32``, ``shard``, ``grown_shard`` (with one more shard) and ``slot``.
    Rows with equal keys share a shard.  Other columns of ``df`` are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = df.select(
        F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        shard_of(key, shards).alias("shard"), shard_of(key, shards + 1).alias("grown_shard"))
    return numbered(placed, "shard", key)
