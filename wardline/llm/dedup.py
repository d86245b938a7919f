"""Exact duplicates by an extendible-hash index kept on shared storage.

Texts are keyed by a 64-bit hash.  The directory maps a hash's leading bits to buckets;
while a bucket holds more keys than its capacity, it is split on one more bit, doubling
the directory when needed.  A bucket is a range of keys; entries of colliding keys are
chained in it, and two texts share an entry only if all their bytes are equal.  Every row
then finds its entry through the same directory.

Copies are combined before anything is shuffled, so a text repeated in a third of all
rows arrives as one entry per input partition.  Rows that look up such a text are spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.workspace import new_folder

WHITE = (" ", "\t", "\n", "\x0b", "\x0c", "\r")
MAX_BUCKETS = 4096
HOT_SHARE = 1000  # a text is hot if it makes up more than one in so many rows, so there are fewer hot texts than that
SPREAD = 64  # lookup tasks for the rows of a hot text


def without_space(text: str | Column) -> Column:
    """The text with its ASCII white space deleted; NULL counts as empty."""
    body = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    for c in WHITE:
        body = F.replace(body, F.lit(c), F.lit(""))
    return body


def leading_bits(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits).cast("int") if bits else F.lit(0)


def directory(sizes: list[int], capacity: int) -> list[int]:
    """Bucket number for every value of the leading key bits; the list's length is a power of two.

    ``sizes`` counts the keys under each value of the most leading bits that may be used.
    """
    finest = (len(sizes) - 1).bit_length()
    depth, slots = 0, [(0, 0)]  # the bucket of each slot: its own leading bits, and how many they are
    while True:
        full = {(head, bits) for head, bits in set(slots)
                if bits < finest and sum(sizes[head << finest - bits:head + 1 << finest - bits]) > capacity}
        if not full:
            number = {bucket: i for i, bucket in enumerate(dict.fromkeys(slots))}
            return [number[bucket] for bucket in slots]
        if any(bits == depth for _, bits in full):
            slots = [bucket for bucket in slots for _ in range(2)]
            depth += 1
        slots = [(slot >> depth - b[1] - 1, b[1] + 1) if b in full else b for slot, b in enumerate(slots)]


def find_buckets(keys: DataFrame, capacity: int) -> Callable[[Column], Column]:
    """The directory for the different values of ``keys.hash``, as a function from a hash to its bucket."""
    cells = (4 * MAX_BUCKETS - 1).bit_length()
    sizes = [0] * (1 << cells)
    for cell, n in keys.select("hash").distinct().groupBy(leading_bits(F.col("hash"), cells).alias("cell")).count().collect():
        sizes[cell] = n
    slots = directory(sizes, max(capacity, 4 * sum(sizes) // MAX_BUCKETS))
    return lambda key: F.element_at(F.lit(slots), leading_bits(key, (len(slots) - 1).bit_length()) + 1)


def exact_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = 100_000,
                     hashed: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Every row's group of equal texts and whether the row is the one that stays.

    Texts are equal when identical without ASCII white space; NULL counts as empty.  Of a
    group, the row with the most characters stays, then the one with the smallest key.
    Rows that repeat the key and the length of the staying row stay with it.
    Returns the key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The index is written below ``spark.checkpoint.dir``, one folder a bucket.  ``capacity`` is
    the number of keys a bucket holds before it is split, ``hashed`` the function that keys texts.
    """
    spark = df.sparkSession
    body = without_space(text)
    rows = df.select(F.col(key).alias("id"), body.alias("body"), hashed(body).alias("hash"),
                     F.length(F.coalesce(F.col(text), F.lit(""))).alias("chars"))
    bucket = find_buckets(rows, capacity)
    digest = F.coalesce(F.sha2("body", 256), F.lit("")).alias("digest")

    # Grouping by text within a bucket's hash compares bytes along the chain of that hash.
    same = rows.groupBy(bucket(F.col("hash")).alias("bucket"), "hash", "body", "chars").agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("id"))
    best = F.min_by(F.struct("id", "chars"), F.struct(-F.col("chars"), F.col("id").isNull(), "id"))
    entries = same.select("bucket", "hash", digest, "chars", "rows", "id").repartition("bucket").groupBy(
        "bucket", "hash", "digest").agg(F.sum("rows").alias("group_size"), best.alias("best")).select(
        "bucket", "hash", "digest", F.col("best.id").alias("keep_id"), F.col("best.chars").alias("keep_chars"), "group_size")
    index_at = new_folder(spark, "dedup-index")
    entries.write.partitionBy("bucket").parquet(index_at)
    index = spark.read.schema(entries.schema).parquet(index_at)  # without rows there is no file to tell the columns

    total = index.agg(F.sum("group_size")).first()[0] or 0
    hot = [r.hash for r in index.where(F.col("group_size") * HOT_SHARE > total).select("hash").distinct().collect()]
    is_hot = F.col("hash").isin(hot) if hot else F.lit(False)
    spread = F.when(is_hot, F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int")).otherwise(0)
    wanted = rows.select("id", "chars", bucket(F.col("hash")).alias("bucket"), "hash", digest, spread.alias("part"))
    copies = F.explode(F.sequence(F.lit(0), F.when(is_hot, SPREAD - 1).otherwise(0)))
    found = wanted.join(index.withColumn("part", copies), ["bucket", "hash", "digest", "part"])
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    return found.select(F.col("id").alias(key), "keep_id", "group_size", kept.alias("kept"),
                        F.col("digest").alias("text_sha256"))


def without_rows(df: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """``df`` without the rows whose key is in ``dropped``.

    The keys are written first, so the planner knows their size and moves no texts where they are few.
    """
    at = new_folder(df.sparkSession, "dropped-keys")
    dropped.select(key).distinct().write.parquet(at)
    return df.join(df.sparkSession.read.parquet(at), key, "left_anti").select(*df.columns)


def without_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The staying row of every group of equal texts, with all its columns."""
    judged = exact_duplicates(df, key, text)
    kept = judged.where("kept").groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    at = new_folder(df.sparkSession, "repeated-keys")
    kept.where("rows > 1").select(key).write.parquet(at)
    repeated = df.sparkSession.read.parquet(at)
    left = without_rows(df, judged.where("not kept"), key)
    return left.join(repeated, key, "left_anti").select(*df.columns).unionByName(
        left.join(repeated, key, "left_semi").select(*df.columns).dropDuplicates([key]))
