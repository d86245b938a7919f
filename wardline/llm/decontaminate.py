"""Finding benchmark items inside long documents by MinHash containment search.

A document that contains four fifths of a short item's word shingles lacks one fifth at
most, so it holds at least one of any larger number of them.  That many are looked up of
every item, those with the smallest hashes, and no containing document is missed, however
long it is.  Items are partitioned by size: each size band has its own cut-off hash, and a
document looks up only its shingles below the highest cut-off among the bands that could
fit in it.  Every candidate is then verified on all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.workspace import new_folder

WIDTH = 5


def shingle_hashes(text: str | Column, width: int = WIDTH) -> Column:
    """Distinct hashes of ``width`` consecutive lower-cased words; an empty array for shorter or NULL texts."""
    body = F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
    words = F.transform(F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    runs = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - width),
                                 lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
    # The one-element array lets the words be computed once and used by name.
    return F.array_distinct(F.transform(F.array(words), lambda w: F.when(
        F.size(w) >= width, runs(w)).otherwise(F.array().cast("array<bigint>")))[0])


def _cut_off(size: Column, bands: list[tuple[int, int]], threshold: float) -> Column:
    """The highest cut-off among the bands whose smallest items fit a document of ``size`` shingles."""
    fits = [F.when(size >= F.lit(threshold * (1 << band)), F.lit(cut)) for band, cut in bands]
    return F.greatest(*fits, F.lit(None).cast("long"), F.lit(None).cast("long"))


def contained_items(documents: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id",
                    text: str = "text", threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and an item of which it contains at least ``threshold`` of the word shingles.

    Columns: the two keys, ``item_shingles``, ``shared_shingles`` and ``containment``.
    An item with fewer than five words is too short to recognise and matches nothing, as do
    NULL and empty texts.  Rows with a NULL key are left out; repeated rows give one pair.
    """
    spark = documents.sparkSession
    listed = items.where(F.col(item).isNotNull()).select(
        F.col(item).alias("_item"), F.array_sort(shingle_hashes(text)).alias("_all")).where(F.size("_all") > 0)
    needed = F.ceil(threshold * F.size("_all") - 1e-9).cast("int")  # shingles that a containing document holds
    listed = listed.withColumn("_least", F.slice("_all", 1, F.size("_all") - needed + 1)).withColumn(
        "_band", F.floor(F.log2(F.size("_all"))).cast("int"))
    bands = [tuple(r) for r in listed.groupBy("_band").agg(F.max(F.array_max("_least"))).collect()]  # 31 at most
    least = listed.select("_item", F.size("_all").alias("_size"), F.explode("_least").alias("_hash"))

    shingled = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("_doc"),
                                                               shingle_hashes(text).alias("_own"))
    # Through an array once more, so that the filter reads the finished shingles.
    low = F.transform(F.array("_own"), lambda own: F.struct(
        F.size(own).alias("n"), F.filter(own, lambda h: h <= _cut_off(F.size(own), bands, threshold)).alias("low")))[0]
    looked_up = shingled.select("_doc", F.inline(F.array(low))).select("_doc", "n", F.explode("low").alias("_hash"))
    found = looked_up.join(least, (looked_up["_hash"] == least["_hash"]) & (F.col("n") >= threshold * F.col("_size")))
    candidates_at = new_folder(spark, "contained-candidates")
    found.select("_doc", "_item").distinct().write.parquet(candidates_at)
    candidates = spark.read.parquet(candidates_at)

    texts = documents.select(F.col(key).alias("_doc"), F.col(text).alias("_text")).join(candidates, "_doc")
    pairs = texts.select("_doc", "_item", shingle_hashes("_text").alias("_own")).join(
        listed.select("_item", "_all"), "_item")
    counted = pairs.select(F.col("_doc").alias(key), F.col("_item").alias(item),
                           F.size("_all").cast("long").alias("item_shingles"),
                           F.size(F.array_intersect("_all", "_own")).cast("long").alias("shared_shingles"))
    share = F.col("shared_shingles") / F.col("item_shingles")
    return counted.withColumn("containment", share).where(F.col("containment") >= threshold) \
        .groupBy(key, item).agg(*[F.max(c).alias(c) for c in ("item_shingles", "shared_shingles", "containment")])
