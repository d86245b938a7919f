"""Similarity join of documents on word shingles, by PartEnum signatures.

Two sets with a Jaccard similarity of at least s differ in a bounded number of elements.
Sets are banded by size.  For each band the domain of shingle hashes is cut into so many
partitions that two similar sets differ at most once in one of them; cutting each into
three and enumerating the pairs of thirds gives signatures of which similar sets share one.
Thirds that hold next to nothing are alike in many unlike sets.  A set with more of
them than the spare partitions make up for is also found, among sets of about its size, by its
rarest shingles, so many of them that every similar set has one among its own.

No group of sets with a common signature is expanded into pairs.  Its smallest member is
compared with the others.  Two members of which one is unlike that leader can only be
similar if they deviate from it in the same elements, so further candidates share one of
each one's first few deviations, the rare ones first.  Members that are linked
already, if only through others, need no candidates among themselves.  Every candidate is verified on the whole sets.

Before all that, documents drop out of which too many shingles occur nowhere else: they
cannot be similar to any.  This is seen on the shingles with the lowest hashes first, and
on all shingles of the documents that are left.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.components import connected_components
from wardline.llm.words import ODD, hashed_words, mix, shingles
from wardline.workspace import discard, new_folder

FILTER_BITS = 1 << 27
TELLING = 3  # thirds with fewer shingles than this make no signature
SPARE = 32  # for so many differing shingles there is one more partition than similar sets need
COMMON = 16  # a shingle in more sets than this is looked up after the others
MOST_COMMON = 1 << 20  # so many of them are told apart, 8 MB


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    data = texts.cast(pa.large_binary())
    return (shingles(words, width) for words in hashed_words(t.as_py() or b"" for t in data))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.zeros(0, np.uint64), *rows]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), values)


def shingle_sets(text: str, width: int) -> Column:
    """The sorted distinct shingle hashes of a text."""

    @F.arrow_udf("array<bigint>")
    def sets_of(texts: pa.Array) -> pa.Array:
        return _lists(list(_sets(texts, width)))

    return sets_of(text)


def set_summaries(text: str, width: int, share: float) -> Column:
    """Size and hash of a text's shingle set, and its shingles in the lowest ``share`` of the hash range."""
    limit = np.uint64(min(int(share * 2 ** 64), 2 ** 64 - 1))

    @F.arrow_udf("struct<n:bigint,set_hash:bigint,low:array<bigint>>")
    def summaries(texts: pa.Array) -> pa.Array:
        sizes, hashes, low = [], [], []
        for found in _sets(texts, width):
            sizes.append(len(found))
            hashes.append(mix(mix(found ^ ODD).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(found)))[0])
            low.append(found[:np.searchsorted(found, limit)])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(np.array(hashes, np.uint64).view(np.int64)), _lists(low)],
            ["n", "set_hash", "low"])

    return summaries(text)


@functools.lru_cache(maxsize=None)
def size_bands(percent: int, up_to: int) -> np.ndarray:
    """Smallest size of every band: similar sets lie in one band or in neighbouring ones."""
    lows = [1]
    while lows[-1] <= up_to:
        lows.append(lows[-1] * 100 // percent + 1)
    return np.array(lows)


@functools.lru_cache(maxsize=4096)
def _cuts(cells: int) -> np.ndarray:
    return np.array([(i << 64) // cells for i in range(1, cells)], np.uint64)


def signatures(ordered: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set; two different sets at least ``percent`` similar share one.

    All sets must list their shingles in one order, best with rare ones first.
    """
    found = np.sort(ordered)
    band = int(np.searchsorted(size_bands(percent, 1 << 40), len(found), "right")) - 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(found ^ ODD), dtype=np.uint64)])
    out = []
    for tag in (band, band + 1):  # shared with the band below and with the band above
        # One of two sets that need this tag is in the band below it; two in the upper band share the next tag.
        apart = (100 - percent) * (int(size_bands(percent, 1 << 40)[tag]) - 1) // percent
        if not apart:
            continue  # only equal sets are so similar
        spare = apart // SPARE
        parts = apart // 2 + 1 + spare  # similar sets differ at most once in more than ``spare`` of them
        edges = np.concatenate([[0], np.searchsorted(found, _cuts(3 * parts)), [len(found)]])
        cells, held = np.diff(sums[edges]).reshape(parts, 3), np.diff(edges).reshape(parts, 3)
        pairs = cells.sum(1, keepdims=True, dtype=np.uint64) - cells
        telling = held.sum(1, keepdims=True) - held >= TELLING
        place = np.arange(3 * parts, dtype=np.uint64) + np.uint64(tag << 40)
        out.append(mix(mix(pairs.ravel()) + mix(place))[telling.ravel()])
        if (~telling.all(1)).sum() > spare:  # a similar set lacks at most (100 - percent) %, so it has one of these
            out.append(mix(ordered[:len(ordered) * (100 - percent) // 100 + 1] + mix(place[:1])))
    return np.concatenate([np.zeros(0, np.uint64), *out])


def _signature_lists(sets: str, percent: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def signed(rows: pa.Array) -> pa.Array:
        return _lists([signatures(r.values.to_numpy().view(np.uint64), percent) for r in rows])

    return signed(sets)


def _rare_first(sets: DataFrame) -> DataFrame:
    """The sets with the shingles that many of them hold moved to the end, the most common last."""
    common = sets.select(F.explode("set").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") > COMMON).orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).select("shingle").toArrow()
    falling = common.column("shingle").to_numpy()
    order = np.argsort(falling)
    known = sets.sparkSession.sparkContext.broadcast((falling[order], len(order) - order))

    @F.arrow_udf("array<bigint>")
    def ordered(rows: pa.Array) -> pa.Array:
        values, places = known.value
        out = []
        for r in rows:
            found = r.values.to_numpy()
            at = np.minimum(np.searchsorted(values, found), max(len(values) - 1, 0))
            last = np.where(values[at] == found, places[at], 0) if len(values) else np.zeros(len(found), int)
            out.append(found[np.argsort(last, kind="stable")].view(np.uint64))
        return _lists(out)

    return sets.withColumn("set", ordered("set"))


def _possibly_in(keys: DataFrame, key: str) -> Column:
    """Whether a row's key may be among ``keys``: never false for one of them, sometimes true for others.

    One bit is kept for every hash value, so the filter takes 16 MB at most, however many keys there are.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bits = np.zeros(FILTER_BITS, bool)
    part, at = F.bitmap_bucket_number(place + 1), F.bitmap_bit_position(place + 1)
    for n, found in keys.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(at)).collect():
        held = np.unpackbits(np.frombuffer(found, np.uint8), bitorder="little")
        bits[(n - 1) * len(held):n * len(held)] = held
    packed = keys.sparkSession.sparkContext.broadcast(np.packbits(bits, bitorder="little"))

    @F.arrow_udf("boolean")
    def seen(places: pa.Array) -> pa.Array:
        p = places.to_numpy()
        return pa.array((packed.value[p >> 3] >> (p & 7) & 1).astype(bool))

    return seen(place)


def _in_company(rows: DataFrame, sets: DataFrame, key: str, shingles: str, percent: int) -> DataFrame:
    """The rows without those of which too many of the listed shingles have no other key: they are similar to none."""
    alone = sets.select(key, F.explode(shingles).alias("shingle")).groupBy("shingle").agg(
        F.min(key).alias(key), F.max(key).alias("_other")).where(F.col(key) == F.col("_other")) \
        .groupBy(key).agg(F.count(F.lit(1)).alias("alone"))
    return rows.join(alone, key, "left").where(
        100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("n")).drop("alone")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` with both sets, their sizes and whether they are similar."""
    one = sets.select(F.col("doc").alias("a"), F.col("n").alias("n_a"), F.col("set").alias("set_a"))
    two = sets.select(F.col("doc").alias("b"), F.col("n").alias("n_b"), F.col("set").alias("set_b"))
    both = pairs.join(one, "a").join(two, "b").withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
    return both.withColumn("similar", 100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common")))


def _with_possible_partners(compared: DataFrame, percent: int) -> DataFrame:
    """Members that may be similar to another one although one of the two is not ``similar`` (linked) to their leader.

    Similar sets differ in few elements, so their distances ``d`` from the leader are close.  The
    closer the nearest distance below a member's own, the fewer of its deviations need to be looked up.
    """
    reach = F.floor((100 - percent) * F.col("n") / percent)  # most elements in which a similar set differs
    groups = compared.groupBy("a").agg(
        F.count(F.when(~F.col("similar"), 1)).alias("unlike"), F.min("d").alias("least"),
        F.min(F.when(~F.col("similar"), F.col("d"))).alias("nearest"),
        F.max(F.when(F.col("similar"), F.col("d"))).alias("farthest")).where("unlike > 0")
    near_unlike = F.col("nearest") <= F.col("d") + reach
    partnered = (F.col("unlike") > 1) | F.coalesce(F.col("farthest") >= F.col("d") - reach, F.lit(False))
    below = F.when(F.col("similar"), F.col("nearest")).otherwise(F.col("least"))  # no partner has a smaller distance
    needed = F.floor((F.least(F.col("d") - below, reach) + reach) / 2) + 1
    return compared.join(groups, "a").where(F.when(F.col("similar"), near_unlike).otherwise(partnered)).withColumn(
        "deviations", F.slice("deviations", 1, F.greatest(needed, F.lit(0)).cast("int"))).select(*compared.columns)


def similar_groups(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                   percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns the key, ``n_shingles`` and ``component_id``, the smallest key reachable by links.
    Words are runs without ASCII white space, A to Z lower-cased; a text of fewer than
    ``width`` words is one shingle.  NULL, empty and blank texts have none and link with
    nothing.  Rows with a NULL key count as one document in their group.
    """
    spark = df.sparkSession
    written: dict[str, str] = {}

    def kept(frame: DataFrame, label: str) -> DataFrame:
        written[label] = at = new_folder(spark, f"similar-{label}")
        frame.write.parquet(at)
        return spark.read.parquet(at)

    summaries = kept(df.select(F.col(key).alias("doc"),
                               set_summaries(text, width, min(1.0, 0.015 * (100 - percent))).alias("_s")).select(
        "doc", "_s.*"), "summaries")
    rows = kept(summaries.select("doc", "n", "set_hash"), "members")
    groups = rows.where("n > 0").groupBy("set_hash", "n").agg(F.min("doc").alias("doc"))
    possible = groups
    for again in (False, True):  # without the sets that dropped out, more shingles occur once
        present = summaries.where(_possibly_in(possible, "set_hash")) if again else summaries
        possible = kept(_in_company(possible, present, "set_hash", "low", percent), "possible")
    discard(spark, written["summaries"])  # by far the largest table
    # The filter spares most other texts the way to the join, and one shuffle serves both steps.
    texts = df.select(F.col(key).alias("doc"), F.col(text).alias("_text")).where(_possibly_in(possible, "doc")) \
        .dropDuplicates(["doc"]).join(possible.select("doc"), "doc", "left_semi")
    sets = kept(texts.select("doc", shingle_sets("_text", width).alias("set")).select(
        "doc", F.size("set").alias("n"), "set"), "unordered")
    company = _in_company(sets.select("doc", "n"), sets, "doc", "set", percent)
    sets = kept(_rare_first(sets.where(_possibly_in(company, "doc"))), "sets")
    discard(spark, written["unordered"])

    signed = kept(sets.select("doc", F.explode(_signature_lists("set", percent)).alias("signature")), "signatures")
    leaders = signed.groupBy("signature").agg(F.min("doc").alias("a"), F.max("doc").alias("_last")).where("a < _last")
    pairs = signed.join(leaders, "signature").where("a != doc").select("a", F.col("doc").alias("b")).distinct()
    new, missing = F.array_except("set_b", "set_a"), F.reverse(F.array_except("set_a", "set_b"))  # few lack what is common
    compared = kept(_verified(pairs, sets, percent).select(
        "a", "b", F.col("n_b").alias("n"), "similar", (F.col("n_a") + F.col("n_b") - 2 * F.col("common")).alias("d"),
        F.slice(F.concat(new, missing), 1, F.floor((100 - percent) * F.col("n_b") / percent).cast("int") + 1)
        .alias("deviations")), "compared")
    discard(spark, written["signatures"])

    near = connected_components(compared.where("similar").select("a", "b"))
    of_a, of_b = (near.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}")) for side in "ab")
    linked = compared.join(of_a, "a", "left").join(of_b, "b", "left").withColumn(
        "similar", F.coalesce(F.col("group_a") == F.col("group_b"), F.lit(False))).select(*compared.columns, F.coalesce("group_b", "b").alias("group"))
    deviating = _with_possible_partners(linked, percent).select(
        F.col("a").alias("leader"), "b", "n", "group", "d", F.posexplode("deviations").alias("at", "shingle")) \
        .withColumn("shingle", F.shiftright("shingle", 32).cast("int"))  # half of it finds every pair, and moves less
    alike = Window.partitionBy("leader", "shingle")
    deviating = deviating.withColumn("_other", F.min("group").over(alike) != F.max("group").over(alike)).where("_other")
    x, y = deviating.alias("x"), deviating.alias("y")
    apart = F.floor((100 - percent) * (F.col("x.n") + F.col("y.n")) / (100 + percent))
    shared = F.ceil((F.col("x.d") + F.col("y.d") - apart) / 2)  # deviations that similar sets have in common
    further = x.join(y, (F.col("x.leader") == F.col("y.leader")) & (F.col("x.shingle") == F.col("y.shingle"))
                     & (F.col("x.b") < F.col("y.b")) & (F.col("x.group") != F.col("y.group"))
                     & (F.col("x.at") <= F.col("x.d") - shared) & (F.col("y.at") <= F.col("y.d") - shared)
                     ).select(F.col("x.b").alias("a"), F.col("y.b").alias("b")).distinct()
    links = near.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(
        _verified(further, sets, percent).where("similar").select("a", "b"))
    merged = connected_components(links)
    named = groups.join(merged.withColumnRenamed("node", "doc"), "doc", "left").select(
        "set_hash", "n", F.coalesce("component", "doc").alias("component_id"))
    return rows.select("doc", "n", "set_hash").join(named, ["set_hash", "n"], "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))
