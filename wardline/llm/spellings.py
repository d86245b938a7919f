"""Spelling variants: words one letter apart, and the more frequent form that each stands for.

For every position and letter, a bitset over a block of the vocabulary marks the words with that
letter there.  A word is compared with the whole block at once: going through its letters,
one set holds the words equal so far and others those with one error so far, where an extra
letter shifts the positions that follow.  All words of a block are looked up side by side.

Two words one edit apart agree before and after it.  A vocabulary too large for one block
is split by what words share outside a window in which the edit lies; windows are halved
until their groups are small, which ends at the latest when a window is one letter wide.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.workspace import new_folder

RUNS = re.compile("[a-zÀ-ÿ]+")
LOWER = bytes(range(256)).lower()
LARGEST = 4096  # words of one group
HELD = 300_000  # different words that a task counts before it passes them on
SLICE = 1 << 22  # characters of a text whose words are listed at once
GROUP = ["shorter", "low", "high", "before", "after"]


def _runs(text: str) -> Iterator[list[str]]:
    """The runs of letters of a lower-cased text, in lists of bounded size."""
    at = 0
    while len(text) - at > SLICE:
        cut = at + SLICE
        while cut < len(text) and RUNS.match(text, cut):
            cut += 1
        yield RUNS.findall(text, at, cut)
        at = cut
    yield RUNS.findall(text, at)


def word_counts(df: DataFrame, key: str, text: str, thinning: int = 97) -> DataFrame:
    """How often every word occurs: runs of letters, one in ``thinning`` of them with a letter left out.

    Whether a run loses a letter, and which, depends on its row's key and its letters alone.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays(
                [pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], ["word", "n"])
            totals.clear()
            return rows

        for batch in batches:
            for row, body in zip(batch.column(0), batch.column(1)):
                start = zlib.crc32(f"{row.as_py()}:".encode())
                lowered = (body.as_py() or "").encode().translate(LOWER).decode()
                for runs in _runs(lowered):
                    here = Counter(runs)
                    totals.update(here)
                    for run in here:
                        h = zlib.crc32(run.encode(), start)
                        if not h % thinning:
                            totals[run] -= here[run]
                            totals[run[:h % len(run)] + run[h % len(run) + 1:]] += here[run]
                    if len(totals) > HELD:
                        yield passed_on()
        yield passed_on()

    rows = df.select(F.coalesce(F.col(key).cast("string"), F.lit("")), F.col(text))
    return rows.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: list[str], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of words of one group that differ by one letter added, dropped or replaced."""
    size = max(map(len, words)) + 2
    letters = np.zeros((len(words), size), np.uint16)
    for i, word in enumerate(words):
        letters[i, :len(word)] = np.frombuffer(word.encode("utf-16-le"), np.uint16)

    def having(at: int, wanted: np.ndarray) -> np.ndarray:
        """For each wanted letter, the bitset of words with it at a position."""
        values, which = np.unique(letters[:, at], return_inverse=True)
        index = np.vstack([np.packbits(which == v) for v in range(len(values))] + [np.zeros(-(-len(words) // 8), np.uint8)])
        place = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
        return index[np.where(values[place] == wanted, place, len(values))]

    equal = np.packbits(groups[:, None] == groups, axis=1)
    replaced, longer = np.zeros_like(equal), np.zeros_like(equal)
    for at in range(size - 1):
        here = having(at, letters[:, at])
        longer = (longer | equal) & having(at + 1, letters[:, at])
        replaced = replaced & here | equal & ~here
        equal &= here
    return np.nonzero(np.unpackbits((replaced | longer) & ~equal, axis=1, count=len(words)))


def _grouped(words: DataFrame) -> DataFrame:
    """Every word in its first groups: with words of its length or one more, and of one less or its own.

    ``shorter`` is the length of a group's shorter words; an edit lies from ``low`` to ``high``.
    """
    sides = F.explode(F.array(F.lit(0), F.lit(1))).alias("extra")
    placed = words.select("word", "n", sides).withColumn("shorter", F.length("word") - F.col("extra"))
    return placed.select("word", "n", "extra", "shorter", F.lit(0).alias("low"), F.col("shorter").alias("high"),
                         F.lit("").alias("before"), F.lit("").alias("after"))


def _halved(rows: DataFrame) -> DataFrame:
    """Every word in the two groups whose windows are the halves of its group's window."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    windows = F.array(F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high").alias("high")))
    split = rows.select("word", "n", "extra", "shorter", F.explode(windows).alias("w")).select("word", "n", "extra", "shorter", "w.*")
    return split.withColumn("before", F.substring("word", F.lit(1), F.col("low"))).withColumn(
        "after", F.substring("word", F.col("high") + F.col("extra") + 1, F.length("word")))


def _pairs_in(groups: DataFrame) -> DataFrame:
    """Pairs of near words within groups, in both directions: word, near, near_n."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: list[str] = []
        sizes: list[int] = []
        numbers: list[int] = []
        last, number = None, 0

        def compared() -> pa.RecordBatch:
            a, b = near_words(words, np.array(numbers))
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
            names = pa.array(words, pa.string())
            return pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b)), pa.array(np.array(sizes, np.int64)[b])],
                                              ["word", "near", "near_n"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[2:] != last:
                    last, number = row[2:], number + 1
                    if len(words) >= LARGEST // 2:
                        yield compared()
                        words, sizes, numbers = [], [], []
                words.append(row[0])
                sizes.append(row[1])
                numbers.append(number)
        if words:
            yield compared()

    spread = groups.select("word", "n", *GROUP).repartition(*GROUP).sortWithinPartitions(*GROUP)
    return spread.mapInArrow(found, "word string, near string, near_n long").distinct()


def spelling_variants(df: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 5, least: int = 3,
                      ratio: int = 2) -> DataFrame:
    """Every word of at least ``shortest`` letters and ``least`` occurrences, and the form it is a variant of.

    Words are runs of Latin letters, A to Z lower-cased; see ``word_counts``.  Near words differ by one
    letter added, dropped or replaced.  A word's ``form`` is its most frequent near word, the
    first in code-point order on a tie, if that occurs ``ratio`` times as often or more, else NULL;
    ``root`` is the last form reached from it.  Returns word, form, root, n, n_near and form_n.
    NULL texts have no words and a NULL key counts as empty; repeated rows each count, other columns are ignored.
    """
    spark = df.sparkSession

    def kept(frame: DataFrame, label: str) -> DataFrame:
        at = new_folder(spark, f"spellings-{label}")
        frame.write.parquet(at)
        return spark.read.parquet(at)

    words = kept(word_counts(df, key, text).where((F.length("word") >= shortest) & (F.col("n") >= least)), "words")
    left, pairs = _grouped(words), None
    while True:
        sizes = left.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        sized = kept(left.join(sizes, GROUP), "groups")
        large = (F.col("size") > LARGEST) & (F.col("high") - F.col("low") > 1)
        small = _pairs_in(sized.where(~large))
        pairs = small if pairs is None else pairs.unionByName(small)
        if sized.where(large).isEmpty():
            break
        left = _halved(sized.where(large))

    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = pairs.distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    strong = -F.col("best.less") >= ratio * F.col("n")
    judged = kept(words.join(near, "word", "left").select(
        "word", F.when(strong, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(strong, -F.col("best.less")).alias("form_n")), "forms")

    roots = judged.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:  # every round doubles the distance looked ahead
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        ahead = kept(roots.join(further, "root", "left"), "roots")
        roots = ahead.select("word", F.coalesce("beyond", "root").alias("root"))
        if ahead.where(F.col("beyond").isNotNull()).isEmpty():
            break
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
