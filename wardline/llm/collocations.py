"""Phrases whose words occur together more often than apart, by sorting suffixes.

A suffix is the text from one word on, cut at the longest phrase's length.  Pointers to
suffixes are sorted by multikey quicksort: a part is split three ways by one word of its
suffixes, and the middle part, equal in that word, goes on with the next word.  The size of
an equal part is the count of its phrase, so parts that are too small are abandoned at once.

Every task first sorts the suffixes of its own texts, which combines repeated ones.  They
are then routed by their leading word, so that one task sees all suffixes of a phrase.
Suffixes that begin with a very frequent word are routed by two words or more.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.workspace import new_folder

BLOCK = 4 << 20  # bytes of text sorted at once
SMALL = 4096  # parts of so few pointers are finished by an ordinary sort
ROUTED = 2_000_000  # words in the texts for each task that merges suffixes
WORD, SPACE, BREAK = 0, 1, 2
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = SPACE
KIND[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = bytes(range(256)).lower()


def words_of(text: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Different words of a text, the number of each word in order (from 1), and its piece of text."""
    raw = np.frombuffer(text.translate(LOWER), np.uint8)
    kind = KIND[raw]
    inside = np.concatenate([[False], kind == WORD, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = pa.py_buffer(raw[kind == WORD])
    found = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), letters]).dictionary_encode()
    pieces = np.cumsum(kind == BREAK, dtype=np.int64)[starts]
    return found.dictionary, found.indices.to_numpy().astype(np.int32) + 1, pieces


def suffixes_of(words: np.ndarray, pieces: np.ndarray, longest: int) -> list[np.ndarray]:
    """The words of the suffix from every word on; 0 after the end of its piece."""
    columns = [words]
    for ahead in range(1, longest):
        later = np.zeros_like(words)
        later[:-ahead] = np.where(pieces[ahead:] == pieces[:-ahead], words[ahead:], 0)
        columns.append(later)
    return columns


def equal_parts(words: list[np.ndarray], counts: np.ndarray, least: int = 1,
                depths: range | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of suffixes that agree in their first words: a pointer into each, its depth and its count.

    ``words[d]`` holds word ``d`` of every suffix and ``counts`` how often each occurs.  Parts
    that occur fewer than ``least`` times are abandoned; only ``depths`` are reported.
    """
    depths = depths or range(1, len(words) + 1)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def report(pointers: np.ndarray, depth: int, sizes: np.ndarray) -> None:
        if depth in depths:
            keep = sizes >= least
            found.append((pointers[keep], np.full(keep.sum(), depth), sizes[keep]))

    todo = [(np.arange(len(counts)), 0)]
    while todo:
        part, depth = todo.pop()
        if not len(part) or counts[part].sum() < least:
            continue
        if len(part) <= SMALL:
            part = part[np.lexsort([w[part] for w in reversed(words[depth:])])]
            new = np.arange(len(part)) == 0
            for d in range(depth, len(words)):
                column = words[d][part]
                new[1:] |= column[1:] != column[:-1]
                first = np.flatnonzero(new)
                report(part[first], d + 1, np.add.reduceat(counts[part], first))
            continue
        keys = words[depth][part]
        sample = np.sort(keys[::max(1, len(keys) // 64)])
        pivot = sample[len(sample) // 2]
        equal = part[keys == pivot]
        todo += [(part[keys < pivot], depth), (part[keys > pivot], depth)]
        report(equal[:1], depth + 1, counts[equal].sum(keepdims=True))
        if depth + 1 < len(words):
            todo.append((equal, depth + 1))
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate([none, *column]) for column in zip(*found)) if found else (none, none, none)


def _blocks(texts: pa.Array) -> Iterator[bytes]:
    """Texts joined by line ends, in blocks cut between pieces of text."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        data = (text.as_py() or "").encode()
        while len(data) > BLOCK:
            cut = next((i for i in range(BLOCK, len(data)) if KIND[data[i]] == BREAK), len(data))
            yield data[:cut]
            data = data[cut:]
        held.append(data)
        size += len(data) + 1
        if size > BLOCK:
            yield b"\n".join(held)
            held, size = [], 0
    if size:
        yield b"\n".join(held)


def _language_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        langs, texts = batch.column(0), batch.column(1)
        for lang in langs.unique():
            for block in _blocks(texts.filter(pa.compute.equal(langs, lang))):
                yield lang.as_py(), block


def _word_counts(texts: DataFrame, hot_share: float) -> DataFrame:
    """Occurrences of every word, and of the pairs that are very frequent somewhere, by language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _language_blocks(batches):
            names, words, pieces = words_of(block)
            if not len(words):
                continue
            totals = np.bincount(words, minlength=len(names) + 1)[1:]
            columns = suffixes_of(words, pieces, 2)
            pairs, _, sizes = equal_parts(columns, np.ones(len(words), np.int64), max(2, int(hot_share * len(words))), range(2, 3))
            names = names.to_pylist()
            hot = [(f"{names[columns[0][p] - 1]} {names[columns[1][p] - 1]}", n) for p, n in zip(pairs, sizes) if columns[1][p]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(names) + len(hot)), pa.string()), pa.array(names + [p for p, _ in hot], pa.string()),
                 pa.array([*totals.tolist(), *(int(n) for _, n in hot)], pa.int64())], ["lang", "phrase", "n"])

    return texts.mapInArrow(counted, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _phrase_counts(texts: DataFrame, longest: int, least: int, tasks: int, hot: dict[str, set[str]]) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times or more: lang, phrase, size, a.

    ``hot`` names, by language, the words and phrases too frequent for one task.
    """

    def routes(names: list[str], columns: list[np.ndarray], special: set[str]) -> tuple[np.ndarray, np.ndarray]:
        """The task of every suffix, and the number of words that it was chosen by."""
        keys = np.array([_stable_hash(n) for n in ["", *names]], np.uint64)
        key, depth = keys[columns[0]], np.ones(len(columns[0]), np.int8)
        numbers = {n: i for i, n in enumerate(names, 1)}
        for phrase in sorted(special, key=lambda p: p.count(" ")):
            parts = [numbers.get(w) for w in phrase.split(" ")]
            if None in parts or len(parts) >= longest:
                continue
            inside = np.flatnonzero(depth == len(parts))
            for column, word in zip(columns, parts):
                inside = inside[column[inside] == word]
            key[inside] = key[inside] * np.uint64(0x9E3779B97F4A7C15) + keys[columns[len(parts)][inside]]
            depth[inside] += 1
        return ((key ^ key >> np.uint64(32)) % np.uint64(tasks)).astype(np.int64), depth

    def sorted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _language_blocks(batches):
            names, words, pieces = words_of(block)
            if not len(words):
                continue
            columns = suffixes_of(words, pieces, longest)
            first, _, counts = equal_parts(columns, np.ones(len(words), np.int64), 1, range(longest, longest + 1))
            paired = columns[1][first] > 0  # a last word begins no phrase
            first, counts = first[paired], counts[paired]
            columns = [c[first] for c in columns]
            names = names.to_pylist()
            to, depth = routes(names, columns, hot.get(lang, set()))
            order = np.lexsort([to])
            rows = []
            for own in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
                if len(own):
                    used, codes = np.unique(np.concatenate([[0], *(c[own] for c in columns)]), return_inverse=True)
                    rows.append((int(to[own[0]]), lang, " ".join(names[i - 1] for i in used[1:]),
                                 codes[1:].astype(np.uint16 if len(used) < 1 << 16 else np.uint32).tobytes(),
                                 counts[own].astype(np.uint32).tobytes(), depth[own].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.string(), pa.string(), *[pa.binary()] * 3])]
                if rows else [pa.array([], t) for t in [pa.int32(), pa.string(), pa.string(), *[pa.binary()] * 3]],
                ["task", "lang", "names", "words", "counts", "depths"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                held[row["lang"]].append(row)
        for lang in list(held):
            rows = held.pop(lang)
            names: dict[str, int] = {}
            columns, counts, depths = [], [], []
            for row in rows:
                here = np.array([0, *(names.setdefault(n, len(names) + 1) for n in row["names"].split(" "))], np.int32)
                counts.append(np.frombuffer(row["counts"], np.uint32))
                depths.append(np.frombuffer(row["depths"], np.int8))
                wide = len(row["words"]) // (len(counts[-1]) * longest)
                columns.append(here[np.frombuffer(row["words"], np.dtype(f"u{wide}"))].reshape(longest, -1))
            words = list(np.concatenate(columns, 1))
            count, depth = np.concatenate(counts).astype(np.int64), np.concatenate(depths)
            texts_of = np.array(["", *names], object)
            for d in range(1, longest + 1):
                own = depth == d
                # Phrases shorter than the words they were routed by have suffixes in other tasks too.
                for low, sizes in ((1, range(2, d)), (least, range(max(2, d), longest + 1))):
                    if own.any() and len(sizes):
                        part = [w[own] for w in words]
                        at, size, n = equal_parts(part, count[own], low, sizes)
                        whole = np.array([part[s - 1][p] > 0 for p, s in zip(at, size)], bool)
                        phrases = [" ".join(texts_of[part[i][p]] for i in range(s)) for p, s in zip(at[whole], size[whole])]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()),
                             pa.array(size[whole], pa.int32()), pa.array(n[whole], pa.int64())], ["lang", "phrase", "size", "a"])

    parts = texts.mapInArrow(sorted_blocks, "task int, lang string, names string, words binary, counts binary, depths binary")
    counts = parts.repartitionById(tasks, "task").mapInArrow(merged, "lang string, phrase string, size int, a long")
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _stable_hash(word: str) -> int:
    """The same hash of a word in every process."""
    value = 0xCBF29CE484222325
    for b in word.encode():
        value = (value ^ b) * 0x100000001B3 & 0xFFFFFFFFFFFFFFFF
    return value


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10,
                 covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of every language that belong together most.

    Texts (A to Z lower-cased) are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into
    words at blanks and tabs; phrases never cross pieces.  A phrase that occurs ``a`` times, ``least``
    or more, is cut in two after each of its words; parts that occur ``l`` and ``r`` times give
    the score ``1000000 * a * a / (l * r)``, rounded down, and the cut with the lowest score counts,
    the first of them on a tie.  A phrase is left out when a longer one that contains it occurs at
    least ``covered`` percent as often.

    Returns lang, rank, phrase, a, l, r, n (words in the language) and score.  Ties are ranked by
    ``a``, then by phrase.  NULL texts count as empty, NULL languages as ``und``; repeated rows
    each count, other columns are ignored, and no rows give no phrases.
    """
    spark = df.sparkSession
    texts = df.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                      F.coalesce(F.col(text), F.lit("")).alias("text"))

    def kept(frame: DataFrame, label: str) -> DataFrame:
        at = new_folder(spark, f"collocations-{label}")
        frame.write.parquet(at)
        return spark.read.parquet(at)

    shares = spark.sparkContext.defaultParallelism * 4
    seen = kept(_word_counts(texts, 1 / shares), "words")
    words = seen.where(~F.col("phrase").contains(" "))
    total = words.agg(F.sum("n")).first()[0] or 0
    tasks = max(shares, total // ROUTED)
    hot = defaultdict(set)  # a phrase here holds a fair part of one task's share, so there are few
    for row in seen.where(F.col("n") > total / tasks / 2).select("lang", "phrase").collect():
        hot[row["lang"]].add(row["phrase"])

    single = words.where(F.col("n") >= least).select("lang", "phrase", F.lit(1).alias("size"), F.col("n").alias("a"))
    phrases = kept(_phrase_counts(texts, longest, least, tasks, dict(hot)).unionByName(single), "phrases")

    lists = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    inner = lists.where("size > 2").select("lang", "a", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
    inner = inner.select("lang", "a", "k", "words", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("from"))
    longer = inner.groupBy("lang", F.array_join(F.slice("words", F.col("from"), F.col("k")), " ").alias("phrase")).agg(F.max("a").alias("longer"))

    cuts = lists.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("right"))
    part = phrases.select("lang", "phrase", "a")
    scored = cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"]).join(
        part.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    wide = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}  # products have up to 38 digits
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide["a"] * wide["a"]), wide["l"] * wide["r"])
    lowest = scored.select("lang", "phrase", "a", "k", "l", "r", score.alias("score")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("best"))
    good = lowest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))).select("lang", "phrase", "a", "best.*")
    ranked = good.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
