"""URL rules looked up in Bloom filter cascades.

A cascade answers exactly, without a join, whether a key is on a list, for every key that
occurs in the corpus.  Its first Bloom filter holds the listed keys, the second the other
keys of the corpus that the first lets through by mistake, the third the listed keys that
the second lets through, and so on until no mistake is left.  The first level that lacks a
key decides.

The list is given by the caller in memory, and a cascade takes some tens of bits for each
listed key, so the filters travel with the plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.workspace import new_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allows or blocks a host, its subdomains and the paths below one ending in a slash."""
    verdict: str
    host: str
    path: str = "/"


class Level(NamedTuple):
    words: str  # 64 bits each, as decimal numbers joined by commas
    bits: int
    hashes: int
    seed: int


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty where it is NULL or has no ``://``."""
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.regexp_extract(text, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(text, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """All keys under which a rule of at most that many host labels and path folders could fit."""
    up_to = lambda n: F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    names, parts = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(up_to(F.least(F.size(names), F.lit(labels))),
                        lambda n: F.array_join(F.slice(names, -n, n), "."))
    paths = F.transform(up_to(F.least(F.size(parts) - 1, F.lit(folders))),
                        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def _bit(key: Column, level: Level | tuple, i: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level[3]), F.lit(i)), F.lit(level[1]))


def _level(keys: DataFrame, count: int, mistakes: float, seed: int) -> Level:
    """A Bloom filter of ``keys`` that lets through about that share of other keys."""
    hashes = max(1, round(-math.log2(mistakes)))
    bits = 64 * math.ceil(max(64, count * hashes / math.log(2)) / 64)
    shape = ("", bits, hashes, seed)
    places = keys.select(F.explode(F.array(*[_bit(F.col("key"), shape, i) for i in range(hashes)])).alias("bit"))
    rows = places.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))"))).collect()
    words = [0] * (bits // 64)
    for word, value in rows:
        words[word] = value
    return Level(",".join(map(str, words)), bits, hashes, seed)


def _holds(level: Level, key: Column) -> Column:
    words = F.split(F.lit(level.words), ",").cast("array<bigint>")  # folded into one constant
    tests = [F.getbit(F.get(words, F.floor(_bit(key, level, i) / 64).cast("int")),
                      (_bit(key, level, i) % 64).cast("int")) == 1 for i in range(level.hashes)]
    return F.forall(F.array(*tests), lambda t: t)


def contains(cascade: Sequence[Level], key: Column) -> Column:
    """Whether a key of the corpus is on the cascade's list."""
    answer = F.lit(False)
    for level in reversed(cascade):
        answer = _holds(level, key) & ~answer
    return answer


def build_cascade(listed: Sequence[str], universe: DataFrame) -> list[Level]:
    """Cascade of the listed keys, exact for every ``key`` of ``universe`` (distinct, never NULL)."""
    if not listed:
        return []
    spark = universe.sparkSession
    marked = universe.join(spark.createDataFrame([(k, True) for k in set(listed)], "key string, listed boolean"),
                           "key", "full").select("key", F.coalesce("listed", F.lit(False)).alias("listed"))
    at = new_folder(spark, "url-keys")
    marked.write.parquet(at)
    keys = spark.read.parquet(at)
    inside, outside = keys.where("listed"), keys.where("not listed")
    held, total = len(set(listed)), keys.count()
    levels: list[Level] = []
    # As many mistakes at the first level as there are listed keys keeps the whole cascade smallest.
    mistakes = min(0.5, held / total / math.sqrt(2))
    while held:
        level = _level(inside, held, mistakes, len(levels))
        levels.append(level)
        outside = outside.where(_holds(level, F.col("key")))
        inside, outside, held, mistakes = outside, inside, outside.count(), 0.5
    return levels


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Verdict on every row's URL: that of the longest rule that fits, else ``otherwise``.

    Returns the key, ``host``, ``path``, ``rule`` (host and path, NULL if none fits) and
    ``verdict``.  NULL and malformed URLs have an empty host and path, which no rule fits.
    """
    if any(not r.path.endswith("/") or not r.path.startswith("/") for r in rules):
        raise ValueError("a rule's path starts and ends with a slash")
    host, path = url_parts(url)
    labels = max((r.host.count(".") + 1 for r in rules), default=0)
    folders = max((r.path.count("/") for r in rules), default=0)
    parted = pages.select(key, host.alias("host"), path.alias("path"))
    possible = parted.withColumn("_keys", rule_keys(F.col("host"), F.col("path"), labels, folders))
    universe = possible.select(F.explode("_keys").alias("key")).distinct()
    lists = {v: build_cascade([r.host.lower() + r.path for r in rules if r.verdict == v], universe)
             for v in sorted({r.verdict for r in rules})}
    fits = F.filter("_keys", lambda k: F.exists(F.array(*[contains(c, k) for c in lists.values()], F.lit(False)),
                                                lambda t: t))
    longest = F.array_max(F.transform(fits, lambda k: F.struct(F.length(k).alias("length"), k.alias("key"))))["key"]
    ruled = possible.select(key, "host", "path", longest.alias("rule"))
    verdict = F.lit(otherwise)
    for value, cascade in lists.items():
        verdict = F.when(F.col("rule").isNotNull() & contains(cascade, F.col("rule")), value).otherwise(verdict)
    return ruled.withColumn("verdict", verdict)
