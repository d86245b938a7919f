"""License notices in texts, found by a positional index of their rare words.

The index lists where each word stands in the known notices.  Of every notice, the words
that are rarest over the whole corpus are looked up in a text; places where their distances
agree with the notice's are candidates, and a candidate counts if the notice's key phrase
stands where it should.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # of UTF-8 text with A to Z lower-cased
RARE_WORDS = 3

# Phrases that name a license wherever they stand, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wording of common notices: label, notice, and the phrase it must contain.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0", "apache license version"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation",
     "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
     "with or without fee"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "free of charge to any person"),
    ("mit", "released under the mit license", "mit license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
]


class Notice(NamedTuple):
    label: str
    words: list[bytes]
    key: list[bytes]
    key_at: int
    rare: list[tuple[bytes, int]]  # word and its place


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.encode().lower())


def vocabulary() -> frozenset[bytes]:
    """Every word of the notices and phrases."""
    texts = [*PHRASES, *(notice for _, notice, _ in NOTICES)]
    return frozenset(w for text in texts for w in words_of(text))


def document_frequencies(df: DataFrame, text: str = "text") -> tuple[int, dict[str, int]]:
    """Number of rows, and in how many of them each license word occurs."""
    known = vocabulary()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            found[""] += batch.num_rows
            for value in batch.column(0):
                if value.is_valid:
                    found.update(w.decode() for w in known.intersection(words_of(value.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                         ["word", "rows"])

    rows = dict(df.select(text).mapInArrow(counted, "word string, rows long").groupBy("word").agg(F.sum("rows"))
                .collect())  # one row a word of the vocabulary
    return rows.pop("", 0), rows


def indexed(rows: int, frequency: dict[str, int]) -> list[Notice]:
    """The notices with their words of highest inverse document frequency."""
    rarity = lambda w: math.log((rows + 1) / (frequency.get(w.decode(), 0) + 1))
    notices = []
    for label, text, phrase in NOTICES:
        words, key = words_of(text), words_of(phrase)
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        rare = sorted(enumerate(words), key=lambda p: (-rarity(p[1]), p[0]))[:RARE_WORDS]
        notices.append(Notice(label, words, key, at, [(w, i) for i, w in rare]))
    return notices


def scan(text: str, notices: list[Notice], known: frozenset[bytes]) -> dict[str, object]:
    """Phrases and notices of one whole text."""
    words = words_of(text)
    places: dict[bytes, list[int]] = defaultdict(list)
    for i, word in enumerate(words):
        if word in known:
            places[word].append(i)
    starts, labels, score = [], set(), 0.0
    for phrase, label in PHRASES.items():
        wanted = words_of(phrase)
        here = [i for i in places.get(wanted[0], ()) if words[i:i + len(wanted)] == wanted]
        if here:
            starts += here
            labels.add(label)
            score = 0.5
    found = set()
    for notice in notices:
        votes = Counter(i - at for word, at in notice.rare for i in places.get(word, ()))
        for start, agreeing in votes.items():
            key_at = start + notice.key_at
            if agreeing < 2 or key_at < 0 or words[key_at:key_at + len(notice.key)] != notice.key:
                continue
            found.add(notice.label)
            same = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(notice.words))
            score = max(score, same / len(notice.words))
    return {"n_words": len(words), "n_base": len(starts), "first_word": min(starts, default=None),
            "last_word": max(starts, default=None), "base_labels": ",".join(sorted(labels)),
            "labels": ",".join(sorted(labels | found)), "score": score}


RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def license_notices(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License phrases and notices of every row's whole text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the phrases that
    name a license; ``labels`` adds those of recognised notices.  ``score`` is the share of
    the best notice's words that stand in their places, at least a half where a phrase was
    found, and 0 without any sign of a license.  NULL and empty texts have no words.
    """
    notices, known = indexed(*document_frequencies(df, text)), vocabulary()
    names = [part.split()[0] for part in RESULT.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[p.split()[1]] for p in RESULT.split(", ")]

    @F.arrow_udf(f"struct<{RESULT.replace(' ', ':').replace(',:', ',')}>")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [scan(t.as_py(), notices, known) for t in batch]
            yield pa.StructArray.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)

    return df.select(key, scanned(F.coalesce(F.col(text), F.lit(""))).alias("_found")).select(key, "_found.*")
