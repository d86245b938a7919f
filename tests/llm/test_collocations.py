"""Collocations against a brute-force count, on small made-up tables with odd rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wardline.llm import collocations as co

ROWS = "doc_id long, text string, lang string, phrase string"


def brute_force(rows, longest=3, least=10, covered=50, top=2000):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            inside = [q for q in f if len(q) > len(p) and f[q] >= least and 100 * f[q] >= covered * a
                      and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if len(p) > 1 and a >= least and not inside:
                score, _, left, right = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_rows(seed=3, documents=120):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(documents):
        words = rng.choice(["the", "The", "of", "new", "york", "city", "é", "ça", "a-b", "x\x85y"], 60, p=[.3, .1, .1, .1, .1, .1, .05, .05, .05, .05])
        breaks = rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"], 60)
        rows.append((i, "".join(w + b for w, b in zip(words, breaks)), ["en", "fr", None, "und"][i % 4], "x"))
    return rows + [(1, None, "en", None), (None, "", None, None), (5, " .,; ", "de", None), (6, "word " * 3000, "es", None), rows[0]]


@pytest.mark.parametrize("small,routed", [(4096, 6_000_000), (8, 500)])
def test_equals_brute_force(spark, monkeypatch, small, routed):
    """The second case splits parts down to a few pointers and routes frequent words by more words."""
    monkeypatch.setattr(co, "SMALL", small)
    monkeypatch.setattr(co, "ROUTED", routed)
    rows = made_up_rows()
    found = co.collocations(spark.createDataFrame(rows, ROWS))
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows)


def test_longer_phrases_and_no_rows(spark):
    rows = made_up_rows(seed=4, documents=60)
    df = spark.createDataFrame(rows, ROWS)
    found = co.collocations(df, longest=4, least=5, covered=80, top=7)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 4, 5, 80, 7)
    assert co.collocations(df.limit(0)).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(co, "BLOCK", 50)
    text = "one two three. " * 20 + "x" * 80 + " end"
    blocks = list(co._blocks(co.pa.array([text, None, "tail"])))
    assert len(blocks) > 3 and b"".join(blocks).replace(b"\n", b"").decode() == text + "tail"
