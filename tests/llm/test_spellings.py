"""Spelling variants against a brute-force comparison of all words, on made-up texts with odd rows."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from wardline.llm import spellings as sp

ROWS = "doc_id long, text string, word string"


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def brute_force(rows):
    n = Counter()
    for key, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            n[run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run] += 1
    words = {w for w in n if len(w) >= 5 and n[w] >= 3}
    close = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(close[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(close[w]), n[form[w]] if form[w] else 0) for w in words)


def made_up_rows():
    rng = np.random.default_rng(5)
    base = ["letters", "château", "Window", "aaaaaa", "reading", "ÉTUDE"]
    rows = []
    for i in range(300):
        words = []
        for w in rng.choice(base, 12):
            for _ in range(rng.integers(0, 3)):
                at = rng.integers(0, len(w))
                w = w[:at] + rng.choice(["", "a", "é", w[at] * 2]) + w[at + 1:]
            words.append(w)
        rows.append((i, rng.choice([" ", "-", "3", "\n"]).join(words), "x"))
    return rows + [(7, None, None), (None, "", "x"), (None, "letters letters", None), (8, "b" * 3000 + " " + "x" * 900, ""), rows[0]]


@pytest.mark.parametrize("largest", [4096, 4])
def test_equals_brute_force(spark, monkeypatch, largest):
    """The second case splits the vocabulary into groups of a few words."""
    monkeypatch.setattr(sp, "LARGEST", largest)
    rows = made_up_rows()
    found = sp.spelling_variants(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found) == brute_force(rows)


def test_no_rows_and_long_texts(spark, monkeypatch):
    assert sp.spelling_variants(spark.createDataFrame([], ROWS)).count() == 0
    monkeypatch.setattr(sp, "SLICE", 10)
    text = "one twotwotwotwo three four fivefivefive"
    assert [w for runs in sp._runs(text) for w in runs] == text.split()
