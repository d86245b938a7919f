"""Hashed words of texts, from the first text that a process reads."""

import pytest

from wardline.llm import words


@pytest.mark.parametrize("texts,counts", [([], []), ([b""], [0]), ([b"", b"a b", b" \n"], [0, 2, 0])])
def test_numbers_of_words(monkeypatch, texts, counts):
    monkeypatch.setattr(words, "_powers", {})
    assert [len(found) for found in words.hashed_words(texts)] == counts
