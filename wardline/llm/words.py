"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy.

Words are runs of characters other than ASCII white space, with A to Z lower-cased.
Texts are hashed in blocks of bytes, so memory beyond the hashes stays the same however
long a text is (unless a single word is longer than a block).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

BLOCK = 1 << 20
BREAK = re.compile(rb"[\x20\x09-\x0d]")
ODD = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that close values end up far apart."""
    x = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * ODD)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


BYTES = _byte_values()
_powers: dict[str, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base, modulo 2^64."""
    name = str(base)
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, BLOCK + 2), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)


def _hash_block(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of a block of bytes."""
    raw = np.frombuffer(data, np.uint8)
    space = np.concatenate([[True], SPACE[raw], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTES[raw] * _power(BASE, len(raw)), out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _power(INVERSE, len(raw) + 1)[starts])


def _parts(text: bytes) -> Iterator[bytes]:
    """A long text cut at white space into blocks."""
    at = 0
    while len(text) - at > BLOCK:
        found = BREAK.search(text, at + BLOCK)
        end = found.start() if found else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def hashed_words(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        if size + len(text) > BLOCK and group:
            yield from _hash_group(group)
            group, size = [], 0
        if len(text) > BLOCK:
            yield np.concatenate([_hash_block(part)[1] for part in _parts(text)])
        else:
            group.append(text)
            size += len(text) + 1
    if group:
        yield from _hash_group(group)


def _hash_group(group: list[bytes]) -> Iterator[np.ndarray]:
    starts, hashes = _hash_block(b"\n".join(group))
    begins = np.cumsum([0, *(len(t) + 1 for t in group)])
    return iter(np.split(hashes, np.searchsorted(starts, begins[1:-1])))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; a shorter text is one shingle, none if empty."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = total * ODD + words[i:i + n]
    return np.unique(mix(total))
