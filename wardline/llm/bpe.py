"""Byte-pair encoding and decoding as streaming transducers.

How a stretch of bytes is tokenised can change when more bytes follow, but only near
its end.  ``sufficient_lookahead`` computes from the merge list how near: a merge can be
upset only by an earlier merge that takes away its right-hand part, which in turn can
only be upset by a still earlier one, so the longest such chain bounds the distance.
Tokens that end further back than that are final and are emitted; the encoder never
holds more than one window of bytes.  The decoder turns token bytes into text with an
incremental state machine.

The tokenizer's file (its JSON form, byte-level pre-tokenisation) is read once where the
plan is built and travels with the function, so executors need no access to its path.
"""

from __future__ import annotations

import codecs
import functools
import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The pieces that byte-level tokenizers of this kind never merge across.
SHAPE = " ?[{0}]+| ?[{1}]+|'(?:s|t|re|ve|m|ll|d)| ?[^{2}{0}{1}]+|[{2}]+(?![^{2}])|[{2}]+"
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECES = regex.compile(SHAPE.format(r"\p{L}", r"\p{N}", SPACE))
# The same for text without characters from U+0250 on, which the faster standard module can split.
LATIN = re.compile("[\\x00-\\u024f]*")
LATIN_PIECES = re.compile(SHAPE.format("A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f",
                                       "0-9\xb2\xb3\xb9\xbc-\xbe", "\\t-\\r \x85\xa0"))
SLICE = 1 << 14
MEMO_PIECES = 250_000
ROWS = 256  # rows whose tokens and decoded texts are held at once
MEMO_LENGTH = 64
EMPTY = np.zeros(0, np.int32)


def byte_of_letter() -> dict[str, int]:
    """The letter each byte is written as in vocabulary files: itself where printable, else 256 and up."""
    shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in shown)
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token's end beyond which no later byte can change it.

    ``merges`` is in order of priority.  The parts of a merge must be single bytes or
    results of earlier merges, as training produces them; anything else is refused.
    """
    ends: dict[bytes, tuple[bytes, ...]] = {bytes([b]): (bytes([b]),) for b in range(256)}
    reach: dict[bytes, int] = {}
    longest = 0
    for left, right in merges:
        if left not in ends or right not in ends:
            raise ValueError("a merge uses a part that no earlier merge makes")
        far = len(right) + max(reach.get(x, 0) for x in ends[right])
        reach[left] = max(reach.get(left, 0), far)
        ends.setdefault(left + right, (left + right, *ends[right]))
        longest = max(longest, far)
    return longest


class Pieces(dict):
    """Tokens of the pieces met so far; long pieces are streamed anew each time."""

    def __init__(self, merged: Callable[[bytes], list[int]], stream: Callable[[bytes], Iterator[int]]):
        super().__init__()
        self.merged, self.stream = merged, stream

    def __missing__(self, piece: str) -> Iterable[int]:
        if len(piece) > MEMO_LENGTH:
            return self.stream(piece.encode())
        if len(self) >= MEMO_PIECES:
            self.clear()
        tokens = self[piece] = tuple(self.merged(piece.encode()))
        return tokens


class Transducer:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_of_letter()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        model = spec["model"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        merges = [(as_bytes(a), as_bytes(b)) for a, b in pairs]
        ids = {as_bytes(t): i for t, i in model["vocab"].items()}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.added.items()}
        self.single = [ids[bytes([b])] for b in range(256)]
        self.rank = {(ids[a], ids[b]): k for k, (a, b) in enumerate(merges)}
        self.made = [ids[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead(merges)
        self.window = self.lookahead + 4 * max(map(len, ids))
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") \
            if self.added else None
        self.pieces = Pieces(self.merged, self.stream)

    def merged(self, data: bytes) -> list[int]:
        """Tokens of one short stretch: always the pair of highest priority first, leftmost first."""
        rank, none = self.rank.get, len(self.made)
        tokens = [self.single[b] for b in data]
        ranks = [rank(p, none) for p in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            tokens[i:i + 2] = [self.made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((tokens[i - 1], tokens[i]), none)
            if i < len(ranks):
                ranks[i] = rank((tokens[i], tokens[i + 1]), none)
        return tokens

    def stream(self, data: bytes) -> Iterator[int]:
        """Tokens of a stretch of any length, each emitted once no later byte can change it."""
        at = 0
        while at < len(data):
            end = at + self.window
            if end >= len(data):
                yield from self.merged(data[at:])
                return
            final = end - self.lookahead
            for token in self.merged(data[at:end]):
                if at + len(self.bytes_of[token]) > final:
                    break
                yield token
                at += len(self.bytes_of[token])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; the strings of added tokens become those tokens."""
        ids = array("i")
        for part in self.cut.split(text) if self.cut else (text,):
            if part in self.added:
                ids.append(self.added[part])
                continue
            pieces = LATIN_PIECES if LATIN.fullmatch(part) else PIECES
            found = (m[0] for m in pieces.finditer(part)) if len(part) > SLICE else iter(pieces.findall(part))
            while some := list(islice(found, SLICE)):
                ids.extend(chain.from_iterable(map(self.pieces.__getitem__, some)))
        return np.frombuffer(ids, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that are not UTF-8 become replacement characters."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        parts = [machine.decode(b"".join(map(self.bytes_of.__getitem__, ids[i:i + SLICE].tolist())))
                 for i in range(0, len(ids), SLICE)]
        return "".join(parts) + machine.decode(b"", True)


@functools.lru_cache(maxsize=2)
def transducer(definition: str) -> Transducer:
    return Transducer(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(df: DataFrame, definition: str, text: str = "text", out: str = "ids") -> DataFrame:
    """Adds ``out``: the token ids (``array<int>``) of every whole text; a NULL text counts as empty."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = transducer(definition)
        for batch in texts:
            rows = [machine.encode(t.as_py()) for t in batch]
            ends = np.cumsum([0, *map(len, rows)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([EMPTY, *rows]))

    return df.withColumn(out, ids_of(F.coalesce(F.col(text), F.lit(""))))


def decode(df: DataFrame, definition: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Adds ``out``: the text of every row's token ids, added tokens included."""

    @F.arrow_udf("string")
    def text_of(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = transducer(definition)
        for batch in rows:
            yield pa.array([machine.decode(r.values.to_numpy()) for r in batch], pa.string())

    return df.withColumn(out, text_of(ids))


def round_trip(df: DataFrame, definition: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds the token ids of every whole text, and the text decoded from them, in one pass.

    Each task keeps one tokenizer and forgets the pieces it met when it ends, so that workers
    which later do other work stay small.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def coded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = transducer(definition)
        for part in (b[i:i + ROWS] for b in texts for i in range(0, max(1, len(b)), ROWS)):
            rows = [machine.encode(t.as_py()) for t in part]
            ends = np.cumsum([0, *map(len, rows)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([EMPTY, *rows]))
            yield pa.StructArray.from_arrays([lists, pa.array(map(machine.decode, rows), pa.string())], ["ids", "decoded"])
        machine.pieces.clear()
        pa.default_memory_pool().release_unused()

    both = df.withColumn("_coded", coded(F.coalesce(F.col(text), F.lit(""))))
    return both.withColumns({ids: F.col("_coded.ids"), decoded: F.col("_coded.decoded")}).drop("_coded")


def token_digests(df: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the number of tokens and SHA-256 digests of the ids and of the text decoded from them.

    A NULL text counts as empty and has no tokens; repeated rows are each returned, other columns ignored.
    """
    coded = round_trip(df.select(key, text), definition, text)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(key, F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
