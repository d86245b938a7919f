"""Text quality from a small byte-level convolutional network, in numpy.

Learned filters slide over a document's bytes.  Their strongest responses within each
chunk of 512 bytes, chunks overlapping by half, describe the chunk; a second layer turns
them into traits, and the strongest traits over all chunks combine into one probability.
Every byte of a document counts, and a long document costs no more memory than a short one.

The network is fitted on a bounded sample of labelled documents; scoring runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAD = 256  # the value of places after a text's end
BLOCK = 256  # half a chunk
WIDTH, STRIDE = 8, 4
PER_BLOCK = BLOCK // STRIDE
SLAB = 512  # blocks convolved at once

Network = dict[str, np.ndarray]


def fresh_network(seed: int, values: int = 8, filters: int = 32, traits: int = 16) -> Network:
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    return {"bytes": draw(257, values, scale=0.5), "filters": draw(WIDTH * values, filters, scale=0.2),
            "filter_bias": np.zeros(filters, np.float32), "traits": draw(filters, traits, scale=0.3),
            "trait_bias": np.full(traits, 0.1, np.float32), "weights": draw(traits, scale=0.3),
            "bias": np.zeros(1, np.float32)}


def blocks_of(text: bytes) -> np.ndarray:
    """Byte values in rows of one block and the start of the next, so that no window is cut."""
    n = max(1, -(-len(text) // BLOCK))
    places = np.full(n * BLOCK + WIDTH, PAD, np.int16)
    places[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(places, BLOCK + WIDTH - STRIDE)[::BLOCK][:n]


def _windows(net: Network, blocks: np.ndarray) -> np.ndarray:
    """Byte vectors of every window: blocks x windows x (width x values)."""
    seen = net["bytes"][blocks]
    b, _, v = seen.shape
    view = np.lib.stride_tricks.as_strided(
        seen, (b, PER_BLOCK, WIDTH * v), (seen.strides[0], STRIDE * seen.strides[1], seen.strides[2]))
    return view.reshape(b * PER_BLOCK, WIDTH * v)


def _responses(net: Network, blocks: np.ndarray) -> np.ndarray:
    return (_windows(net, blocks) @ net["filters"]).reshape(len(blocks), PER_BLOCK, -1)


def _pooled(net: Network, blocks: np.ndarray) -> np.ndarray:
    return np.maximum(_responses(net, blocks).max(1) + net["filter_bias"], 0)


def score(net: Network, text: bytes) -> float:
    """Probability of good quality of one whole text."""
    strongest = None
    step = SLAB * BLOCK
    for at in range(0, max(1, len(text) - BLOCK), step):  # the last block alone was in the slab before
        blocks = blocks_of(text[at:at + step + 2 * BLOCK])[:SLAB + 1]  # with the next slab's first
        best = _traits(net, _pooled(net, blocks)).max(0)
        strongest = best if strongest is None else np.maximum(strongest, best)
    return float(1 / (1 + np.exp(-np.clip(strongest @ net["weights"] + net["bias"][0], -30, 30))))


def _traits(net: Network, pooled: np.ndarray) -> np.ndarray:
    chunks = np.maximum(pooled, np.roll(pooled, -1, 0))[:max(1, len(pooled) - 1)] if len(pooled) > 1 else pooled
    return np.maximum(chunks @ net["traits"] + net["trait_bias"], 0)


def score_many(net: Network, texts: list[bytes]) -> np.ndarray:
    """Scores of many texts; short ones are convolved together."""
    out = np.empty(len(texts))
    group: list[int] = []
    held = 0
    for i, text in enumerate(texts):
        if len(text) > SLAB * BLOCK:
            out[i] = score(net, text)
            continue
        group.append(i)
        held += len(text) // BLOCK + 1
        if held >= SLAB:
            out[group] = _score_group(net, [texts[k] for k in group])
            group, held = [], 0
    if group:
        out[group] = _score_group(net, [texts[k] for k in group])
    return out


def _score_group(net: Network, texts: list[bytes]) -> np.ndarray:
    parts = [blocks_of(t) for t in texts]
    pooled = _pooled(net, np.concatenate(parts))
    ends = np.cumsum([len(p) for p in parts])
    best = np.stack([_traits(net, p).max(0) for p in np.split(pooled, ends[:-1])])
    return 1 / (1 + np.exp(-np.clip(best @ net["weights"] + net["bias"][0], -30, 30)))


def _gradients(net: Network, texts: list[bytes], labels: np.ndarray, weights: np.ndarray) -> Network:
    parts = [blocks_of(t) for t in texts]
    blocks = np.concatenate(parts)
    windows = _windows(net, blocks)
    found = (windows @ net["filters"]).reshape(len(blocks), PER_BLOCK, -1)
    where = found.argmax(1)
    pooled = np.maximum(np.take_along_axis(found, where[:, None], 1)[:, 0] + net["filter_bias"], 0)
    grad = {k: np.zeros_like(v) for k, v in net.items()}
    to_pooled = np.zeros_like(pooled)
    start = 0
    for part, label, weight in zip(parts, labels, weights):
        own = pooled[start:start + len(part)]
        after = np.minimum(np.arange(max(1, len(part) - 1)) + 1, len(part) - 1)
        first = np.arange(len(after))
        from_next = own[after] > own[first]
        chunks = np.where(from_next, own[after], own[first])
        traits = np.maximum(chunks @ net["traits"] + net["trait_bias"], 0)
        top = traits.argmax(0)
        strongest = traits[top, np.arange(len(top))]
        guess = 1 / (1 + np.exp(-np.clip(strongest @ net["weights"] + net["bias"][0], -30, 30)))
        error = np.float32((guess - label) * weight)
        grad["weights"] += error * strongest
        grad["bias"] += error
        to_trait = error * net["weights"] * (strongest > 0)
        grad["traits"] += chunks[top].T * to_trait
        grad["trait_bias"] += to_trait
        to_chunk = net["traits"] * to_trait  # filters x traits
        f = np.arange(len(to_chunk))[:, None]
        source = start + np.where(from_next[top].T, after[top], first[top])
        np.add.at(to_pooled, (source, np.broadcast_to(f, source.shape)), to_chunk)
        start += len(part)
    to_pooled *= pooled > 0
    grad["filter_bias"] += to_pooled.sum(0)
    row, column = np.nonzero(to_pooled)
    flow = to_pooled[row, column]
    at = where[row, column]
    np.add.at(grad["filters"].T, column, windows[row * PER_BLOCK + at] * flow[:, None])
    to_bytes = (net["filters"].T[column] * flow[:, None]).reshape(len(row), WIDTH, -1)
    np.add.at(grad["bytes"], blocks[row[:, None], at[:, None] * STRIDE + np.arange(WIDTH)], to_bytes)
    return {k: g / len(texts) for k, g in grad.items()}


def fit(texts: list[bytes], labels: np.ndarray, weights: np.ndarray, epochs: int = 12, batch: int = 32,
        rate: float = 0.01, seed: int = 7) -> Network:
    """A network fitted to labels 0 and 1 by Adam; ``weights`` says how much each text counts."""
    net = fresh_network(seed)
    rng = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in net.items()}
    square = {k: np.zeros_like(v) for k, v in net.items()}
    steps, planned = 0, max(1, epochs * -(-len(texts) // batch))
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(texts), batch):
            pick = order[at:at + batch]
            grad = _gradients(net, [texts[i] for i in pick], labels[pick], weights[pick])
            now = rate * (1 - steps / planned)
            steps += 1
            for k, g in grad.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                net[k] = (net[k] - now * mean[k] / (1 - 0.9 ** steps)
                          / (np.sqrt(square[k] / (1 - 0.99 ** steps)) + 1e-6)).astype(np.float32)
    return net


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
          sample: int = 4000, longest: int = 1 << 16) -> Network:
    """A network fitted on a sample of the labelled documents.

    The sample holds at most ``sample`` documents, half of either label, chosen by a hash of
    their key among those of at most ``longest`` characters; classes count by their true shares.
    NULL keys, labels and texts are left out.  With one class or none to learn from, every
    text gets about the same score.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("_label"))
    shares = dict(known.groupBy("_label").count().collect())  # two rows
    total = sum(shares.values())
    chosen = []
    for value in (0, 1):
        ids = known.where(F.col("_label") == value).orderBy(F.xxhash64(key), key).limit(sample // 2)
        chosen += documents.select(key, F.col(text).alias("_text")).join(F.broadcast(ids), key).where(
            F.length("_text") <= longest).select(key, "_text", "_label").limit(sample // 2).collect()
    chosen.sort(key=lambda r: (r[0], r[1]))
    kinds = np.array([r[2] for r in chosen], np.float32)
    weights = np.array([shares[r[2]] / total / max(1, (kinds == r[2]).mean()) for r in chosen], np.float32)
    return fit([r[1].encode() for r in chosen], kinds, weights)


def quality_of(text: str | Column, net: Network) -> Column:
    """Probability (0 to 1) that a text is of good quality; NULL counts as empty."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(score_many(net, [t.as_py().encode() for t in batch]), pa.float64())
        pa.default_memory_pool().release_unused()

    return scored(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
