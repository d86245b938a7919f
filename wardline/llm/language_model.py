"""Scoring texts with a hierarchical Pitman-Yor language model.

A text is a sequence of words and one end.  Every word is the context of the word after it
(an end is that of a text's first word) and has a restaurant, where the words that follow it
are customers.  Each table there is a customer of one shared restaurant of words; a word that
sits down at a new table of that one is spelled by a letter model below it.  The letter model
is a tree of restaurants, one for each context of up to three letters, each sharing the parent
that knows one letter less.  Thus a word is likely where it followed the same word before, less
so where it is merely frequent, and unseen words get the probability of their spelling.

Seatings are sampled by Gibbs sweeps: each word's customers are seated anew given everybody
else's tables, and probabilities are averages over the later sweeps.  The restaurants after a
word lean on the words' shares of the corpus at first.  The shared restaurant seats the tables
they opened, and then they are seated again, leaning on its probabilities.

Letters are the 46 most frequent bytes of the corpus's words, one sign for all other bytes
(each taken as equally likely) and one for a word's end, which bounds the letter model to
48 ^ 4 numbers whatever the corpus.

Texts are counted in blocks.  Blocks, the owners of words and the owners of word pairs send each
other packed arrays: a block names each of its words and pairs once and gets back what they are
worth.  So frequent words do not pile up, and the pairs of a very frequent context are shared out.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wardline.workspace import new_folder

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LETTERS = 48
WORD_END, OTHER = 46, 47
CONTEXT = 3
BLOCK_BYTES = 10 << 20
FEW = 256  # up to so many customers of a word, the distribution of their tables is exact
SHARE_STEPS = 32  # steps in which logarithms of words' probabilities are sent
SHARED_OUT = 50_000  # a context's pairs have one more owner for every so many customers
MESSAGE = "receiver long, kind string, sender long, body binary"


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one value.  Their bytes of equal weight lie together, which packs better."""
    head, parts = [len(arrays)], []
    for a in arrays:
        head += [ord(a.dtype.kind), a.itemsize, len(a)]
        parts.append(np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T.tobytes())
    data = np.array(head, np.int64).tobytes() + b"".join(parts)
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=3).compress(data, asbytes=True)


def _unpack(value: bytes) -> list[np.ndarray]:
    data = pa.decompress(value[8:], int.from_bytes(value[:8], "little"), "zstd", asbytes=True)
    n = int(np.frombuffer(data, np.int64, 1)[0])
    at, found = 8 + 24 * n, []
    for kind, width, size in np.frombuffer(data, np.int64, 3 * n, 8).reshape(n, 3).tolist():
        planes = np.frombuffer(data, np.uint8, width * size, at).reshape(width, size)
        found.append(np.ascontiguousarray(planes.T).reshape(-1).view(f"{chr(kind)}{width}"))
        at += width * size
    return found


def _steps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=0)


def _messages(rows: list[tuple]) -> pa.Table:
    receiver, kind, sender, body = zip(*rows) if rows else ((),) * 4
    return pa.table({"receiver": pa.array(receiver, pa.int64()), "kind": pa.array(kind, pa.string()),
                     "sender": pa.array(sender, pa.int64()), "body": pa.array(body, pa.binary())})


def _received(table: pa.Table, kind: str) -> list[tuple[int, list[np.ndarray]]]:
    """Senders and arrays of the messages of one kind, by sender."""
    found = table.filter(pc.equal(table.column("kind"), kind)).sort_by("sender")
    return [(s, _unpack(b)) for s, b in zip(found.column("sender").to_pylist(), found.column("body").to_pylist())]


def _dealt(owner: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every owner and the places it has, both ascending."""
    order = np.argsort(owner, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
        if len(places):
            yield int(owner[places[0]]), places


def _as_words(letters: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(letters.tobytes())])


def _as_arrays(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int32)
    return np.frombuffer(b"".join(words.to_pylist()), np.uint8), lengths


def _split(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of texts, an empty one after each text as its end, and the number of these by text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    held = ~SPACE[data]
    edges = np.flatnonzero(np.diff(held, prepend=False))
    starts, stops = edges[::2], edges[1::2]
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    return _as_words(data[held], np.insert(stops - starts, ends, 0)), np.diff(ends, prepend=0) + 1


def _blocks(key_type: pa.DataType):
    """Blocks of rows (key, text, whether to learn from it): their keys, distinct words and texts."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        keys: list[object] = []
        texts: list[bytes] = []
        train: list[bool] = []
        size = 0

        def block() -> pa.RecordBatch:
            nonlocal number
            words, lengths = _split(texts)
            coded = pc.dictionary_encode(words)
            code, use = coded.indices.to_numpy(), np.array(train)
            learned = np.bincount(code, np.repeat(use, lengths), len(coded.dictionary)).astype(np.int64)
            number += 1
            return pa.RecordBatch.from_arrays(
                [pa.array([part << 32 | number]), pa.array([keys], pa.list_(key_type)),
                 pa.array([_pack(*_as_arrays(coded.dictionary), learned)], pa.binary()),
                 pa.array([_pack(code, lengths.astype(np.int32), use)], pa.binary())], ["block", "keys", "words", "texts"])

        for batch in batches:
            for key, text, use in zip(*(c.to_pylist() for c in batch.columns)):
                keys.append(key)
                texts.append((text or "").encode().lower())
                train.append(use)
                size += len(texts[-1]) + 16
                if size > BLOCK_BYTES:
                    yield block()
                    keys, texts, train, size = [], [], [], 0
        if keys:
            yield block()

    return blocks


def _ask_words(owners: int):
    """Messages of blocks that name their words to the words' owners."""
    weight = np.random.default_rng(1).integers(1, 1 << 62, 256, np.uint64)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body in zip(*(c.to_pylist() for c in batch.columns)):
                letters, lengths, learned = _unpack(body)
                stops = np.cumsum(lengths, dtype=np.int64)
                place = np.arange(len(letters)) - np.repeat(stops - lengths, lengths)
                total = np.zeros(len(letters) + 1, np.uint64)
                np.cumsum((letters + np.uint64(1)) * weight[place % 256], out=total[1:])
                owner = ((total[stops] - total[stops - lengths]) >> np.uint64(20)) % np.uint64(owners)
                words = _as_words(letters, lengths)
                yield from _messages([(o, "words", block, _pack(*_as_arrays(words.take(pa.array(at))), learned[at], _steps(at)))
                                      for o, at in _dealt(owner.astype(np.int64))]).to_batches()

    return asked


def _name_words(table: pa.Table) -> pa.Table:
    """An owner's words, the most frequent first, and for each block the ranks and counts of those it named."""
    owner, asked = table.column("receiver")[0].as_py(), _received(table, "words")
    coded = pc.dictionary_encode(pa.concat_arrays([_as_words(*body[:2]) for _, body in asked]))
    code = coded.indices.to_numpy()
    count = np.bincount(code, np.concatenate([body[2] for _, body in asked])).astype(np.int64)
    order = np.argsort(-count, kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    rows, at = [(owner, "owned", owner, _pack(*_as_arrays(coded.dictionary.take(pa.array(order))), count[order]))], 0
    for block, (_, lengths, _, steps) in asked:
        mine = code[at:at + len(lengths)]
        rows.append((block, "named", owner, _pack(rank[mine], count[mine], steps)))
        at += len(lengths)
    return _messages(rows)


class _Block:
    """A block's texts as places in its distinct word pairs, and the owners of these pairs."""

    def __init__(self, table: pa.Table, owners: int):
        ((_, (code, self.lengths, self.train)),) = _received(table, "texts")
        named = _received(table, "named")
        self.at = np.concatenate([np.cumsum(steps) for _, (_, _, steps) in named])
        ids = np.concatenate([rank.astype(np.int64) * owners + owner for owner, (rank, _, _) in named])
        order = np.argsort(ids)  # places among the words as their owners name them
        self.order, self.ids = order, ids[order]
        self.count = np.concatenate([count for _, (_, count, _) in named])[order]
        renamed = np.empty(len(ids), np.int64)
        renamed[self.at[order]] = np.arange(len(ids))
        self.word = renamed[code]
        pair, self.pair = np.unique(np.roll(self.word, 1) * len(ids) + self.word, return_inverse=True)
        self.before, self.after = np.divmod(pair, len(ids))
        self.parts = 1 + self.count[self.before] // SHARED_OUT
        mixed = (self.ids[self.before] * 1_000_003 + self.ids[self.after] % self.parts).astype(np.uint64)
        self.owner = ((mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(owners)).astype(np.int64)


def _ask_pairs(owners: int, tokens: int):
    """Messages of a block that name its word pairs to the pairs' owners.

    Each word comes with its probability in the shared restaurant, or before that is known, its share of the corpus.
    """

    def asked(table: pa.Table) -> pa.Table:
        me, b = table.column("receiver")[0].as_py(), _Block(table, owners)
        n = np.bincount(b.pair, np.repeat(b.train, b.lengths), len(b.before)).astype(np.int32)
        worth = _received(table, "worth")
        log_of = np.concatenate([body[0] for _, body in worth])[b.order] if worth else \
            np.log(np.maximum(b.count, 1) / max(tokens, 1))
        share = np.maximum(np.rint(SHARE_STEPS * log_of), -32_000).astype(np.int16)
        return _messages([(o, "pairs", me, _pack(_steps(b.ids[b.before[at]]), b.ids[b.after[at]], n[at], share[b.after[at]],
                                                 b.parts[at])) for o, at in _dealt(b.owner)])

    return asked


def _seat_pairs(owners: int, sweeps: int, discount: float, strength: float, tell: bool):
    """Seats the words that follow each context by Gibbs sweeps, each given the tables of the sweep before.

    Words' owners hear of the last sweep's tables.  If ``tell``, blocks hear of the customers
    and of the tables of all kept sweeps together.
    """

    def seated(table: pa.Table) -> pa.Table:
        me, asked = table.column("receiver")[0].as_py(), _received(table, "pairs")
        before, after, n, share, parts = (np.concatenate(x) for x in zip(*([np.cumsum(b[0]), *b[1:]] for _, b in asked)))
        order = np.lexsort((after, before))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (np.diff(before[order]) != 0) | (np.diff(after[order]) != 0)
        pair = np.empty(len(order), np.int64)
        pair[order] = np.cumsum(fresh) - 1
        first = order[fresh]
        guests = np.bincount(pair, n).astype(np.int64)
        before, after, parts = before[first], after[first], parts[first]
        log_prior = share[first] / SHARE_STEPS
        context = np.cumsum(np.diff(before, prepend=-1) != 0) - 1
        tables, many = np.minimum(guests, 1).astype(np.float64), np.flatnonzero(guests > 1)
        summed = np.zeros(len(tables), np.int64)
        rng = np.random.default_rng(me)
        starts = np.flatnonzero(np.diff(before, prepend=-1))
        for sweep in range(sweeps):
            crowd = crowding(parts[starts] * np.bincount(context, tables), discount, strength, rng)
            tables[many] = reseat(guests[many], crowd[context[many]], log_prior[many], discount, rng)
            if sweep >= sweeps // 2:
                summed += tables.astype(np.int64)
        rows, at = [], 0
        for block, body in asked if tell else ():
            mine = pair[at:at + len(body[1])]
            rows.append((block, "seated", me, _pack(guests[mine].astype(np.int32), summed[mine].astype(np.int32))))
            at += len(mine)
        some = tables > 0
        word, where = np.unique(np.concatenate([after[some], before[some]]), return_inverse=True)
        as_guest = np.bincount(where[:some.sum()], tables[some], len(word)).astype(np.int64)
        as_context = np.bincount(where[some.sum():], summed[some], len(word)).astype(np.int64)
        for o, at in _dealt(word % owners):
            rows.append((o, "tables", me, _pack(_steps(word[at] // owners), as_guest[at], as_context[at])))
        return _messages(rows)

    return seated


def spelled(words: list[bytes], letter_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Four-letter grams (as cells of the letter model), the word each belongs to, and its bytes outside the letters."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    lengths = np.array([len(w) + 1 for w in words])
    letters = letter_of[data].astype(np.int64)
    ends = np.cumsum(lengths) - 1
    letters[ends] = WORD_END
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(data)) - np.repeat(ends + 1 - lengths, lengths)
    cell = letters.copy()
    for back in range(1, CONTEXT + 1):
        before = np.full(len(data), WORD_END)
        before[back:] = letters[:-back]
        cell += np.where(place >= back, before, WORD_END) * LETTERS ** back
    return cell, owner, letters == OTHER


@functools.lru_cache(maxsize=None)
def _ways(discount: float) -> np.ndarray:
    """Logarithms of the weights of all seatings of n customers (rows) at t tables (columns)."""
    logs = np.full((FEW + 1, FEW + 1), -np.inf)
    logs[1, 1] = 0
    for n in range(1, FEW):
        joined = np.log(n - discount * np.arange(1, n + 1)) + logs[n, 1:n + 1]
        logs[n + 1, 1:n + 2] = np.logaddexp(logs[n, :n + 1], np.append(joined, -np.inf))
    return logs


def crowding(opened: np.ndarray | float, discount: float, strength: float, rng: np.random.Generator) -> np.ndarray:
    """How crowded restaurants with so many tables are.  Given that, the tables of their dishes are independent."""
    return rng.gamma(strength / discount + opened)


def reseat(customers: np.ndarray, crowd: np.ndarray | float, log_prior: np.ndarray, discount: float,
           rng: np.random.Generator) -> np.ndarray:
    """Tables at which the customers of each dish sit, drawn from their distribution given all other dishes' tables."""
    tables = np.minimum(customers, 1).astype(np.float64)
    log_new = np.log(discount * crowd) + log_prior  # weight of one more table
    order = np.argsort(customers, kind="stable")
    ways, ordered = _ways(discount), customers[order]
    edges = np.searchsorted(ordered, np.arange(2, FEW + 2))
    for n in np.flatnonzero(np.diff(edges)) + 2:
        at = order[edges[n - 2]:edges[n - 1]]
        weight = ways[n, 1:n + 1] + np.arange(n) * log_new[at, None]
        total = np.cumsum(np.exp(weight - weight.max(1, keepdims=True)), axis=1)
        tables[at] += (total < rng.random((len(at), 1)) * total[:, -1:]).sum(1)
    many = order[edges[-1]:]
    if len(many):
        # The number of tables is nearly a Poisson one, tilted so that the expected customers are those present.
        low, high = np.full(len(many), -700.0), np.zeros(len(many))
        for _ in range(40):
            middle = (low + high) / 2
            over = log_new[many] + np.log(-np.expm1(middle)) + (discount - 1) * middle > np.log(customers[many])
            low, high = np.where(over, middle, low), np.where(over, high, middle)
        mean = np.exp(log_new[many]) * -np.expm1(discount * high) / discount
        tables[many] = np.minimum(customers[many], 1 + rng.poisson(mean))
    return tables


def letter_model(cells: np.ndarray, counts: np.ndarray, sweeps: int = 8, discount: float = 0.6,
                 strength: float = 2.0, seed: int = 5) -> np.ndarray:
    """Natural log probability of every letter after every context of three, averaged over Gibbs sweeps."""
    rng = np.random.default_rng(seed)
    sizes = [LETTERS ** (k + 1) for k in range(CONTEXT + 1)]
    predicted = [np.full(size, 1 / LETTERS) for size in sizes]
    total = np.zeros(sizes[-1], np.float32)
    seen: dict[int, np.ndarray] = {}  # tables of every context, as the sweep before left them
    kept = 0
    for sweep in range(sweeps):
        # Upwards: every table of a context is a customer of its parent.
        dish, eaters, levels = cells, counts, []
        for k in range(CONTEXT, -1, -1):
            parent = predicted[k - 1][dish % sizes[k - 1]] if k else np.full(len(dish), 1 / LETTERS)
            if not sweep:
                seen[k] = np.bincount(dish // LETTERS, minlength=sizes[k] // LETTERS)
            crowd = crowding(seen[k], discount, strength, rng)
            tables = reseat(eaters, crowd[dish // LETTERS], np.log(parent), discount, rng)
            seen[k] = np.bincount(dish // LETTERS, tables, sizes[k] // LETTERS)
            levels.append((k, dish, eaters, tables))
            if k:
                dish, back = np.unique(dish % sizes[k - 1], return_inverse=True)
                eaters = np.bincount(back, tables)
        # Downwards: predictive probabilities, each level leaning on its parent's.
        for k, dish, eaters, tables in reversed(levels):
            context = dish // LETTERS
            seated = np.bincount(context, eaters, sizes[k] // LETTERS)
            opened = np.bincount(context, tables, sizes[k] // LETTERS)
            parent = np.tile(predicted[k - 1], LETTERS) if k else np.full(LETTERS, 1 / LETTERS)
            share = np.repeat((strength + discount * opened) / (strength + seated), LETTERS)
            now = share * parent
            now[dish] += (eaters - discount * tables) / (strength + seated[context])
            predicted[k] = now
        if sweep >= sweeps // 2:
            total += predicted[CONTEXT]
            kept += 1
    return np.log(total / kept).astype(np.float32)


def score_texts(df: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", sweeps: int = 4,
                discount: float = 0.4, strength: float = 10.0, context_discount: float = 0.8,
                context_strength: float = 2.0) -> DataFrame:
    """Log10 probabilities of every row's whole text, learned from the rows where ``learn`` holds.

    Returns the key, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in learning),
    ``train_tokens`` (all tokens learned from), ``base_score`` (word frequencies with 0.1 added)
    and ``score`` (this model).  A NULL or empty text is an end alone.  Repeated keys are
    scored row by row.  With nothing to learn from, all words are equally unknown.
    """
    spark = df.sparkSession

    def kept(frame: DataFrame, label: str) -> DataFrame:
        at = new_folder(spark, f"language-model-{label}")
        frame.write.option("compression", "none").parquet(at)
        return spark.read.schema(frame.schema).parquet(at)

    def sent(*frames: DataFrame):
        whole = frames[0]
        for frame in frames[1:]:
            whole = whole.unionByName(frame, allowMissingColumns=True)
        return whole.groupBy("receiver")

    kind = df.schema[key].dataType
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = kept(rows.mapInArrow(_blocks(to_arrow_type(kind)),
                                  f"block long, keys array<{kind.simpleString()}>, words binary, texts binary"), "blocks")
    owners = max(32, blocks.count())
    texts = blocks.select(F.col("block").alias("receiver"), F.lit("texts").alias("kind"), F.lit(-1).cast("long").alias("sender"),
                          F.col("texts").alias("body"), "keys")
    names = kept(sent(blocks.select("block", "words").mapInArrow(_ask_words(owners), MESSAGE))
                 .applyInArrow(_name_words, MESSAGE), "names")
    owned, named = names.where("kind = 'owned'"), names.where("kind = 'named'")

    def known_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body in batch.column(0).to_pylist():
                letters, lengths, count = _unpack(body)
                n = int((count > 0).sum())  # the most frequent come first
                yield pa.RecordBatch.from_arrays([_as_words(letters, lengths)[:n], pa.array(count[:n])], ["word", "count"])

    words = owned.select("body").mapInArrow(known_words, "word binary, count long")
    tokens, known = words.select(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    model = spark.sparkContext.broadcast(_fit_spelling(words))  # 48 ^ 4 numbers at most
    def gathered(table: pa.Table) -> pa.Table:
        log_of, letters_of = model.value
        ((me, (letters, lengths, _)),) = _received(table, "owned")
        guests, opened = np.zeros((2, len(lengths)), np.int64)
        for _, (steps, as_guest, as_context) in _received(table, "tables"):
            rank = np.cumsum(steps)
            guests[rank] += as_guest
            opened[rank] += as_context
        cell, owner, other = spelled(_as_words(letters, lengths).to_pylist(), letters_of)
        prior = np.bincount(owner, log_of[cell] - other * math.log(256 - WORD_END), len(lengths))
        return _messages([(me, "word", me, _pack(guests, opened, prior))])

    def seated(crowd: float, sweep: int):
        def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for me, body in zip(*(c.to_pylist() for c in batch.columns)):
                    guests, _, prior = _unpack(body)
                    tables = reseat(guests, crowd, prior, discount, np.random.default_rng([sweep, me]))
                    yield pa.RecordBatch.from_arrays([pa.array([float(guests.sum())]), pa.array([tables.sum()])], ["guests", "tables"])
        return seat

    def judged(crowds: dict[int, float], guests: float, opened: float):
        """Words' probabilities in the shared restaurant, over the kept sweeps' seatings."""
        def judge(table: pa.Table) -> pa.Table:
            ((me, (eaters, as_context, prior)),) = _received(table, "word")
            tables = sum(reseat(eaters, crowd, prior, discount, np.random.default_rng([sweep, me]))
                         for sweep, crowd in crowds.items()) / len(crowds)
            # Logarithms are added where a long word's probability is too small for a number.
            with np.errstate(divide="ignore"):
                value = np.logaddexp(np.log((eaters - discount * tables) / (strength + guests)),
                                     prior + math.log((strength + discount * opened) / (strength + guests))).astype(np.float32)
            return _messages([(block, "worth", me, _pack(value[rank], as_context[rank]))
                              for block, (rank, _, _) in _received(table, "named")])
        return judge

    asked = named.select(F.col("sender").alias("receiver"), "kind", F.col("receiver").alias("sender"), "body")
    worth: list[DataFrame] = []
    for last in (False, True):  # contexts lean on shares of the corpus at first, then on the shared restaurant
        pairs = sent(texts.drop("keys"), named, *worth).applyInArrow(_ask_pairs(owners, tokens), MESSAGE)
        seats = kept(sent(pairs).applyInArrow(
            _seat_pairs(owners, sweeps, context_discount, context_strength, tell=last), MESSAGE), "seats")
        shared = kept(sent(owned, seats.where("kind = 'tables'")).applyInArrow(gathered, MESSAGE), "words")
        guests, opened, crowds = 0.0, [float(known)], {}  # tables in all, sweep by sweep
        for sweep in range(sweeps):
            crowds[sweep] = float(crowding(opened[-1], discount, strength, np.random.default_rng(sweep)))
            guests, tables = shared.select("sender", "body").mapInArrow(
                seated(crowds[sweep], sweep), "guests double, tables double").select(
                F.coalesce(F.sum("guests"), F.lit(0.0)), F.coalesce(F.sum("tables"), F.lit(0.0))).first()
            opened.append(tables)
        late = {sweep: crowds[sweep] for sweep in range(sweeps // 2, sweeps)}
        worth = [sent(shared, asked).applyInArrow(
            judged(late, guests, sum(opened[sweep + 1] for sweep in late) / len(late)), MESSAGE)]

    def summed(table: pa.Table) -> pa.Table:
        b = _Block(table, owners)
        value, opened_after = (np.concatenate(x)[b.order] for x in zip(*(body for _, body in _received(table, "worth"))))
        dealt = np.argsort(b.owner, kind="stable")
        n, tables = np.zeros((2, len(dealt)))
        n[dealt], tables[dealt] = (np.concatenate(x) for x in zip(*(body for _, body in _received(table, "seated"))))
        tables, opened_after = tables / len(late), opened_after / len(late)
        all_after = context_strength + b.count[b.before]
        with np.errstate(divide="ignore"):
            chance = np.logaddexp(np.log((n - context_discount * tables) / all_after), value[b.after].astype(np.float64)
                                  + np.log((context_strength + context_discount * opened_after[b.before]) / all_after))
        row = np.repeat(np.arange(len(b.lengths)), b.lengths)
        total = lambda x: np.bincount(row, x, len(b.lengths))
        base = np.log10((b.count + 0.1) / (tokens + 0.1 * (known + 1)))
        keys = table.filter(pc.equal(table.column("kind"), "texts")).column("keys").combine_chunks().flatten()
        return pa.table({"key": keys, "n_tokens": pa.array(b.lengths.astype(np.int64)),
                         "n_known": pa.array(total(b.count[b.word] > 0).astype(np.int64)),
                         "base_score": total(base[b.word]), "score": total(chance[b.pair]) / math.log(10)})

    scored = sent(texts, named, seats.where("kind = 'seated'"), *worth).applyInArrow(
        summed, f"key {kind.simpleString()}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def _fit_spelling(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The letter model of a table of words, each once, and the letter of every byte."""

    def bytes_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(256, np.int64)
        for batch in batches:
            seen += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8), minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(seen)], ["byte", "n"])

    seen = words.select("word").mapInArrow(bytes_in, "byte long, n long").groupBy("byte").agg(F.sum("n")).collect()
    letter_of = np.full(256, OTHER)
    for letter, (byte, _) in enumerate(sorted(seen, key=lambda r: (-r[1], r[0]))[:WORD_END]):
        letter_of[byte] = letter

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, n = np.unique(spelled(batch.column(0).to_pylist(), letter_of)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], ["cell", "n"])

    found = words.select("word").mapInArrow(grams, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")) \
        .orderBy("cell").toArrow()  # 48 ^ 4 rows at most
    return letter_model(found.column("cell").to_numpy(), found.column("n").to_numpy()), letter_of
