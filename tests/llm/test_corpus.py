"""Corpus operations against brute-force versions, on small made-up tables with odd rows."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardline.llm import (bpe, decontaminate, dedup, language_model, licenses, quality, sharding, similarity, urls, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i * i % 977}x{i % 31}" for i in range(30_000))
PROSE = " ".join(f"word{i * 7 % 113}" for i in range(120))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts that are NULL, empty, blank, repeated, nearly repeated and very long; a clashing extra column."""
    near = [" ".join([*PROSE.split()[:at], f"odd{at}", *PROSE.split()[at + 1:]]) for at in (3, 50, 90)]
    texts = [None, "", " \n\t", "one", "one", "One two", PROSE, PROSE, PROSE.replace(" ", "\n"), *near, LONG,
             "x" * 9000, "été ² ⅷ <|endoftext|> 中文\x85  end", "Released under the MIT License.", "a b c d e f"]
    return spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, n string")


def rows_of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_shards_are_stable_and_numbered(spark, docs):
    found = sharding.assign_shards(docs, shards=4).collect()
    assert len(found) == docs.count()
    assert all(r.grown_shard in (r.shard, 4) for r in found)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(docs.limit(0), shards=4).count() == 0


def test_tokens_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    coded = bpe.decode(bpe.encode(docs, bpe.read_definition(path)), bpe.read_definition(path)).collect()
    for r in coded:
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_lookahead_refuses_unordered_merges():
    assert bpe.sufficient_lookahead([(b"a", b"b"), (b"ab", b"c")]) >= 1
    with pytest.raises(ValueError):
        bpe.sufficient_lookahead([(b"ab", b"c")])


@pytest.mark.parametrize("hashed", [F.xxhash64, lambda body: F.shiftleft(F.length(body).cast("long"), 58),
                                    lambda body: F.lit(7).cast("long")])
def test_exact_duplicates(docs, hashed):
    """Also with keys on which different texts collide, and buckets that hold a single key."""
    texts = rows_of(docs)
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts.items()}
    found = dedup.exact_duplicates(docs, capacity=1, hashed=hashed).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        same = [i for i in bare if bare[i] == bare[r.doc_id]]
        keep = min(same, key=lambda i: (-len(texts[i] or ""), i))
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(same), r.doc_id == keep)
        assert r.text_sha256 == hashlib.sha256(bare[r.doc_id].encode()).hexdigest()


def test_copies_are_dropped(docs):
    bare = {re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in rows_of(docs).values()}
    kept = dedup.without_copies(docs.unionByName(docs))
    assert kept.count() == len(bare) and kept.columns == docs.columns


def test_directory_splits_overfull_buckets():
    sizes = [90, 1, 1, 1, 40, 40, 0, 0]
    slots = dedup.directory(sizes, 50)
    held = Counter()
    for i, n in enumerate(sizes):
        held[slots[i * len(slots) // 8]] += n
    assert len(slots) == 8 and sorted(held.values())[-1] == 90  # one cell cannot be split


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_similar_groups(docs, width, percent):
    sets = {}
    for i, t in rows_of(docs).items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    found = similarity.similar_groups(docs, width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_groups_of_members_unlike_their_leader(spark):
    """Chains and clusters of texts that drift apart word by word, and unrelated ones, against all pairs."""
    rng = np.random.default_rng(5)
    texts = []
    for start in range(12):
        words = [f"t{start}w{i}" if i % 3 else f"w{i}" for i in range(40 + 9 * start)]
        for _ in range(9):
            for at in rng.integers(0, len(words), 1 + start % 3):
                words[at] = f"n{rng.integers(1_000_000)}"
            texts.append(" ".join(words))
    order = rng.permutation(len(texts))
    sets = {i: {tuple(w[k:k + 3]) for k in range(len(w) - 2)} for i, w in enumerate(texts[o].split() for o in order)}
    group = {i: i for i in sets}
    for _ in range(10):
        for i in sets:
            for j in sets:
                if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    rows = spark.createDataFrame([(i, texts[o]) for i, o in enumerate(order.tolist())], "doc_id long, text string")
    found = similarity.similar_groups(rows, width=3, percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == group and 12 <= len(set(group.values())) < len(texts)


def test_linked_documents_are_not_paired_again(spark, monkeypatch):
    """Near copies that share a passage with an older, unlike document link through few comparisons."""
    base = [f"b{i}" for i in range(100)]
    copies = [[*base[:i], "changed", *base[i + 1:]] for i in range(1, 81)]
    older = [*base[:70], *(f"o{i}" for i in range(30))]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([older, *copies])], "doc_id long, text string")
    compared, verified = [], similarity._verified

    def counted(pairs, *args):
        compared.append(pairs.count())
        return verified(pairs, *args)

    monkeypatch.setattr(similarity, "_verified", counted)
    found = similarity.similar_groups(rows, width=3, percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == {0: 0, **{i: 1 for i in range(1, 81)}}
    assert compared[1] <= len(copies)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature_and_sets_of_other_sizes_none(percent):
    rng = np.random.default_rng(7)
    fresh = lambda n: rng.integers(1, 1 << 63, n).astype(np.uint64)
    rare = fresh(20)
    signed = [set(similarity.signatures(np.concatenate([rare, fresh(n)]), percent).tolist()) for n in (3000, 6000, 12000)]
    assert not signed[0] & signed[1] and not signed[1] & signed[2]
    for size in rng.integers(5, 900, 300).tolist() + [5000] * 5:
        common = np.sort(fresh(size))
        most = size * 100 // percent - size  # as many as similar sets may have apart
        cut = int(rng.integers(0, most + 1))
        one, two = (np.sort(np.concatenate([common, fresh(n)])) for n in (cut, most - cut))
        assert not most or set(similarity.signatures(one, percent).tolist()) & set(similarity.signatures(two, percent).tolist())


def test_documents_with_many_shingles_of_their_own_are_not_signed(spark, monkeypatch):
    """Texts of which one half is found elsewhere and the other nowhere are similar to none."""
    passage = [f"p{i}" for i in range(200)]
    halves = [[*passage, *(f"own{n}x{i}" for i in range(200))] for n in range(20)]
    twins = [[*passage[:100], *(f"t{i}" for i in range(200)), end] for end in ("one", "two")]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([*halves, *twins])], "doc_id long, text string")
    signed, ordered = [], similarity._rare_first

    def counted(sets):
        signed.extend(r.doc for r in sets.select("doc").collect())
        return ordered(sets)

    monkeypatch.setattr(similarity, "_rare_first", counted)
    found = similarity.similar_groups(rows, width=3, percent=90).collect()
    assert {r.doc_id: r.component_id for r in found} == {**{i: i for i in range(20)}, 20: 20, 21: 20}
    assert sorted(signed) == [20, 21]


def test_contained_items(spark, docs):
    words = LONG.split()
    items = spark.createDataFrame(
        [(1, " ".join(words[20_000:20_030])), (2, "a b c d e f"), (3, "never seen " * 9), (4, "one"), (5, None)],
        "item_id long, text string")
    found = decontaminate.contained_items(docs, items).select("doc_id", "item_id", "containment").collect()
    assert {tuple(r) for r in found} == {(12, 1, 1.0), (16, 2, 1.0)}


def test_contained_items_whatever_is_missing(spark):
    """Documents that lack one fifth of an item at most, in every place, against a brute-force search."""
    words = [f"q{i * i}" for i in range(64)]
    items = {n: words[:n] for n in (5, 9, 14, 29, 64)}
    texts = {at * 100 + cut: [*PROSE.split()[:20], *words[:at], *["gap"] * (cut > 0), *words[at + cut:], "end"]
             for at in range(0, 64, 3) for cut in (0, 1, 4, 9)}
    sets = lambda w: {tuple(w[i:i + 5]) for i in range(len(w) - 4)}
    expected = {(d, i) for d, t in texts.items() for i, w in items.items()
                if len(sets(w) & sets(t)) >= 0.8 * len(sets(w))}
    frame = lambda rows, names: spark.createDataFrame([(k, " ".join(w)) for k, w in rows.items()], names)
    found = decontaminate.contained_items(frame(texts, "doc_id long, text string"), frame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) > 100


def test_quality_network_learns_and_reads_whole_texts(monkeypatch):
    rng = np.random.default_rng(1)
    plain = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n)).encode()
    good = [plain(80) for _ in range(150)]
    bad = [plain(40) + b" %%$$ ##&& %%$$ ##&&" + plain(40) for _ in range(150)]
    labels = np.repeat([1, 0], 150).astype(np.float32)
    net = quality.fit([*good, *bad], labels, np.ones(300, np.float32))
    fresh = [plain(90), plain(400) + b" %%$$ ##&& %%$$ ##&&", b""]
    scores = quality.score_many(net, fresh)
    assert scores[0] > 0.5 > scores[1] and 0 <= scores[2] <= 1
    monkeypatch.setattr(quality, "SLAB", 3)  # long texts are read in slabs, with the same result
    assert quality.score_many(net, fresh) == pytest.approx(scores)


def test_license_notices(docs):
    found = {r.doc_id: r for r in licenses.license_notices(docs).collect()}
    assert found[15].labels == found[15].base_labels == "mit" and found[15].first_word == 3
    assert found[0].n_words == 0 and found[6].labels == "" and found[6].score == 0


def test_url_rules(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.Example.net/en/x?y"), (2, "http://example.net/"), (3, "http://notexample.com/de/"),
         (4, None), (5, "no address"), (6, "http://net")], "page_id long, url string")
    rules = [urls.Rule("block", "net"), urls.Rule("allow", "example.net", "/en/"), urls.Rule("block", "example.com", "/de/")]
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert found == {1: ("example.net/en/", "allow"), 2: ("net/", "block"), 3: (None, "allow"), 4: (None, "allow"),
                     5: (None, "allow"), 6: (None, "allow")}


def test_cascade_is_exact(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    listed = [str(i) for i in range(0, 20_000, 97)]
    cascade = urls.build_cascade(listed, universe)
    assert {r.key for r in universe.where(urls.contains(cascade, F.col("key"))).collect()} == set(listed)


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a", "x" * 5000), (2, None, "x" * 5000), (3, "http://b", ""), (4, "http://c", None),
            (5, "http://d", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"), segment_bytes=700)
    found = {int(r.key): r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert [found[i].record_type for i in range(1, 6)] == ["response", "revisit", "response", "revisit", "response"]
    assert (found[2].refers_to, found[4].refers_to) == ("1", "3")
    assert all(bytes(found[i].payload).decode() == (rows[i - 1][2] or "") for i in (1, 3, 5))


def test_language_scores(docs):
    learn = F.col("doc_id") % 2 == 0
    texts = {i: [*WORD.findall((t or "").lower()), None] for i, t in rows_of(docs).items()}
    counts = Counter(w for i, t in texts.items() if i % 2 == 0 for w in t)
    total = sum(counts.values())
    for r in language_model.score_texts(docs, learn).collect():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in texts[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(texts[r.doc_id]), total)
        assert r.n_known == sum(w in counts for w in texts[r.doc_id])
        assert r.base_score == pytest.approx(base) and -math.inf < r.score < 0


def test_language_scores_follow_word_order(spark):
    lines = [" ".join(f"w{(i + k) % 40}" for k in range(30)) for i in range(60)]
    shuffled = " ".join(sorted(lines[0].split(), key=lambda w: w[::-1]))
    docs = spark.createDataFrame(list(enumerate([*lines, lines[0], shuffled])), "doc_id long, text string")
    score = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 60).collect()}
    assert score[60].base_score == pytest.approx(score[61].base_score)
    assert score[60].score > score[61].score + 10 and score[60].score == pytest.approx(score[0].score)


def test_tables_follow_their_distribution():
    """Against customers seated one by one, whose tables are then weighted for what the others' tables say."""
    rng, discount, crowd = np.random.default_rng(3), 0.6, 4.0
    for n, prior in ((2, 0.3), (5, 0.3), (5, 2.0)):
        weight = {1: 1.0}
        for seated in range(1, n):  # ways to sit at so many tables
            weight = {t: weight.get(t - 1, 0) + weight.get(t, 0) * (seated - discount * t) for t in range(1, seated + 2)}
        chance = {t: w * (discount * crowd * prior) ** t for t, w in weight.items()}
        expected = sum(t * w for t, w in chance.items()) / sum(chance.values())
        found = language_model.reseat(np.full(40_000, n), crowd, np.full(40_000, math.log(prior)), discount, rng)
        assert found.mean() == pytest.approx(expected, abs=0.03) and 1 <= found.min() <= found.max() <= n
    # No jump where the exact distribution ends.
    edge = [language_model.reseat(np.full(20_000, n), 30.0, np.full(20_000, -0.5), discount, rng).mean()
            for n in (language_model.FEW, language_model.FEW + 1)]
    assert edge[1] == pytest.approx(edge[0], rel=0.05)


def test_contexts_lean_on_the_shared_restaurant(spark, monkeypatch):
    """Contexts are seated twice, the second time with the probabilities of the shared restaurant."""
    told = []
    seat = language_model._seat_pairs
    monkeypatch.setattr(language_model, "_seat_pairs", lambda *args, tell: told.append(tell) or seat(*args, tell=tell))
    docs = spark.createDataFrame([(i, f"a b c{i % 3} a b") for i in range(9)], "doc_id long, text string")
    assert all(-50 < r.score < 0 for r in language_model.score_texts(docs, F.lit(True)).collect()) and told == [False, True]
