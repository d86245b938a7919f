"""The corpus pipeline on small made-up tables, on empty ones and where a stage keeps nothing."""

import pytest

import corpus_pipeline

GOOD = "A plain sentence about the {0} river, where {0} people walk along the water every day in number {0}."
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, documents, labels, benchmark):
    for name, rows, columns in (("documents", documents, COLUMNS), ("labels", labels, "doc_id long, quality int, toxic int"),
                                ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, columns).write.parquet(f"{folder}/{name}.parquet")


def test_stages_take_effect(spark, tmp_path):
    words = [" ".join(GOOD.format(f"{a}{b}") for b in "abcdef") for a in "mnopqrst"]
    junk = [f"%%$$ ##&& {a}%% ***" * 20 for a in "mnopqrst"]
    item = "the quick made up question about seven tall towers and their eleven old doors"
    texts = [*words, *junk, words[0], words[1].replace(" ", "\n"), words[2] + " end", f"{words[3]} {item} {words[4]}", None]
    documents = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    write(spark, tmp_path, documents, [(i, int(i < 8), 0) for i in range(16)], [(1, item)])
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(8)) <= set(found) and not set(found) & {*range(8, 16), 16, 17, 18, 19}
    assert all(r.decodes and r.n_tokens == len(r.ids) for r in found.values())


@pytest.mark.parametrize("documents", [[], [(1, None, None, None, None), (2, "", "en", "web", 0)]])
def test_no_documents_and_no_labels(spark, tmp_path, documents):
    write(spark, tmp_path, documents, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() <= len(documents)


def test_a_stage_that_keeps_nothing(spark, tmp_path, monkeypatch):
    write(spark, tmp_path, [(1, "some text", "en", "web", 9)], [(1, 1, 0)], [(1, "an item of five words here")])
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("nothing", lambda spark, docs, tables: docs.limit(0)), *corpus_pipeline.STAGES])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
