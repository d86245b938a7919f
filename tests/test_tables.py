import datetime

import pytest
from pyspark.sql import functions as F

from wardline.functions import bodies
from wardline.sinks import tables

DAY = datetime.date(2026, 4, 1)


ROW = "hoscode string, n int, visit_date date"
KEYS = ["hoscode", "visit_date"]


def content(df):
    return sorted(tuple(r) for r in df.collect())


def test_readers_see_the_old_or_the_new_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1, DAY), ("b", 2, DAY), ("c", 3, None)], ROW)
    tables.write_upsert(spark, rows, path, KEYS, rows.schema)
    before = content(rows)
    update = rows.where("n = 1").withColumn("n", F.lit(7))
    early = tables.read_keyed(spark, path, rows.schema)
    publish = tables._publish

    def mid_swap(spark, path, version):
        """All new files are written, but the version isn't published yet."""
        assert content(tables.read_keyed(spark, path, rows.schema)) == before
        return publish(spark, path, version)

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_publish", mid_swap)
        tables.write_upsert(spark, update, path, KEYS, rows.schema)
    after = [("a", 7, DAY), ("b", 2, DAY), ("c", 3, None)]
    assert content(tables.read_keyed(spark, path, rows.schema)) == after
    assert content(early) == content(tables.read_keyed(spark, path, rows.schema, version=1)) == before

    def crash(*_):
        raise RuntimeError("lost before publishing")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_publish", crash)
        with pytest.raises(RuntimeError):
            tables.write_upsert(spark, update.withColumn("n", F.lit(9)), path, KEYS, rows.schema)
    assert content(tables.read_keyed(spark, path, rows.schema)) == after


def test_a_slower_writer_merges_again(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1, DAY)], ROW)
    tables.write_table(rows, path, "visit_date")
    publish, others = tables._publish, [spark.createDataFrame([("b", 5, DAY)], ROW)]

    def overtaken(spark, path, version):
        if others:
            tables.write_upsert(spark, others.pop(), path, KEYS, rows.schema)
        return publish(spark, path, version)

    monkeypatch.setattr(tables, "_publish", overtaken)
    tables.write_upsert(spark, rows.withColumn("n", F.lit(2)), path, KEYS, rows.schema)
    assert content(tables.read_keyed(spark, path, rows.schema)) == [("a", 2, DAY), ("b", 5, DAY)]
    used = set(tables.table_version(spark, path).days.values())
    assert len(list((tmp_path / "table").glob("snapshot=*"))) == 3 and len(used) == 1  # the losing snapshot is gone
    assert not list((tmp_path / "table" / "_versions").glob("draft-*"))


def test_plain_parquet_becomes_versioned(spark, tmp_path):
    path = str(tmp_path / "table")
    later = datetime.date(2026, 4, 2)
    spark.createDataFrame([("a", 1, DAY), ("a", 2, later)], ROW).write.partitionBy("visit_date").parquet(path)
    update = spark.createDataFrame([("a", 3, DAY)], ROW)
    tables.write_upsert(spark, update, path, KEYS, update.schema)
    assert content(tables.read_keyed(spark, path, update.schema)) == [("a", 2, later), ("a", 3, DAY)]


def test_a_body_is_exactly_one_json_value(spark):
    good = ['{"a":1}', ' [{"a":1}, {"b":2}] \n']
    bad = ['{"a":1}{"b":2}', '{"a":1}}', '[{"a":1}]]', '{"a":1} x }', '{"a":1},{"b":2}', "", None, "[]", "1"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *bad])], "id int, body string")
    found = {r.id for r in bodies.records_of(df, "body").where("_recs is not null").collect()}
    assert found == {0, 1}
