"""The re-medication stream across a restart, on made-up patients."""

import datetime as dt

from pyspark.sql import functions as F

from tests.test_remed import TODAY, build_fixture
from wardline.plans import remed
from wardline.schemas import OPITEMRECE
from wardline.streaming.remed import read_summary, run_remed_stream


def test_late_line_reassesses_one_patient(spark, tmp_path, monkeypatch):
    t = build_fixture(spark)
    landing, checkpoint, table, repeats = (str(tmp_path / n) for n in ("landing", "checkpoint", "table", "repeats"))
    assessed = []
    whole = remed.repeat_visits

    def spied(lines, *args):
        assessed.append(lines.select("hn").distinct().count())
        return whole(lines, *args)

    monkeypatch.setattr(remed, "repeat_visits", spied)
    t["opitemrece"].write.parquet(landing)
    run_remed_stream(spark, landing, t, TODAY, table, checkpoint, repeats)
    first = read_summary(spark, table).collect()
    # Another drug at patient p01's visit of today, entered late: the visit no longer repeats the one before.
    vn = t["opitemrece"].where("hn = 'p01'").orderBy("vstdate").collect()[-1].vn
    late = spark.createDataFrame([("p01", vn, TODAY, "B", 5, None, None), ("p01", vn, TODAY - dt.timedelta(days=400), "B", 1, None, None)], OPITEMRECE)
    late.write.mode("append").parquet(landing)
    run_remed_stream(spark, landing, t, TODAY, table, checkpoint, repeats)
    monkeypatch.undo()
    assert assessed[-1] == 1 and len(assessed) == 2

    def report(lines):
        return remed.remed_summary_15d(lines, t["drugitems"], t["ovstdiag"], t["doctor_operation"], t["opdconfig"], TODAY).collect()

    now = read_summary(spark, table).collect()
    assert first == report(t["opitemrece"]) and now == report(t["opitemrece"].unionByName(late)) and now != first


def test_only_patients_seen_in_the_window_are_assessed(spark, tmp_path, monkeypatch):
    t = build_fixture(spark)
    landing, checkpoint, table, repeats = (str(tmp_path / n) for n in ("landing", "checkpoint", "table", "repeats"))
    assessed = []
    whole = remed.repeat_visits

    def spied(lines, *args):
        assessed.append({r.hn for r in lines.select("hn").distinct().collect()})
        return whole(lines, *args)

    monkeypatch.setattr(remed, "repeat_visits", spied)
    gone = spark.createDataFrame([("gone", "v-gone", TODAY - dt.timedelta(days=40), "A", 1, None, None)], OPITEMRECE)
    t["opitemrece"].unionByName(gone).write.parquet(landing)
    run_remed_stream(spark, landing, t, TODAY, table, checkpoint, repeats)
    window = remed.registered_lines(t["opitemrece"], t["drugitems"]).where(F.col("vstdate").between(TODAY - dt.timedelta(days=14), TODAY))
    assert assessed == [{r.hn for r in window.select("hn").distinct().collect()}] and "gone" not in assessed[0]
