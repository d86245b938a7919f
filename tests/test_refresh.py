import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import canon, data_dir
from wardline.jobs import refresh as jobs
from wardline.jobs import reports
from wardline.plans import remed
from wardline.plans.refresh import read_destination
from wardline.schemas import STORED_VISIT_TYPE
from wardline.sinks.tables import write_upsert
from wardline.workspace import new_folder


def test_visit_type_refresh_semantics(spark):
    folder = data_dir("sf0.01")
    dest = new_folder(spark, "test-refresh") + "/table"
    once = canon(jobs.visit_type_refresh(spark, folder, destination=None).collect())
    first = canon(jobs.visit_type_refresh(spark, folder, destination=None).collect())
    assert once == first
    stored = spark.read.parquet(f"{folder}/visit_type_daily.parquet")
    jobs.visit_type_refresh(spark, folder, destination=None)
    # rerun on the same destination changes nothing
    from wardline.plans import refresh as rf
    from wardline.sources.tables import load_tables
    t = load_tables(spark, folder, jobs.VISIT_TABLES)
    rf.seed_destination(spark, t["visit_type_daily"], dest, STORED_VISIT_TYPE)
    rf.refresh_visit_types(spark, t, "2026-05-02", dest)
    a = canon(read_destination(spark, dest, STORED_VISIT_TYPE).collect())
    rf.refresh_visit_types(spark, t, "2026-05-02", dest)
    b = canon(read_destination(spark, dest, STORED_VISIT_TYPE).collect())
    assert a == b == once
    report = {(r.hoscode, r.visit_date): tuple(r)[2:] for r in reports.visit_type_daily_counts(spark, folder).collect()}
    table = {(r[0], str(r[1])): r[2:] for r in a}
    for k, v in report.items():
        assert table[k] == v
    untouched = stored.join(spark.createDataFrame([(h, dt.date.fromisoformat(d)) for h, d in report],
                                                  "hoscode string, visit_date date"),
                            ["hoscode", "visit_date"], "left_anti").select(*STORED_VISIT_TYPE.fieldNames())
    for r in untouched.collect():
        assert table[(r.hoscode, str(r.visit_date))] == tuple(r)[2:]


def test_keys_only_update_resets_and_keeps_neighbours(spark):
    dest = new_folder(spark, "test-upsert") + "/table"
    day = dt.date(2026, 4, 1)
    base = spark.createDataFrame([("10666", day, 10, 5, 2), ("10667", day, 1, 1, 1)], STORED_VISIT_TYPE)
    write_upsert(spark, base, dest, ["hoscode", "visit_date"], STORED_VISIT_TYPE)
    update = spark.createDataFrame([("10666", day, 0, 0, 0)], STORED_VISIT_TYPE)
    write_upsert(spark, update, dest, ["hoscode", "visit_date"], STORED_VISIT_TYPE)
    rows = {r.hoscode: tuple(r)[2:] for r in read_destination(spark, dest, STORED_VISIT_TYPE).collect()}
    assert rows == {"10666": (0, 0, 0), "10667": (1, 1, 1)}


def test_replays_and_incremental(spark):
    folder = data_dir("sf0.01")
    single = canon(jobs.visit_type_refresh(spark, folder).collect())
    assert canon(jobs.visit_type_replay(spark, folder, first="2026-04-30").collect()) == single
    assert canon(jobs.visit_type_incremental_refresh(spark, folder).collect()) == single
    replay = {r.visit_date: r.count_case_dx_rx_same_prev_vst for r in
              jobs.remed_summary_replay(spark, folder, first="2026-04-28").collect()}
    assert len(replay) == 15 + 4
    last = {dt.date.fromisoformat(r.visit_date): r.count_case_dx_rx_same_prev_vst
            for r in reports.remed_summary_15d(spark, folder).collect()}
    for d, v in last.items():
        assert replay[d] == v
    refreshed = jobs.remed_summary_refresh(spark, folder).collect()
    assert {r.visit_date: r.count_case_dx_rx_same_prev_vst for r in refreshed} == last


def test_replay_assesses_visits_once(spark, monkeypatch):
    calls, assess = [], remed.assess_current_visits
    monkeypatch.setattr(remed, "assess_current_visits", lambda *a, **k: calls.append(a) or assess(*a, **k))
    folder = data_dir("sf0.001")
    found = {r.visit_date: r[2] for r in jobs.remed_summary_replay(spark, folder, first="2026-04-30").collect()}
    assert len(calls) == 1
    assert found == {r.visit_date: r[2] for r in reports.remed_daily_backfill(spark, folder, "2026-04-16").collect()}
