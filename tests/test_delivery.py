import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardline.jobs import delivery as jobs
from wardline.jobs import reports
from wardline.plans import delivery as dl
from wardline.schemas import REMED_CONTRACT, VISIT_TYPE_CONTRACT

URL = "http://receiver.invalid/visit-type"  # made up; the test transports never connect


def ok_transport(url, body, timeout):
    return 200, json.dumps({"code": 200, "records": len(json.loads(body))})


def error_transport(url, body, timeout):
    return 500, "server error"


def text_transport(url, body, timeout):
    return 200, "OK, thanks"


def down_transport(url, body, timeout):
    raise ConnectionError("refused")


def _report(spark, rows, schema="hoscode string, visit_date string, visit_type_2 long, visit_type_3 long, visit_type_5 long"):
    return spark.createDataFrame(rows, schema)


def test_normalize_counts(spark):
    df = spark.createDataFrame(
        [("1", dt.date(2026, 4, 1), Decimal("3.70"), None, "x"), ("2", dt.date(2026, 4, 2), Decimal("-3.70"), None, "y")],
        "hoscode string, visit_date date, visit_type_2 decimal(5,2), visit_type_3 long, extra string")
    out = dl.normalize(df, VISIT_TYPE_CONTRACT).drop("_bad").collect()
    assert [tuple(r) for r in out] == [("1", "2026-04-01", 3, 0, 0), ("2", "2026-04-02", -3, 0, 0)]
    text = spark.createDataFrame([("1", "2026-04-01", "3.7")], "hoscode string, visit_date string, visit_type_2 string")
    with pytest.raises(Exception):
        dl.normalize(text, VISIT_TYPE_CONTRACT).collect()
    blank = spark.createDataFrame([("1", "2026-04-01", " ")], "hoscode string, visit_date string, visit_type_2 string")
    assert dl.normalize(blank, VISIT_TYPE_CONTRACT).collect()[0].visit_type_2 == 0


def test_missing_key_fails_before_sending(spark):
    sent = []
    rows = [("10666", "2026-04-01", 1, 0, 0), ("", "2026-04-02", 1, 0, 0)]
    with pytest.raises(dl.DeliveryError):
        dl.sync(_report(spark, rows), VISIT_TYPE_CONTRACT, URL, transport=lambda *a: sent.append(a) or (200, "{}"))
    assert sent == []
    with pytest.raises(dl.DeliveryError):
        dl.dry_run(_report(spark, rows), VISIT_TYPE_CONTRACT)


def test_policies(spark):
    report = _report(spark, [("10666", "2026-04-01", 1, 2, 3)])
    res = dl.sync(report, VISIT_TYPE_CONTRACT, URL, transport=ok_transport)
    assert res.rows_fetched == 1 and res.records_prepared == 1
    assert res.receipts.collect()[0].status_code == 200
    for bad in (error_transport, text_transport):
        with pytest.raises(dl.DeliveryError):
            dl.sync(report, VISIT_TYPE_CONTRACT, URL, strict=True, transport=bad)
        lenient = dl.sync(report, VISIT_TYPE_CONTRACT, URL, strict=False, transport=bad)
        assert lenient.receipts.count() == 1
    for strict in (True, False):
        with pytest.raises(dl.DeliveryError):
            dl.sync(report, VISIT_TYPE_CONTRACT, URL, strict=strict, transport=down_transport)


def test_no_rows_sends_nothing(spark):
    sent = []
    res = dl.sync(_report(spark, []), VISIT_TYPE_CONTRACT, URL, transport=lambda *a: sent.append(a) or (200, "{}"))
    assert sent == [] and res.receipts is None and res.records.count() == 0
    assert [tuple(r) for r in dl.dry_run(_report(spark, []), VISIT_TYPE_CONTRACT).collect()] == [("[]", 0)]


def test_payload_text_round_trips(spark):
    folder = data_dir("sf0.01")
    report = [r.asDict() for r in reports.visit_type_daily_counts(spark, folder).collect()]
    dry = jobs.visit_type_dry_run(spark, folder).collect()[0]
    assert json.loads(dry.payload) == report and dry.n_records == len(report)
    assert " " not in dry.payload.replace(" 99100", "")
    batches = jobs.visit_type_payload_batches(spark, folder, batch_size=100).orderBy("batch_no").collect()
    assert [b.batch_no for b in batches] == list(range(1, len(batches) + 1))
    assert all(b.n_records <= 100 for b in batches)
    decoded = [rec for b in batches for rec in json.loads(b.body)]
    assert decoded == report
    assert batches[0].body.startswith('[{"hoscode": ') and "\n" not in batches[0].body
    one = jobs.visit_type_payload_batches(spark, folder, batch_size=len(report)).collect()
    assert len(one) == 1 and json.loads(one[0].body) == report


def test_remed_payloads(spark):
    folder = data_dir("sf0.01")
    summary = [r.asDict() for r in reports.remed_summary_15d(spark, folder).collect()]
    body = jobs.remed_summary_payload(spark, folder).collect()[0]
    assert body.n_records == 15 and json.loads(body.body) == summary
    pretty = jobs.remed_summary_dry_run(spark, folder).collect()[0]
    assert json.loads(pretty.payload) == summary
    assert pretty.payload == json.dumps(summary, ensure_ascii=False, indent=2)


def test_non_ascii_stays_unescaped(spark):
    report = _report(spark, [("สถานี", "2026-04-01", 1, 0, 0)])
    text = dl.dry_run(report, VISIT_TYPE_CONTRACT).collect()[0].payload
    assert "สถานี" in text and json.loads(text)[0]["hoscode"] == "สถานี"


def test_run_counts(spark):
    folder = data_dir("sf0.01")
    counts = {r.job: (r.rows_fetched, r.records_prepared) for r in jobs.sync_run_counts(spark, folder).collect()}
    n = reports.visit_type_daily_counts(spark, folder).count()
    assert counts == {"visit_type": (n, n), "remed_summary": (15, 15)}
    bad = _report(spark, [(None, "2026-04-01", 1, 0, 0)])
    assert dl.run_counts(bad, VISIT_TYPE_CONTRACT, "visit_type").count() == 0
    assert dl.run_counts(_report(spark, [("1", "2026-04-01", 1, 0, 0)]).withColumn("count_case_dx_rx_same_prev_vst",
                                                                                     F.lit(1)), REMED_CONTRACT,
                         "remed_summary").count() == 1
