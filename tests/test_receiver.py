import datetime as dt
import json
import math
import re

import pytest

from tests.conftest import canon, data_dir, duck
from wardline.jobs import receiver as jobs
from wardline.plans import receiver as rc
from wardline.schemas import HOSPITAL, PAYLOADS, VISIT_TYPE_DAILY

COUNTS = ("visit_type_2", "visit_type_3", "visit_type_5")


def py_records(body):
    """Plain-Python reading of one body: (reason, records) per the receiver's rules."""
    if body is None:
        return "empty_or_invalid", None
    try:
        v = json.loads(body.strip())
    except ValueError:
        return "empty_or_invalid", None
    recs = [v] if isinstance(v, dict) else v
    if not isinstance(recs, list) or not recs or not all(isinstance(r, dict) for r in recs):
        return "empty_or_invalid", None
    if any(r.get(k) is None or r.get(k) == "" for r in recs for k in ("hoscode", "visit_date")):
        return "missing_key", recs
    return None, recs


def as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def py_check(r, register):
    h, d = r.get("hoscode"), r.get("visit_date")
    code_ok = isinstance(h, str) and re.fullmatch(r"[0-9]{5}", h) is not None
    date_ok = False
    if isinstance(d, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
        try:
            dt.date.fromisoformat(d)
            date_ok = True
        except ValueError:
            pass
    counts_ok = all(r.get(c) is None or (is_num(r[c]) and math.trunc(r[c]) >= 0) for c in COUNTS)
    registered = code_ok and h in register
    return code_ok, registered, date_ok, counts_ok, registered and date_ok and counts_ok


@pytest.fixture(scope="module")
def extract():
    folder = data_dir("sf0.01")
    con = duck(folder)
    bodies = con.sql("SELECT payload_id, received_at, body FROM payloads ORDER BY payload_id").fetchall()
    register = {r[0] for r in con.sql("SELECT hospcode FROM hospital").fetchall()}
    stored = con.sql("SELECT hoscode, visit_date, visit_type_2, visit_type_3, visit_type_5 FROM visit_type_daily").fetchall()
    return folder, bodies, register, stored


def test_validation_and_records(spark, extract):
    folder, bodies, register, _ = extract
    exp_val, exp_recs = [], []
    for pid, _, body in bodies:
        reason, recs = py_records(body)
        exp_val.append((pid, reason is None, reason, None if reason == "empty_or_invalid" else len(recs)))
        if recs is not None:
            for i, r in enumerate(recs):
                exp_recs.append((pid, i, as_text(r.get("hoscode")), as_text(r.get("visit_date")),
                                 *[as_text(r.get(c)) for c in COUNTS]))
    assert canon(jobs.payload_validation(spark, folder).collect()) == canon(exp_val)
    assert canon(jobs.payload_records(spark, folder).collect()) == canon(exp_recs)


def _applied(bodies, register):
    checks, applied = [], []
    for pid, received, body in bodies:
        reason, recs = py_records(body)
        if reason is not None:
            continue
        for i, r in enumerate(recs):
            c = py_check(r, register)
            checks.append((pid, i, *c))
            if c[-1]:
                applied.append((pid, i, r["hoscode"], dt.date.fromisoformat(r["visit_date"]),
                                *[0 if r.get(k) is None else math.trunc(r[k]) for k in COUNTS],
                                [r.get(k) is None for k in COUNTS], received))
    return checks, applied


def test_checks_normalized_and_acks(spark, extract):
    folder, bodies, register, _ = extract
    checks, applied = _applied(bodies, register)
    assert canon(jobs.payload_record_checks(spark, folder).collect()) == canon(checks)
    assert canon(jobs.payload_records_normalized(spark, folder).collect()) == canon([a[:7] for a in applied])
    acks = []
    for pid, _, body in bodies:
        reason, recs = py_records(body)
        if reason is None:
            keys = {(a[2], a[3]) for a in applied if a[0] == pid}
            acks.append((pid, 200, "success", "Data processed successfully", len(recs), len(keys)))
        elif reason == "missing_key":
            acks.append((pid, 400, "error", "hoscode and visit_date are required for each record", None, None))
        else:
            acks.append((pid, 400, "error", "Payload is empty or invalid", None, None))
    assert canon(jobs.payload_acknowledgements(spark, folder).collect()) == canon(acks)


def test_final_table_and_resets(spark, extract):
    folder, bodies, register, stored = extract
    _, applied = _applied(bodies, register)
    table = {(h, d): (a, b, c) for h, d, a, b, c in stored}
    resets = []
    for pid, pos, h, d, v2, v3, v5, absent, _ in sorted(applied, key=lambda a: (a[0], a[1])):
        old = table.get((h, d))
        for field, is_absent, k in zip(COUNTS, absent, range(3)):
            if is_absent and old is not None and old[k] not in (None, 0):
                resets.append((pid, pos, field, h, d, old[k]))
        table[(h, d)] = (v2, v3, v5)
    exp = [(h, d, *v) for (h, d), v in table.items()]
    assert canon(jobs.payload_receiver_ingest(spark, folder).collect()) == canon(exp)
    assert canon(jobs.payload_count_resets(spark, folder).collect()) == canon(resets)


def test_daily_intake_and_repeats(spark, extract):
    folder, bodies, register, _ = extract
    checks, _ = _applied(bodies, register)
    per_day = {}
    for pid, received, body in bodies:
        reason, _ = py_records(body)
        day = per_day.setdefault(received.date(), [0, 0, 0, 0, 0])
        day[0] += 1
        day[1 if reason is None else 2] += 1
        for c in checks:
            if c[0] == pid:
                day[3 if c[-1] else 4] += 1
    assert canon(jobs.payload_daily_intake(spark, folder).collect()) == canon([(d, *v) for d, v in per_day.items()])
    groups = {}
    for pid, received, body in bodies:
        if body is not None:
            groups.setdefault(body, []).append((pid, received))
    exp = [(min(g)[0], max(g)[0], len(g), min(x[1] for x in g), max(x[1] for x in g))
           for g in groups.values() if len(g) > 1]
    assert canon(jobs.repeated_payload_bodies(spark, folder).collect()) == canon(exp)


def test_documented_bodies(spark):
    # Made-up bodies in the documented shapes, plus broken ones.
    bodies = [
        (1, '{"hoscode": "10666", "visit_date": "2026-04-01", "visit_type_2": 3}'),
        (2, '[{"hoscode": "10666", "visit_date": "2026-04-01"}, {"hoscode": "10667", "visit_date": "2026-04-01"}]'),
        (3, '[{"hoscode": "10666"}]'),
        (4, "[]"), (5, "   "), (6, "not json"), (7, None), (8, "[1, 2]"), (9, '{"data": [{"hoscode": "1"}]}'),
        (10, '[{"hoscode": "10666", "visit_date": "2026-04-01", "visit_type_2": 3.7, "visit_type_3": -0.5}]'),
        (11, '{"hoscode": "10666", "visit_date": "2026-04-01"} trailing'),
        (12, ' {"hoscode": "10666", "visit_date": "2026-04-01"}\n'),
    ]
    payloads = spark.createDataFrame([(i, dt.datetime(2026, 4, 1), None, b) for i, b in bodies], PAYLOADS)
    hospital = spark.createDataFrame([("10666", None, None, None), ("10667", None, None, None)], HOSPITAL)
    val = {r.payload_id: (r.valid, r.reason, r.n_records) for r in rc.payload_validation(payloads).collect()}
    assert val[1] == (True, None, 1) and val[2] == (True, None, 2)
    assert val[3] == (False, "missing_key", 1) and val[9] == (False, "missing_key", 1)
    for i in (4, 5, 6, 7, 8, 11):
        assert val[i] == (False, "empty_or_invalid", None)
    assert val[12] == (True, None, 1)
    norm = {(r.payload_id, r.position): r for r in rc.payload_records_normalized(payloads, hospital).collect()}
    assert (norm[(2, 0)].visit_type_2, norm[(2, 0)].visit_type_3) == (0, 0)
    assert (norm[(10, 0)].visit_type_2, norm[(10, 0)].visit_type_3) == (3, 0)
    stored = spark.createDataFrame([("10666", dt.date(2026, 4, 1), 10, 5, 2, None),
                                    ("10667", dt.date(2026, 3, 1), 1, 1, 1, None)], VISIT_TYPE_DAILY)
    keys_only = payloads.where("payload_id = 2")
    final = {(r.hoscode, r.visit_date): tuple(r)[2:] for r in jobs.receive(spark, keys_only, hospital, stored).collect()}
    assert final[("10666", dt.date(2026, 4, 1))] == (0, 0, 0)
    assert final[("10667", dt.date(2026, 3, 1))] == (1, 1, 1)
    again = keys_only.selectExpr("payload_id + 100 AS payload_id", "received_at", "source_ip", "body")
    twice = jobs.receive(spark, keys_only.unionByName(again), hospital, stored)
    assert canon(twice.collect()) == canon(jobs.receive(spark, keys_only, hospital, stored).collect())


def test_numbers_are_kept_as_written(spark):
    """Made-up bodies: numbers in unusual forms, digits and escapes inside strings, nested values."""
    body = r'{"hoscode": 10666, "visit_date": "2026-04-01 \"7\", 1.50", "visit_type_2": 3.70, "visit_type_3":-1e2,"visit_type_5": [7.0, "1.0", null]}'
    rows = [(1, f"[{body}, {body}]"), (2, '{"hoscode": 1.2.3, "visit_date": "x"}'), (3, '{"hoscode": true, "visit_type_2": 7.0}')]
    payloads = spark.createDataFrame(rows, "payload_id long, body string")
    found = sorted(tuple(r) for r in rc.payload_records(payloads).collect())
    want = ("10666", '2026-04-01 "7", 1.50', "3.70", "-1e2", '[7.0,"1.0",null]')
    assert found == [(1, 0, *want), (1, 1, *want), (3, 0, "true", None, "7.0", None, None)]
