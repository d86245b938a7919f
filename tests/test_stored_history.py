"""The receiver's table over time, compared with plain Python over the same bodies; made-up skipped records."""

import datetime as dt

from tests.conftest import AS_OF, data_dir
from wardline.jobs import receiver as jobs
from wardline.plans import rescue
from wardline.plans import receiver as rc
from wardline.schemas import PAYLOADS
from wardline.sources.tables import load_tables

NAMES = ["payloads", "visit_type_daily", "hospital"]


def test_versions_gaps_and_regions(spark):
    folder = data_dir("sf0.001")
    t = load_tables(spark, folder, NAMES)
    start = {(r.hoscode, r.visit_date): [(None, r.updated_at, r[2:5])] for r in t["visit_type_daily"].select("hoscode", "visit_date", "visit_type_2", "visit_type_3", "visit_type_5", "updated_at").collect()}
    arrived = {r.payload_id: r.received_at for r in t["payloads"].collect()}
    bodies = {}
    for r in sorted(rc.payload_records_normalized(t["payloads"], t["hospital"]).collect()):
        bodies[r.payload_id, r.hoscode, r.visit_date] = r[4:7]
    for (body, code, day), counts in bodies.items():
        known = start.setdefault((code, day), [])
        if not known or known[-1][2] != counts:
            known.append((body, arrived[body], counts))
    want = {(*k, i): (body, at, v[i][1] if i < len(v) else None, *counts)
            for k, v in start.items() for i, (body, at, counts) in enumerate(v, 1)}
    plain = lambda at: at and at.replace(tzinfo=None)
    found = {tuple(r)[:3]: (r[3], plain(r[4]), plain(r[5]), *r[6:]) for r in jobs.visit_type_stored_history(spark, folder).collect()}
    assert found == want

    stored = {k: v[-1][2] for k, v in start.items()}
    first, last = dt.date(2026, 3, 23), dt.date.fromisoformat(AS_OF)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    missing = {(h.hospcode, d) for h in t["hospital"].collect() for d in days} - set(stored)
    gaps = jobs.facility_reporting_gaps(spark, folder).collect()
    covered = [(g.hoscode, g.first_day + dt.timedelta(days=i)) for g in gaps for i in range(g.days)]
    assert sorted(covered) == sorted(missing)
    assert not any((g.hoscode, g.last_day + dt.timedelta(days=1)) in missing for g in gaps)

    province = {h.hospcode: h.province_code for h in t["hospital"].collect()}
    sums = {}
    for (code, day), counts in stored.items():
        for level, area in (("facility", code), ("province", province.get(code)), ("region", "all")):
            row = sums.setdefault((level, area, day.replace(day=1)), [set(), 0, 0, 0])
            row[0].add(code)
            row[1:] = [a + (b or 0) for a, b in zip(row[1:], counts)]
    summary = jobs.telemedicine_regional_summary(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in summary} == {
        k: (len(v[0]), *v[1:], v[3] / sum(v[1:]) if sum(v[1:]) else None) for k, v in sums.items()}


def test_rescued_records(spark):
    """Made-up records that a sender wrote badly, and later ones that overtake some of them."""
    stamp = dt.datetime(2026, 4, 1)
    bad = ['{"hoscode": " 10001\\u00a0", "visit_date": "2026-4-3", "visit_type_2": "7"}',
           '{"hoscode": 7, "visit_date": "๒๐๒๖-๐๔-๐๕", "visit_type_2": "", "visit_type_3": 3.9}',
           '{"hoscode": "10001", "visit_date": "03/04/2026"}', '{"hoscode": "10001", "visit_date": "2026-04-06", "visit_type_5": "3.7"}',
           '{"hoscode": "20002", "visit_date": "2026-04-07"}', '{"hoscode": "10001", "visit_date": "2026-4-08", "visit_type_2": "+08"}',
           '{"hoscode": "10001", "visit_date": "2026-04-09", "visit_type_2": -1}', '{"hoscode": " ", "visit_date": "2026-04-09"}']
    later = '{"hoscode": "10001", "visit_date": "2026-04-08", "visit_type_2": 1}'
    payloads = spark.createDataFrame([(1, stamp, None, f"[{','.join(bad)}]"), (2, stamp, None, later)], PAYLOADS)
    hospital = spark.createDataFrame([("10001",), ("00007",)], "hospcode string")
    found = {r.position: tuple(r)[2:] for r in rescue.rescued_records(payloads, hospital).collect()}
    day = lambda n: dt.date(2026, 4, n)
    lost = ("unusable", *[None] * 5)
    assert found == {0: ("store", "10001", day(3), 7, 0, 0), 1: ("store", "00007", day(5), 0, 3, 0), 2: lost, 3: lost, 4: lost,
                     5: ("outdated", "10001", day(8), 8, 0, 0), 6: lost, 7: lost}
