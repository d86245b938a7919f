import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import AS_OF, canon, data_dir, duck
from wardline.jobs import reports
from wardline.plans import visit_types as vt
from wardline.schemas import OPDCONFIG, OVST, OVSTIST

D = dt.date


def _ovst(spark, rows, ts=False):
    recs = []
    for i, (hcode, day, typ) in enumerate(rows):
        if isinstance(day, dt.datetime) and not ts:
            day = day.date()
        recs.append((f"v{i:03d}", f"h{i % 3}", day, hcode, typ, None, None, None))
    schema = OVST
    if ts:
        schema = T.StructType([T.StructField(f.name, T.TimestampNTZType() if f.name == "vstdate" else f.dataType)
                               for f in OVST.fields])
        recs = [r[:2] + ((dt.datetime.combine(r[2], dt.time()) if type(r[2]) is dt.date else r[2]),) + r[3:]
                for r in recs]
    return spark.createDataFrame(recs, schema)


FIXTURE_VISITS = [
    ("10666", D(2026, 3, 22), "02"),
    ("10666", D(2026, 3, 23), "02"),
    ("10666", D(2026, 3, 23), "06"),
    ("10666", D(2026, 3, 23), "03"),
    ("", D(2026, 4, 23), "05"),
    (None, D(2026, 4, 23), "05"),
    ("07547", D(2026, 4, 23), "02"),
    ("10667", D(2026, 4, 23), "01"),
    ("10667", D(2026, 4, 23), "07"),
    ("10667", D(2026, 4, 24), "99"),
    ("10667", D(2026, 4, 24), None),
    ("10666", dt.datetime(2026, 5, 2, 23, 59, 59), "05"),
    ("10666", D(2026, 5, 3), "05"),
    ("10666", None, "02"),
]

EXPECTED = [
    ("07547", "2026-04-23", 1, 0, 2),
    ("10666", "2026-03-23", 2, 1, 0),
    ("10666", "2026-05-02", 0, 0, 1),
    ("10667", "2026-04-23", 0, 0, 0),
    ("10667", "2026-04-24", 0, 0, 0),
]


def _lookups(spark):
    ovstist = spark.createDataFrame(
        [("01", None, "1"), ("02", None, "2"), ("03", None, "3"), ("05", None, "5"), ("06", None, "2"),
         ("07", None, None)], OVSTIST)
    opdconfig = spark.createDataFrame([("07547", None)], OPDCONFIG)
    return ovstist, opdconfig


@pytest.mark.parametrize("timestamps", [False, True])
def test_fixture_rows_in_order(spark, timestamps):
    ovstist, opdconfig = _lookups(spark)
    out = vt.visit_type_daily_counts(_ovst(spark, FIXTURE_VISITS, timestamps), ovstist, opdconfig, AS_OF)
    assert [tuple(r) for r in out.collect()] == EXPECTED


def test_duplicate_lookup_rows_multiply(spark):
    ovstist, opdconfig = _lookups(spark)
    doubled = ovstist.unionByName(ovstist.where(F.col("ovstist") == "02"))
    out = vt.visit_type_daily_counts(_ovst(spark, [("1", D(2026, 4, 1), "02")]), doubled, opdconfig, AS_OF)
    assert [tuple(r) for r in out.collect()] == [("1", "2026-04-01", 2, 0, 0)]


def test_empty_config_leaves_facility_null(spark):
    ovstist, _ = _lookups(spark)
    empty = spark.createDataFrame([], OPDCONFIG)
    out = vt.visit_type_daily_counts(_ovst(spark, [(None, D(2026, 4, 1), "02")]), ovstist, empty, AS_OF)
    assert [tuple(r) for r in out.collect()] == [(None, "2026-04-01", 1, 0, 0)]


def test_custom_sql_report(spark):
    folder = data_dir("sf0.001")
    known = spark.read.parquet(f"{folder}/drugitems.parquet").select("icode")
    lines = spark.read.parquet(f"{folder}/opitemrece.parquet").join(known, "icode", "left_semi")
    for start, days in ((None, "vstdate <= '2026-05-02'"), ("2026-03-23", "vstdate between '2026-03-23' and '2026-05-02'")):
        rows = reports.custom_sql_report(spark, folder, start=start).collect()
        assert rows and sum(r.lines for r in rows) == lines.where(days).count()
    assert canon(reports.custom_sql_report(spark, folder).collect()) == canon(
        reports.custom_sql_report(spark, folder, start="1900-01-01").collect())


def test_all_codes_agree_with_report(spark):
    folder = data_dir("sf0.01")
    allc = reports.visit_type_all_codes(spark, folder)
    rep = reports.visit_type_daily_counts(spark, folder)
    for code in ("2", "3", "5"):
        per = {(r.hoscode, str(r.visit_date)): r.visits for r in allc.where(F.col("export_code") == code).collect()}
        for r in rep.collect():
            assert per.get((r.hoscode, r.visit_date), 0) == r[f"visit_type_{code}"]


def test_quality_views_against_sql(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    unknown = con.sql("""
        SELECT o.ovstist,
               CASE WHEN o.ovstist IS NULL THEN 'missing'
                    WHEN NOT EXISTS (SELECT 1 FROM ovstist i WHERE i.ovstist = o.ovstist) THEN 'unknown'
                    ELSE 'no_export_code' END AS problem,
               count(*) AS visits, min(vstdate), max(vstdate)
        FROM ovst o
        WHERE o.ovstist IS NULL
           OR NOT EXISTS (SELECT 1 FROM ovstist i WHERE i.ovstist = o.ovstist AND i.export_code IS NOT NULL)
        GROUP BY 1, 2""").fetchall()
    assert canon(reports.unknown_arrival_types(spark, folder).collect()) == canon(unknown)
    undated = con.sql(f"""SELECT vn, hn, vstdate, hcode, CASE WHEN vstdate IS NULL THEN 'no_date' ELSE 'future' END
                          FROM ovst WHERE vstdate IS NULL OR vstdate > DATE '{AS_OF}'""").fetchall()
    assert canon(reports.undated_and_future_visits(spark, folder).collect()) == canon(undated)


def test_zero_filled_days_and_spine(spark):
    folder = data_dir("sf0.01")
    z = reports.daily_visits_zero_filled(spark, folder).collect()
    assert len(z) == (D(2026, 5, 2) - D(2026, 3, 23)).days + 1
    exp = dict((str(d), (v, p)) for d, v, p in duck(folder).sql(
        "SELECT vstdate, count(*), count(DISTINCT hn) FROM ovst WHERE vstdate BETWEEN DATE '2026-03-23' AND DATE '2026-05-02' GROUP BY 1").fetchall())
    for r in z:
        assert (r.visits, r.patients) == exp.get(str(r.day), (0, 0))
    spine = reports.visit_day_spine(spark, folder).orderBy("day").collect()
    assert spine[0].day_no == 1 and all(b.day_no - a.day_no == 1 for a, b in zip(spine, spine[1:]))
    assert all(r.weekday == r.day.isoweekday() for r in spine)
