import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardline.functions.dates import time_lit
from wardline.plans.run_history import visit_type_run_history
from wardline.plans.visit_types import visit_type_daily_counts
from wardline.schemas import OVST
from wardline.sources.tables import load_tables

NAMES = ["ovst", "ovstist", "opdconfig"]


def runs_one_by_one(ovst, ovstist, opdconfig, first, days):
    """Every run's report, and the rows that differ from the report before it."""
    out, before = [], {}
    for day in range(days):
        date = first + dt.timedelta(days=day)
        for at in ("07:30", "16:00"):
            written = ovst.where(F.col("last_update") <= time_lit(f"{date} {at}:00"))
            now = {tuple(r)[:2]: tuple(r)[2:] for r in visit_type_daily_counts(written, ovstist, opdconfig, date).collect()}
            out += [(f"{date} {at}", k[0], k[1], *v) for k, v in now.items() if before.get(k) != v]
            before = now
    return sorted(out)


def test_equals_single_runs(spark):
    t = load_tables(spark, data_dir("sf0.001"), NAMES)
    first = dt.date(2026, 4, 1)
    found = visit_type_run_history(*(t[n] for n in NAMES), first, "2026-04-05").collect()
    assert sorted((r[0], r[1], str(r[2]), *r[3:]) for r in found) == runs_one_by_one(*(t[n] for n in NAMES), first, 5)


def test_run_boundaries_and_visits_of_later_days(spark):
    """Made-up visits written just at, just after and long before a run, and one without a reported type."""
    day, stamp = dt.date(2026, 4, 2), dt.datetime
    rows = [("1", day, "02", stamp(2026, 4, 2, 7, 30)), ("2", day, "02", stamp(2026, 4, 2, 7, 30, 0, 1)),
            ("3", day, "01", stamp(2026, 4, 2, 17)), ("4", dt.date(2026, 4, 3), "01", stamp(2026, 4, 1, 9)),
            ("5", dt.date(2026, 4, 4), "02", stamp(2026, 4, 1)), ("6", None, "02", stamp(2026, 4, 1)), ("7", day, "02", None)]
    ovst = spark.createDataFrame([(v, "h", d, "10001", t, None, None, w) for v, d, t, w in rows], OVST)
    types = spark.createDataFrame([("02", "2")], "ovstist string, export_code string")
    config = spark.createDataFrame([("99",)], "hospitalcode string")
    found = visit_type_run_history(ovst, types, config, "2026-04-01", "2026-04-03").orderBy("run_at").collect()
    assert [(r.run_at, str(r.visit_date), r.visit_type_2) for r in found] == [
        ("2026-04-02 07:30", "2026-04-02", 1), ("2026-04-02 16:00", "2026-04-02", 2), ("2026-04-03 07:30", "2026-04-03", 0)]
