import datetime as dt

import numpy as np

from wardline.plans import patient_days as pd

START = dt.date(2026, 1, 1)


def test_any_range_equals_a_count_of_visits(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = {(f"p{rng.integers(0, 300)}", int(rng.integers(0, 150))) for _ in range(500)} - {(f"p{i}", d) for i in range(300) for d in range(40, 60)}
    visits = spark.createDataFrame([(p, START + dt.timedelta(days=d)) for p, d in rows], "hn string, day date")
    pd.store_patient_days(visits, str(tmp_path / "index"), longest=150)
    index = pd.read_patient_days(spark, str(tmp_path / "index"))
    spans = [(0, 0), (40, 59), (3, 102), (0, 149), (139, 160), (41, 41), (7, 8), (10, 12)]
    ranges = spark.createDataFrame([(START + dt.timedelta(days=a), START + dt.timedelta(days=b)) for a, b in spans], "first date, last date")
    found = {((r["first"] - START).days, (r["last"] - START).days): r.patients for r in pd.patients_in(ranges, index).collect()}
    assert found == {(a, b): len({p for p, d in rows if a <= d <= b}) for a, b in spans}
    daily = pd.active_patients_trailing(visits, index).collect()
    for r in daily:
        last = (r.day - START).days
        assert (r.patients_15d, r.patients_100d) == tuple(len({p for p, d in rows if last - n < d <= last}) for n in (15, 100))
    assert len(daily) == max(d for _, d in rows) - min(d for _, d in rows) + 1


def test_no_visits(spark, tmp_path):
    visits = spark.createDataFrame([], "hn string, day date")
    pd.store_patient_days(visits, str(tmp_path / "index"), longest=100)
    assert pd.active_patients_trailing(visits, pd.read_patient_days(spark, str(tmp_path / "index"))).count() == 0
