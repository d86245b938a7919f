"""Chains of unchanged visits of made-up patients."""

from tests.test_remed import TODAY, build_fixture
from wardline.plans import patients, remed

CASES = [
    ("p1", "200 I10 A=30; 170 I10 A=30; 130 I10 A=30; 90 I10 A=30; 40 I10 A=30; 0 I10 A=30", None),
    ("p2", "90 I10 A=30; 60 I10 B=1; 30 I10 A=30; 1 I10 A=30", None),
    ("p3", "300 I10 A=30; 95 I10 A=30; 85 I10 B=5; 2 I10 A=30", None),
    ("p4", "140 I10 A=30; 71 - A=30; 50 I10 A=30; 3 I10 A=30", None),
]


def test_unchanged_since(spark):
    t = build_fixture(spark, CASES)
    repeats = remed.repeat_visits(t["opitemrece"], t["drugitems"], t["ovstdiag"], t["doctor_operation"], TODAY)
    found = patients.unchanged_since(repeats, t["opitemrece"], t["drugitems"], t["ovstdiag"], TODAY).collect()
    # p3's latest earlier visit differs; p4's chain stops at the visit without a diagnosis.
    assert {r.hn: (r.visits, r.days, (TODAY - r.since_date).days) for r in found} == {"p1": (6, 200, 200), "p2": (2, 29, 30), "p4": (2, 47, 50)}
