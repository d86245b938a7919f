import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import AS_OF, canon, data_dir, duck
from wardline.functions.codes import qualifies
from wardline.jobs import reports
from wardline.operators.asof import band_pairs, prior_in_band
from wardline.operators.latest import latest_per_key
from wardline.plans import remed
from wardline.schemas import DOCTOR_OPERATION, DRUGITEMS, OPDCONFIG, OPITEMRECE, OVSTDIAG

TODAY = dt.date(2026, 5, 2)

# One patient per rule: visits written "age diagnoses lines", age in days before
# the report day, "-" for no diagnosis, a trailing "op" for a procedure and
# "samevn" to reuse the previous visit number.  Made-up patients.
CASES = [
    ("p01", "30 I10 A=30; 0 I10 A=30", [0]),
    ("p02", "21 I10 A=30; 1 I10 A=30", [1]),
    ("p03", "20 I10 A=30; 1 I10 A=30", []),
    ("p04", "102 I10 A=30; 2 I10 A=30", [2]),
    ("p05", "103 I10 A=30; 2 I10 A=30", []),
    ("p06", "114 I10 A=30; 14 I10 A=30", [14]),
    ("p07", "45 I10 A=30; 15 I10 A=30", []),
    ("p08", "29 I10 A=30; -1 I10 A=30", []),
    ("p09", "33 I10,E785 A=30,B=10; 3 E785,I10,I10 B=10,A=10,A=20", [3]),
    ("p10", "33 E119 A=30,X=1; 3 E119 A=30", [3]),
    ("p11", "33 I10 A=30; 3 I10 A=60", []),
    ("p12", "33 I10 A=30; 3 I10,J069 A=30", []),
    ("p13", "33 E15 A=30; 3 E15 A=30", []),
    ("p14", "33 E11.9 A=30; 3 E11.9 A=30", []),
    ("p15", "34 I10 A=30; 4 I10 A=30 op", []),
    ("p16", "34 I10 A=30 op; 4 I10 A=30", [4]),
    ("p17", "65 I10 A=30; 35 I10 B=30; 5 I10 A=30", []),
    ("p18", "46 I10 A=30; 16 I10 B=5; 6 I10 A=30", [6]),
    ("p19", "67 I10 A=30; 37 I10 X=1; 7 I10 A=30", [7]),
    ("p20", "68 I10 A=30; 38 - A=30; 8 I10 A=30", []),
    ("p21", "68 I10 A=30; 38 I10 A=NULL; 8 I10 A=30", []),
    ("p22", "39 I10 A=30; 9 I10 A=30; 9 I10 A=30", [9]),
    ("p23", "50 I10 A=30; 11 I10 A=30; 10 I10 A=30", [10, 11]),
    ("p24", "42 I10 A=30,B=NULL; 12 I10 A=30", [12]),
    ("p25", "42 I10 A=NULL; 12 I10 A=NULL", []),
    ("p26", "43 I10 A=30,B=0; 13 I10 A=30", []),
    ("p27", "30 I10 B=1; 30 I10 A=30; 0 I10 A=30", [0]),
    ("p28", "60 I10 A=30; 26 I10 A=30; 7 I10 A=30; 6 I10 A=30 samevn", [6]),
    (None, "30 I10 A=30; 0 I10 A=30", []),
]
EXPECTED_COUNTS = [2, 1, 1, 2, 1, 0, 2, 1, 0, 1, 1, 1, 1, 0, 1]


def build_fixture(spark, cases=CASES):
    lines, diags, ops = [], [], []
    n = 0
    for hn, visits, _ in cases:
        vn = None
        for spec in visits.split(";"):
            parts = spec.split()
            age, dx, items, flags = int(parts[0]), parts[1], parts[2], parts[3:]
            if "samevn" not in flags:
                n += 1
                vn = f"vn{n:05d}"
            day = TODAY - dt.timedelta(days=age)
            for it in items.split(","):
                code, qty = it.split("=")
                lines.append((hn, vn, day, code, None if qty == "NULL" else int(qty), None, None))
            if dx != "-" and "samevn" not in flags:
                for code in dx.split(","):
                    diags.append((len(diags), vn, code, "1"))
            if "op" in flags:
                ops.append((len(ops), vn, "8901", None, None))
    return {
        "opitemrece": spark.createDataFrame(lines, OPITEMRECE),
        "drugitems": spark.createDataFrame([("A", None, None, None, None, None), ("B", None, None, None, None, None)],
                                           DRUGITEMS),
        "ovstdiag": spark.createDataFrame(diags, OVSTDIAG),
        "doctor_operation": spark.createDataFrame(ops, DOCTOR_OPERATION),
        "opdconfig": spark.createDataFrame([("07547", None)], OPDCONFIG),
    }


def test_rules_fixture_summary(spark):
    t = build_fixture(spark)
    out = remed.remed_summary_15d(t["opitemrece"], t["drugitems"], t["ovstdiag"], t["doctor_operation"],
                                  t["opdconfig"], AS_OF).collect()
    assert [r.hoscode for r in out] == ["07547"] * 15
    assert [r.visit_date for r in out] == [str(TODAY - dt.timedelta(days=i)) for i in range(15)]
    assert [r.count_case_dx_rx_same_prev_vst for r in out] == EXPECTED_COUNTS


def test_rules_fixture_per_patient(spark):
    t = build_fixture(spark)
    rep = remed.repeat_visits(t["opitemrece"], t["drugitems"], t["ovstdiag"], t["doctor_operation"], AS_OF)
    got = {}
    for r in rep.collect():
        got.setdefault(r.hn, []).append((TODAY - r.visit_date).days)
    for hn, _, ages in CASES:
        assert sorted(set(got.get(hn, []))) == sorted(ages), hn


def test_no_item_lines_gives_fifteen_zeros(spark):
    t = build_fixture(spark)
    empty = t["opitemrece"].limit(0)
    out = remed.remed_summary_15d(empty, t["drugitems"], t["ovstdiag"], t["doctor_operation"], t["opdconfig"],
                                  AS_OF).collect()
    assert [r.count_case_dx_rx_same_prev_vst for r in out] == [0] * 15


def test_cohort_codes(spark):
    codes = ["I10", "I159", "E1165", "I16", "E15", "E11.9", "I10000", "I10A", "XI10", "i10", "I10 ", "I10\n"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = {r.c: r.q for r in df.select("c", qualifies("c").alias("q")).collect()}
    assert [c for c in codes if got[c]] == ["I10", "I159", "E1165"]


def test_prior_window_equals_pairs_then_top1(spark):
    folder = data_dir("sf0.01")
    visits = remed.drug_baskets(*[reports._t(spark, folder, n)[0] for n in ("opitemrece", "drugitems")]) \
        .select("hn", "vn", "vstdate")
    fast = prior_in_band(visits, ["hn"], "vstdate", "vn").where(F.col("prev_vn").isNotNull())
    pairs = band_pairs(visits, visits, ["hn"], "vstdate")
    slow = latest_per_key(pairs, ["hn", "vn", "vstdate"], ["prev_vstdate", "prev_vn"])
    cols = ["hn", "vn", "vstdate", "prev_vn", "prev_vstdate", "gap_days"]
    assert canon(fast.select(cols).collect()) == canon(slow.select(cols).collect())


def test_pairs_against_sql(spark):
    folder = data_dir("sf0.001")
    got = reports.visit_pairs_in_band(spark, folder).collect()
    exp = duck(folder).sql("""
        WITH v AS (SELECT DISTINCT hn, vn, vstdate FROM opitemrece
                   WHERE hn IS NOT NULL AND icode IN (SELECT icode FROM drugitems))
        SELECT a.hn, a.vn, a.vstdate, b.vn, b.vstdate, CAST(a.vstdate - b.vstdate AS INTEGER)
        FROM v a JOIN v b ON a.hn = b.hn AND a.vstdate - b.vstdate BETWEEN 20 AND 100""").fetchall()
    assert canon(got) == canon(exp)


def test_bounded_scan_finds_the_priors_of_the_whole_history(spark):
    folder = data_dir("sf0.01")
    bounded = reports.eligible_current_visits(spark, folder).select("hn", "vn", "visit_date", "prev_vn", "prev_date")
    whole = reports.prior_visit_in_band(spark, folder).select("hn", "vn", "visit_date", "prev_vn", "prev_date")
    current = bounded.select("hn", "vn", "visit_date")
    assert canon(bounded.collect()) == canon(current.join(whole, ["hn", "vn", "visit_date"], "left").collect())


def test_backfill_matches_daily_runs(spark):
    folder = data_dir("sf0.01")
    back = {r.visit_date: r.count_case_dx_rx_same_prev_vst for r in
            reports.remed_daily_backfill(spark, folder, from_day="2026-04-20", to_day=AS_OF).collect()}
    for day in ("2026-04-20", "2026-04-27", AS_OF):
        run = reports.remed_summary_15d(spark, folder, as_of=day).collect()[0]
        assert run.visit_date == day
        assert back[dt.date.fromisoformat(day)] == run.count_case_dx_rx_same_prev_vst


def test_funnel_consistent(spark):
    folder = data_dir("sf0.01")
    funnel = {str(r.visit_date): r for r in reports.remed_funnel_daily(spark, folder).collect()}
    summary = reports.remed_summary_15d(spark, folder).collect()
    elig = reports.eligible_current_visits(spark, folder).groupBy("visit_date").count().collect()
    for r in summary:
        assert funnel[r.visit_date].patients == r.count_case_dx_rx_same_prev_vst
    for r in elig:
        assert funnel[str(r.visit_date)].eligible == r["count"]


def test_daily_distinct_and_sketch(spark):
    folder = data_dir("sf0.01")
    exact = {r.day: r for r in reports.daily_distinct_patients(spark, folder).collect()}
    approx = {r.day: r.patients_approx for r in reports.approx_daily_distinct_patients(spark, folder).collect()}
    assert set(exact) == set(approx)
    for d, r in exact.items():
        assert abs(approx[d] - r.patients) <= 0.05 * r.patients
    exp = duck(folder).sql("""SELECT vstdate, count(DISTINCT hn), count(DISTINCT (hn, vn)) FROM opitemrece
        WHERE hn IS NOT NULL AND icode IN (SELECT icode FROM drugitems) GROUP BY 1""").fetchall()
    assert canon([(r.day, r.patients, r.visits) for r in exact.values()]) == canon(exp)


def test_signatures_against_sql(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    baskets = reports.drug_baskets(spark, folder).select("hn", "vn", "vstdate", "basket_text").collect()
    exp = con.sql("""WITH t AS (SELECT hn, vn, vstdate, icode, sum(qty) q FROM opitemrece
                     WHERE hn IS NOT NULL AND icode IN (SELECT icode FROM drugitems) GROUP BY ALL)
                     SELECT hn, vn, vstdate, string_agg(icode || ':' || CAST(q AS VARCHAR), '|' ORDER BY icode)
                     FROM t GROUP BY ALL""").fetchall()
    assert canon(baskets) == canon(exp)
    sets = reports.diagnosis_sets(spark, folder).select("vn", "dx_text", "n_codes").collect()
    exp = con.sql("""SELECT vn, string_agg(DISTINCT icd10, ', ' ORDER BY icd10), count(DISTINCT icd10)
                     FROM ovstdiag WHERE icd10 IS NOT NULL GROUP BY vn""").fetchall()
    assert canon(sets) == canon(exp)
