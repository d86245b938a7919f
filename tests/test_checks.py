"""Reports and data checks on small made-up tables with the rows they must return."""

import datetime as dt
import json

import pytest

from tests.conftest import AS_OF, canon
from wardline.jobs import receiver as receiver_jobs
from wardline.operators.asof import prior_in_band
from wardline.plans import delivery, quality, remed, visit_types
from wardline.schemas import STORED_VISIT_TYPE, VISIT_TYPE_CONTRACT
from wardline.sinks.http import post_bodies


def day(text):
    return dt.date.fromisoformat(f"2026-{text}")


APRIL = day("04-01")


@pytest.fixture(scope="module")
def site(spark):
    visits = [
        ("v1", "p1", APRIL, "", "02"), ("v2", "p2", APRIL, None, "03"), ("v3", "p3", None, "10001", "05"),
        ("v4", "p4", day("05-03"), "10001", "05"), ("v5", "p5", APRIL, " 99100", "07"),
        ("v6", "p6", day("04-02"), "10001", "99"), ("v7", "p7", day("04-02"), "10001", None),
    ]
    return {
        "ovst": spark.createDataFrame(visits, "vn string, hn string, vstdate date, hcode string, ovstist string"),
        "ovstist": spark.createDataFrame([("02", "2"), ("03", "3"), ("05", "5"), ("07", None)],
                                         "ovstist string, export_code string"),
        "opdconfig": spark.createDataFrame([("99100",)], "hospitalcode string"),
    }


@pytest.fixture(scope="module")
def report(site):
    return visit_types.visit_type_daily_counts(site["ovst"], site["ovstist"], site["opdconfig"], AS_OF)


def rows(df):
    return canon(df.collect())


def test_export_codes(site):
    assert rows(visit_types.visit_export_codes(*site.values())) == canon([
        ("v1", "99100", APRIL, "02", "2"), ("v2", "99100", APRIL, "03", "3"), ("v3", "10001", None, "05", "5"),
        ("v4", "10001", day("05-03"), "05", "5"), ("v5", " 99100", APRIL, "07", None),
        ("v6", "10001", day("04-02"), "99", None), ("v7", "10001", day("04-02"), None, None)])


def test_visits_that_do_not_count(site):
    april_2 = day("04-02")
    assert rows(visit_types.unknown_arrival_types(site["ovst"], site["ovstist"])) == canon([
        (None, "missing", 1, april_2, april_2), ("99", "unknown", 1, april_2, april_2),
        ("07", "no_export_code", 1, APRIL, APRIL)])
    assert rows(visit_types.undated_and_future_visits(site["ovst"], AS_OF)) == canon([
        ("v3", "p3", None, "10001", "no_date"), ("v4", "p4", day("05-03"), "10001", "future")])


def test_report_against_register_and_stored_table(spark, site, report):
    register = spark.createDataFrame([("99100",), ("10001",), (None,)], "hospcode string")
    assert rows(visit_types.unregistered_report_facilities(report, register)) == [(" 99100", "2026-04-01", 0, 0, 0)]
    stored = spark.createDataFrame([
        ("99100", APRIL, 1, 1, 0), ("10001", day("04-02"), 4, 0, 0), ("10001", day("04-03"), 1, 0, 0),
        ("10001", day("03-22"), 1, 0, 0), ("10001", day("05-03"), 1, 0, 0)], STORED_VISIT_TYPE)
    assert rows(visit_types.stale_destination_rows(report, stored, AS_OF)) == [("10001", "2026-04-03", 1, 0, 0)]
    assert rows(visit_types.visit_type_changed_rows(report, stored)) == canon([
        (" 99100", APRIL, "new", None, None, None, 0, 0, 0), ("10001", day("04-02"), "changed", 4, 0, 0, 0, 0, 0)])
    before = visit_types.visit_type_daily_counts(site["ovst"].where("vn not in ('v2', 'v5')"), site["ovstist"],
                                                 site["opdconfig"], AS_OF)
    assert rows(visit_types.late_corrections(before, report)) == canon([
        (" 99100", "2026-04-01", None, None, None, 0, 0, 0), ("99100", "2026-04-01", 1, 0, 0, 1, 1, 0)])


def test_diagnosis_codes(spark):
    codes = [("a", "I10"), ("a", "E785"), ("a", "I10"), ("b", "e119"), ("b", "J00"), ("c", "E11.9"), ("c", "E11.9"),
             ("d", "I10 "), ("e", None), ("f", "j00")]
    diagnoses = spark.createDataFrame(codes, "vn string, icd10 string")
    assert [(r.vn, r.cohort_codes) for r in remed.cohort_visits(diagnoses).collect()] == [("a", ["I10"])]
    assert {r.vn: r.codes for r in remed.diagnosis_sets(diagnoses).collect()} == {
        "a": ["E785", "I10"], "b": ["J00", "e119"], "c": ["E11.9"], "d": ["I10 "], "f": ["j00"]}
    assert rows(remed.cohort_code_near_misses(diagnoses)) == canon([
        ("e119", "E119", 1, 1), ("E11.9", "E119", 2, 1), ("I10 ", "I10", 1, 1)])


def test_item_line_checks(spark, site):
    noon = dt.datetime(2026, 4, 1, 12)
    lines = [("p1", "v1", APRIL, "A", 5, 1.0, noon), ("p1", "v1", APRIL, "A", 5, 1.0, noon),
             ("p1", "v1", APRIL, "B", None, 1.0, noon), ("p1", "v1", day("04-02"), "A", 1, 1.0, noon),
             (None, "v2", APRIL, "A", 1, 1.0, noon), ("p3", "gone", APRIL, "B", None, 1.0, noon),
             ("p3", "gone", APRIL, "fee", 1, 1.0, noon)]
    table = spark.createDataFrame(lines, "hn string, vn string, vstdate date, icode string, qty long, "
                                         "unitprice double, last_modified timestamp")
    drugs = spark.createDataFrame([("A",), ("B",), ("B",)], "icode string")
    diagnoses = spark.createDataFrame([("v1", "I10"), ("gone", None)], "vn string, icd10 string")
    assert rows(remed.dispensing_item_totals(table, drugs)) == canon([
        ("p1", "v1", APRIL, "A", 10, 2), ("p1", "v1", APRIL, "B", None, 1), ("p1", "v1", day("04-02"), "A", 1, 1),
        ("p3", "gone", APRIL, "B", None, 1)])
    baskets = {(r.vn, r.vstdate): r["items"] for r in remed.drug_baskets(table, drugs).collect()}
    assert baskets == {("v1", APRIL): [("A", 10)], ("v1", day("04-02")): [("A", 1)], ("gone", APRIL): None}
    assert [r.icode for r in quality.orphan_item_lines(table, site["ovst"]).collect()] in (["B", "fee"], ["fee", "B"])
    assert [r.vn for r in quality.item_lines_without_patient(table).collect()] == ["v2"]
    assert [(r.icode, r.copies) for r in quality.duplicate_item_lines(table).collect()] == [("A", 2)]
    assert rows(quality.null_basket_visits(table, drugs)) == [("p3", "gone", "2026-04-01", 1)]
    assert rows(quality.visits_without_diagnosis(table, drugs, diagnoses)) == [("p3", "gone", "2026-04-01")]
    assert rows(quality.split_day_visits(table, drugs)) == [("p1", "v1", 2, "2026-04-01", "2026-04-02")]


def test_repeats_by_facility(spark, site):
    repeats = spark.createDataFrame(
        [("p1", "v1", APRIL), ("p1", "v2", APRIL), ("p4", "v4", day("04-02")), ("p9", "gone", APRIL)],
        "hn string, vn string, visit_date date")
    found = remed.remed_summary_by_facility(repeats, site["ovst"], site["opdconfig"])
    assert rows(found) == canon([("99100", APRIL, 1), ("10001", day("04-02"), 1), (None, APRIL, 1)])
    filled = remed.remed_summary_by_facility_15d(found, "2026-04-02", days=3)
    assert rows(filled) == canon([
        (f, day(d), int((f == "10001") == (d == "04-02") and d != "03-31"))
        for f in ("99100", "10001", None) for d in ("03-31", "04-01", "04-02")])
    uptake = remed.remed_telemedicine_uptake(repeats, visit_types.visit_export_codes(*site.values()))
    assert rows(uptake) == canon([("99100", 2, 0, 0.0), ("10001", 1, 1, 1.0), (None, 1, 0, 0.0)])


def test_visit_differences(spark):
    item = "array<struct<icode:string,qty:bigint>>"
    paired = spark.createDataFrame([
        ("p", "a", APRIL, "z", APRIL, [("A", 1), ("B", 2), ("C", 3)], [("B", 5), ("C", 3), ("D", 4)], ["I10", "J00"], ["I10"]),
        ("p", "same", APRIL, "z", APRIL, [("A", 1)], [("A", 1)], ["I10"], ["I10"]),
        ("p", "first", APRIL, None, None, [("A", 1)], None, ["I10"], None),
        ("p", "unknown", APRIL, "z", APRIL, None, [("A", 1)], ["I10"], None),
    ], f"hn string, vn string, vstdate date, prev_vn string, prev_vstdate date, items {item}, prev_items {item}, "
       "codes array<string>, prev_codes array<string>")
    found = remed.remed_visit_differences(paired).select("vn", "item", "code", "change", "qty", "prev_qty")
    assert rows(found) == canon([
        ("a", "drug", "A", "added", 1, None), ("a", "drug", "B", "quantity", 2, 5), ("a", "drug", "D", "dropped", None, 4),
        ("a", "diagnosis", "J00", "added", None, None), ("unknown", "drug", "A", "dropped", None, 1),
        ("unknown", "diagnosis", "I10", "added", None, None)])


def test_answers_decide_success(spark):
    answers = {1: (200, '{"code": 200}'), 2: (200, '{"code": 200} and more'), 3: (200, "thanks"), 4: (503, "{}"), 5: None}

    def transport(url, body, timeout):
        if answers[int(body)] is None:
            raise ConnectionError("malformed answer")
        return answers[int(body)]

    bodies = spark.createDataFrame([(i, str(i)) for i in answers], "batch_no int, body string")
    receipts = post_bodies(bodies, "http://receiver.invalid", transport=transport).cache()  # made-up address
    outcome = lambda strict: {r.batch_no for r in delivery.receipt_outcomes(receipts, strict).where("succeeded").collect()}
    assert outcome(True) == {1} and outcome(False) == {1, 2, 3, 4}
    with pytest.raises(delivery.DeliveryError, match="body 2"):
        delivery.check_receipts(receipts, True, "visits")


def test_each_body_is_sent_once(spark, tmp_path):
    def transport(url, body, timeout):
        with open(tmp_path / "requests", "a") as log:
            log.write(f"{len(json.loads(body))}\n")
        raise ConnectionError("malformed answer")

    many = spark.range(25).selectExpr("cast(10000 + id as string) hoscode", "'2026-04-01' visit_date")
    with pytest.raises(delivery.DeliveryError):
        delivery.sync(many, VISIT_TYPE_CONTRACT, "http://receiver.invalid", transport=transport, batch_size=10)
    assert sorted((tmp_path / "requests").read_text().split()) == ["10", "10", "5"]


def test_received_bodies_merge_into_an_existing_table(spark, tmp_path):
    post = lambda i, count: (i, dt.datetime(2026, 4, 1), json.dumps(
        {"hoscode": "10666", "visit_date": "2026-04-01", "visit_type_2": count}))
    bodies = "payload_id long, received_at timestamp_ntz, body string"
    register = spark.createDataFrame([("10666",)], "hospcode string")
    stored = spark.createDataFrame([("10667", APRIL, 1, 1, 1)], STORED_VISIT_TYPE)
    at = str(tmp_path / "table")
    receiver_jobs.receive(spark, spark.createDataFrame([post(1, 3), post(2, 4)], bodies), register, stored, at)
    final = receiver_jobs.receive(spark, spark.createDataFrame([post(3, 5)], bodies), register, stored.limit(0), at)
    assert canon(final.select(*STORED_VISIT_TYPE.fieldNames()).collect()) == canon(
        [("10666", APRIL, 5, 0, 0), ("10667", APRIL, 1, 1, 1)])


def test_prior_is_latest_in_band(spark):
    visits = spark.createDataFrame(
        [("p", "a", day("01-01")), ("p", "b", day("01-10")), ("p", "c", day("01-30")), ("p", "d", day("05-30"))],
        "hn string, vn string, vstdate date")
    found = prior_in_band(visits, ["hn"], "vstdate", "vn").select("vn", "prev_vn", "gap_days")
    assert rows(found) == canon([("a", None, None), ("b", None, None), ("c", "b", 20), ("d", None, None)])
