import pytest

from tests.conftest import data_dir
from wardline.jobs import receiver, reports
from wardline.plans import remed


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["visit_type_daily_counts", "repeat_visits", "remed_summary_15d",
                                  "eligible_current_visits", "prior_visit_in_band", "daily_distinct_patients"])
def test_no_cartesian_or_python(spark, name):
    text = plan(getattr(reports, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_payload_decoding_stays_in_the_jvm(spark):
    text = plan(receiver.payload_acknowledgements(spark, data_dir("sf0.001")))
    assert "Python" not in text


def test_date_filters_reach_the_scan(spark):
    folder = data_dir("sf0.001")
    vt = plan(reports.visit_type_daily_counts(spark, folder))
    assert "PushedFilters: [IsNotNull(vstdate), GreaterThanOrEqual(vstdate,2026-03-23)" in vt
    assert "GreaterThanOrEqual(vstdate,2026-01-08), LessThanOrEqual(vstdate,2026-05-02)" in bounded_baskets(spark)


def bounded_baskets(spark):
    lines, drugs = reports._t(spark, data_dir("sf0.001"), "opitemrece", "drugitems")
    return plan(remed.drug_baskets(lines, drugs, since="2026-01-08", until="2026-05-02"))


def test_baskets_read_needed_columns_and_shuffle_once(spark):
    text = bounded_baskets(spark)
    assert "ReadSchema: struct<hn:string,vn:string,vstdate:date,icode:string,qty:bigint>" in text
    assert text.count("Exchange hashpartitioning") == 1


def test_repeat_visits_start_from_kept_baskets(spark):
    text = plan(reports.repeat_visits(spark, data_dir("sf0.001")))
    assert "Scan ExistingRDD" in text and "opitemrece" not in text
    diagnoses = text[:text.index("ovstdiag.parquet")]
    assert "LeftSemi" in diagnoses  # only those of the kept visits are gathered
