"""Pooled sites that use the same patient and visit numbers for different people."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.conftest import AS_OF, canon, data_dir
from tests.test_remed import CASES, build_fixture
from wardline.plans import pooled, remed, visit_types
from wardline.sources.tables import load_tables


def pool(frames):
    return reduce(DataFrame.unionByName, [df.withColumn("site", F.lit(site)) for site, df in frames.items()])


def test_remed_of_each_site_as_if_alone(spark):
    cases = {"A": CASES, "B": [(hn, visits.replace("0 I10 A=30", "0 I10 B=1"), None) for hn, visits, _ in reversed(CASES)]}
    tables = {site: build_fixture(spark, c) for site, c in cases.items()}
    sites = spark.createDataFrame([("A", "07547"), ("B", "10001"), ("C", None)], "site string, hospitalcode string")
    names = ["opitemrece", "drugitems", "ovstdiag", "doctor_operation"]
    found = pooled.remed_summary_pooled(*(pool({s: t[n] for s, t in tables.items()}) for n in names), sites, AS_OF).collect()
    for site, t in tables.items():
        alone = remed.remed_summary_15d(*(t[n] for n in names), t["opdconfig"], AS_OF).collect()
        assert {str(r.visit_date): r[3] for r in found if r.site == site} == {r.visit_date: r[2] for r in alone}
    assert len(found) == 45 and not any(r[3] for r in found if r.site == "C")


def test_visit_types_of_each_site_as_if_alone(spark):
    t = load_tables(spark, data_dir("sf0.001"), ["ovst", "ovstist", "opdconfig"])
    other = t["ovstist"].withColumn("export_code", F.translate("export_code", "235", "352"))
    sites = spark.createDataFrame([("A", "99100"), ("B", "99101")], "site string, hospitalcode string")
    found = pooled.visit_type_pooled(pool({"A": t["ovst"], "B": t["ovst"].where("hn > '000000100'")}),
                                     pool({"A": t["ovstist"], "B": other}), sites, AS_OF)
    for site, visits, types in (("A", t["ovst"], t["ovstist"]), ("B", t["ovst"].where("hn > '000000100'"), other)):
        alone = visit_types.visit_type_daily_counts(visits, types, sites.where(F.col("site") == site), AS_OF)
        assert canon(found.where(F.col("site") == site).drop("site").collect()) == canon(alone.collect())
