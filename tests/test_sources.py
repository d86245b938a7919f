import http.client

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardline.functions.dates import time_lit
from wardline.sinks.http import urllib_transport
from wardline.sources.jdbc import JdbcSource
from wardline.sources.sql import run_sql
from wardline.sources.tables import load_tables


def test_jdbc_kinds_and_urls():
    assert JdbcSource(" MySQL ", "db", "hos").url().startswith("jdbc:mysql://db:3306/hos")
    assert JdbcSource("mariadb", "db", "hos").url().startswith("jdbc:mariadb://db:3306/hos")
    assert JdbcSource("postgres", "db", "hos").url() == "jdbc:postgresql://db:5432/hos"
    assert JdbcSource("PostgreSQL", "db", "hos", port=6543).url() == "jdbc:postgresql://db:6543/hos"
    assert JdbcSource(None, "db", "hos").resolved_kind() == "mysql"
    with pytest.raises(ValueError):
        JdbcSource("oracle", "db", "hos").url()
    opts = JdbcSource("postgres", "db", "hos", user="u", password="p").options()
    assert opts["driver"] == "org.postgresql.Driver" and opts["user"] == "u"


def test_run_sql_last_result_wins(spark):
    tables = load_tables(spark, data_dir("sf0.001"), ["opdconfig"])
    out = run_sql(spark, tables, ["SELECT 1 AS a", "CREATE OR REPLACE TEMPORARY VIEW x AS SELECT 2 AS b",
                                  "SELECT hospitalcode, :n AS n FROM opdconfig"], {"n": 5})
    assert [tuple(r) for r in out.collect()] == [("99100", 5)]
    with pytest.raises(ValueError):
        run_sql(spark, tables, [])
    with pytest.raises(ValueError):
        run_sql(spark, tables, ["CREATE OR REPLACE TEMPORARY VIEW y AS SELECT 1 AS c"])


def test_times_do_not_depend_on_the_session_zone(spark):
    seen = []
    try:
        for zone in ("UTC", "Asia/Bangkok", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            t = load_tables(spark, data_dir("sf0.001"), ["payloads", "ovst"])
            days = t["payloads"].groupBy(F.to_date("received_at").alias("day")).count().orderBy("day").collect()
            seen.append((days, t["ovst"].where(F.col("last_update") > time_lit("2026-05-01 12:00:00")).count()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seen[0][1] > 0 and seen[0] == seen[1] == seen[2]


def test_malformed_answers_are_recorded_not_raised(monkeypatch):
    def broken(*args, **kwargs):
        raise http.client.BadStatusLine("?")

    monkeypatch.setattr("urllib.request.urlopen", broken)
    with pytest.raises(ConnectionError):
        urllib_transport("http://receiver.invalid", b"[]", 1)
