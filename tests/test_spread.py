"""Partitions follow the number of rows, on made-up item lines."""

import datetime as dt

import pytest

from wardline.operators import spread
from wardline.plans import quality, remed
from wardline.schemas import OPITEMRECE


@pytest.fixture
def lines(spark):
    day, noon = dt.date(2026, 4, 1), dt.datetime(2026, 4, 1, 12)
    rows = [(f"p{i % 50}", f"v{i % 100}", day, f"d{i % 3}", 1, price, noon) for i in range(300) for price in (0.0, -0.0)]
    return spark.createDataFrame(rows, OPITEMRECE)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread.together, "__defaults__", (20,))


def test_duplicate_lines_in_tasks_of_bounded_size(lines, small_tasks):
    found = quality.duplicate_item_lines(lines)
    assert found.rdd.getNumPartitions() == 30
    assert found.count() == 300 and {r.copies for r in found.collect()} == {2}


def test_baskets_in_tasks_of_bounded_size(spark, lines, small_tasks):
    found = remed.drug_baskets(lines, spark.createDataFrame([("d0",), ("d1",), ("d2",)], "icode string"))
    assert found.rdd.getNumPartitions() == 30
    assert found.count() == 100 and {r.basket_text for r in found.collect()} == {"d0:2|d1:2|d2:2"}
