"""Exact medians against the statistics module."""

from __future__ import annotations

import random
import statistics

import pytest

from seagrid.operators.quantiles import exact_median, value_at

rnd = random.Random(6)
CASES = {
    "one": [3.0],
    "two": [1.0, 2.0],
    "ties": [5.0] * 900 + [7.0, 1.0, None],
    "skewed": [rnd.lognormvariate(0, 12) for _ in range(1001)],
    "negative": [rnd.gauss(0, 1) for _ in range(1000)],
    "tiny": [0.0, 5e-324, 1e-323, 1.5e-323],
    "huge": [-1.7e308, 1.7e308, 1.0, 2.0, 1e300],
}


@pytest.mark.parametrize("name", CASES)
def test_median(spark, name):
    table = spark.createDataFrame([(v,) for v in CASES[name]], "x double").repartition(3)
    assert exact_median(table) == pytest.approx(statistics.median(v for v in CASES[name] if v is not None), rel=1e-15)


def test_nothing_to_rank(spark):
    table = spark.createDataFrame([(None,), (2.0,)], "x double")
    assert exact_median(table.limit(0)) is None and value_at(table, 1) is None and value_at(table, 0) == 2.0
