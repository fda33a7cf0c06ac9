"""The preview sample: size within four standard deviations, rows unchanged, same seed same rows."""

from __future__ import annotations

import math

from seagrid.plans.datasets import MET
from seagrid.plans.incremental import sample_rows
from seagrid.plans.ingest import enrich, prepare
from seagrid.sources import tables
from tests.conftest import data_root


def test_sample_size_subset_and_repeatability(spark):
    rows = enrich(prepare(tables.met_obs(spark, data_root("sf0.1")), MET), MET)
    n = rows.count()
    a = sample_rows(rows, 0.01, 7)
    b = sample_rows(rows, 0.01, 7)
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n)
    assert a.exceptAll(rows).count() == 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert sample_rows(rows, 0.01, 8).exceptAll(a).count() > 0
