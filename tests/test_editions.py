"""Editions of a dataset in one table: any order of loading, reloads, and columns that differ."""

from __future__ import annotations

import uuid

from seagrid.plans import catalog, editions
from seagrid.plans.datasets import OSU


def test_order_and_reloads(spark):
    old = spark.createDataFrame([(4.0, 1, 2.0), (5.0, 2, 99.0)], "Longitude double, reading_id bigint, Latitude double")
    new = spark.createDataFrame([(1, 3.0, 4.0, 8.5, "x")], "reading_id bigint, Latitude double, Longitude double, sea_temp_c double, buoy string")
    shown = []
    for order in (("old", "new"), ("new", "old", "old")):
        ns = f"t_{uuid.uuid4().hex[:8]}"
        catalog.ensure_namespace(spark, ns)
        audits = {}
        for e in order:
            other = catalog.current_version(spark, ns, "osu_data_edition_new") if "new" in audits and e == "old" else None
            audits[e] = tuple(editions.load_edition(spark, OSU, {"old": old, "new": new}[e], e, ns).first())
            assert other is None or other == catalog.current_version(spark, ns, "osu_data_edition_new")
        assert audits == {"old": ("old", 2, 1, 1), "new": ("new", 1, 1, 0)}
        df = catalog.read_table(spark, ns, "osu_data")
        assert df.columns == ["edition", "reading_id", "Latitude", "Longitude", "sea_temp_c", "buoy", "r_lat", "r_lon", "1r_lat", "1r_lon"]
        shown.append(sorted(map(tuple, df.collect())))
    assert shown[0] == shown[1] == [
        ("new", 1, 3.0, 4.0, 8.5, "x", 3.0, 4.0, 3.0, 4.0),
        ("old", 1, 2.0, 4.0, None, None, 2.0, 4.0, 2.0, 4.0),
    ]
