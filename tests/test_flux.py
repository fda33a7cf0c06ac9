"""Carbon dioxide flux against a query that works it out for every reading."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seagrid.operators import flux
from tests.conftest import data_root
from tests.duck import assert_same


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_flux_matches_query_over_single_readings(spark, sf):
    root = data_root(sf)
    assert_same(flux.map_ocean_co2_flux_job(spark, root), root, flux.OCEAN_CO2_FLUX_SQL)


def test_the_sea_gives_off_what_it_has_more_than_the_air(spark):
    row = spark.range(1).select(*[flux.flux_by_wind(F.lit(20.0), F.lit(35.0), F.lit(p)).alias(f"p{int(p)}") for p in (400.0, 415.0, 430.0)]).first()
    assert row.p400 == -row.p430 < 0 and row.p415 == 0
    # At 20 degrees and salinity 35, the Schmidt number is about 668 and a litre dissolves 0.0332 mol an atmosphere (0.0324 a kilogram).
    assert abs(row.p430 / 15 - 0.0876 * 0.251 * (668 / 660) ** -0.5 * 0.0332) < 1e-5
