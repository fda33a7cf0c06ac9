"""Position checks, grid snapping and great-circle distance as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in nautical miles used for great-circle distances.
EARTH_RADIUS_NM = 3440.065


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c) -> Column:
    """Coordinate as double; text that does not parse becomes null (never raises)."""
    return _col(c).try_cast("double")


def valid_position(lat, lon) -> Column:
    """True when both coordinates are numbers inside the map range, ends inclusive.

    Latitude must lie in [-90, 90] and longitude in [-180, 180]; null, NaN and
    infinite values are invalid, and longitudes in the 0..360 convention are not
    wrapped. The result is never null, so it can be counted and negated safely.
    """
    lat, lon = _col(lat), _col(lon)
    ok = (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )
    return F.coalesce(ok, F.lit(False))


def snap(c, decimals: int) -> Column:
    """Round a coordinate to `decimals` places, half away from zero.

    Spark rounds doubles on their shortest decimal form, so 1.45 gives 1.5 and
    0.44999999999999996 gives 0.4. Adding 0.0 turns a negative zero into 0.0.
    The result is always a double, whatever the input type.
    """
    return F.round(_col(c).cast("double"), decimals) + F.lit(0.0)


def great_circle_nm(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in nautical miles between two positions in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = F.radians(_col(lat2) - _col(lat1))
    dlon = F.radians(_col(lon2) - _col(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_NM) * F.asin(F.sqrt(h))
