"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from seagrid.functions.positions import (
    EARTH_RADIUS_NM,
    great_circle_nm,
    snap,
    to_double,
    valid_position,
)
from seagrid.functions.timeparts import (
    epoch_bucket,
    utc_date,
    utc_hour_start,
    utc_month_start,
    micros,
)
from seagrid.functions.text import (
    csv_fields,
    normalise_polymer,
    strip_line,
)

__all__ = [
    "EARTH_RADIUS_NM",
    "great_circle_nm",
    "snap",
    "to_double",
    "valid_position",
    "epoch_bucket",
    "utc_date",
    "utc_hour_start",
    "utc_month_start",
    "micros",
    "csv_fields",
    "normalise_polymer",
    "strip_line",
]
