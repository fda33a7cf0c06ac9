"""Text helpers for delivered CSV lines and free-form labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands for a comma between fields while a line is split; no text file holds it.
_FIELD_END = "\u0001"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(c) -> Column:
    """Remove a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(_col(c), "^\ufeff", ""), "\r$", "")


def csv_fields(c) -> Column:
    """Split a CSV line at commas outside double quotes; quotes removed, tokens trimmed.

    Every second piece between quotes lies outside them; a quote that isn't
    closed lasts to the end of the line. The time grows with the line's length.
    """
    pieces = F.transform(
        F.split(_col(c), '"', -1), lambda t, i: F.when(i % 2 == 0, F.replace(t, F.lit(","), F.lit(_FIELD_END))).otherwise(t)
    )
    return F.transform(F.split(F.array_join(pieces, ""), _FIELD_END, -1), lambda t: F.trim(t))


def normalise_polymer(c) -> Column:
    """Polymer spelling cleaned: trimmed, upper-cased and without dots."""
    return F.regexp_replace(F.upper(F.trim(_col(c))), r"\.", "")
