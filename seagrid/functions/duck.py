"""Fragments of DuckDB SQL used by the reference queries that check the Spark jobs.

Spark rounds a double on its shortest decimal text, half away from zero; the
same rule is written for DuckDB by rounding the decimal form of that text.
"""


def snap_sql(col: str, decimals: int) -> str:
    """DuckDB expression: `col` rounded like `seagrid.functions.snap`."""
    return f"(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,18)), {decimals})::DOUBLE + 0.0)"


def valid_sql(lat: str, lon: str) -> str:
    """DuckDB predicate: a valid position."""
    return (
        f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon}) "
        f"AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)"
    )


def clean_sql(col: str) -> str:
    """DuckDB expression: a double with NaN turned into NULL."""
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"
