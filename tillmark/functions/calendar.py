"""Date filters on TIMESTAMP_NTZ values, so the session time zone cannot shift a sale to another day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or a datetime to a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_time_range(
    timestamp_col: str, start: date | None = None, end: date | None = None
) -> Column:
    """Check whether a timestamp is in ``[start, end)``. Pass None to leave either side unbounded."""
    start_condition = (
        lit(True)
        if start is None
        else col(timestamp_col) >= timestamp_ntz_literal(start)
    )
    return (
        start_condition
        if end is None
        else start_condition & (col(timestamp_col) < timestamp_ntz_literal(end))
    )
