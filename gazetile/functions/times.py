"""UTC date and hour expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def utc_day(timestamp_col: str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / 86_400).cast("int")
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp_col) / 3_600) * 3_600)
