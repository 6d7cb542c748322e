"""Parse, validate and wrap longitudes and latitudes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with an optional sign, decimal point and exponent. Rejects whitespace, units and special values.
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def is_finite(value: Column) -> Column:
    """Return whether `value` is finite, or null for null. Spark sorts NaN above infinity, so one check rejects both."""
    return F.abs(value) < float("inf")


def has_finite_coordinates() -> Column:
    """Return whether `lon` and `lat` are both finite."""
    return is_finite(F.col("lon")) & is_finite(F.col("lat"))


def is_within_world_bounds() -> Column:
    """Return whether `lon` is in [-180, 180] and `lat` is in [-90, 90]."""
    return F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is malformed or not finite."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def wrap_longitude(lon: Column) -> Column:
    """Wrap a longitude into [-180, 180] using the smallest multiple of 360. Both endpoints are left unchanged."""
    remainder = lon % 360
    return (
        F.when(remainder > 180, remainder - 360)
        .when(remainder < -180, remainder + 360)
        .otherwise(remainder)
    )
