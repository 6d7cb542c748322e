"""Parsing of raw lookup requests (request_id, lon_text, lat_text, ...) into points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetile.functions.coordinates import parse_decimal, wrap_longitude

VALID_VERDICTS = ("ok", "wrapped")


def _parse_coordinates(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {axis: parse_decimal(F.col(f"{axis}_text")) for axis in ("lon", "lat")}
    )


def parse_positions_lenient(requests: DataFrame) -> DataFrame:
    """Parse lon and lat as the service does: a value that is not a decimal string becomes 0 and sets `defaulted`."""
    defaults = {axis: F.coalesce(axis, F.lit(0.0)) for axis in ("lon", "lat")}
    return _parse_coordinates(requests).withColumns(
        {"defaulted": F.isnull("lon") | F.isnull("lat"), **defaults}
    )


def parse_positions_strict(requests: DataFrame) -> DataFrame:
    """Parse and validate lon and lat, recording the result in `verdict`.

    Coordinates are set for "ok" and "wrapped", and null for "missing", "malformed" and "bad_latitude".
    """
    lon_text, lat_text = (
        F.coalesce(name, F.lit("")) for name in ("lon_text", "lat_text")
    )
    verdict = (
        F.when((lon_text == "") | (lat_text == ""), "missing")
        .when(F.isnull("lon") | F.isnull("lat"), "malformed")
        .when(F.abs("lat") > 90, "bad_latitude")
        .when(F.abs("lon") > 180, "wrapped")
        .otherwise("ok")
    )
    is_valid = F.col("verdict").isin(*VALID_VERDICTS)
    coordinates = {
        "lon": F.when(is_valid, wrap_longitude(F.col("lon"))),
        "lat": F.when(is_valid, F.col("lat")),
    }
    return (
        _parse_coordinates(requests)
        .withColumn("verdict", verdict)
        .withColumns(coordinates)
    )
