"""JSON Lines export: gzip-compressed text files with one GeoJSON Feature per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetile.functions import properties
from gazetile.functions.geojson import to_geojson
from gazetile.functions.json_values import escape_line_breaks
from gazetile.operators.features import feature_geometry, with_document
from gazetile.operators.skew import repartition_if_small
from gazetile.sources.filesystem import literal_glob


def to_feature_lines(places: DataFrame) -> DataFrame:
    """Serialize each place's id, name, layer and geometry to a GeoJSON `line`. Stored properties are not exported."""
    property_columns = {
        properties.ID: "id",
        properties.PLACETYPE: "layer",
        properties.NAME: "name",
    }
    properties_struct = F.struct(
        *(F.col(column).alias(name) for name, column in property_columns.items())
    )
    properties_json = escape_line_breaks(
        F.to_json(properties_struct, {"ignoreNullFields": "false"})
    )
    line = F.format_string(
        '{"id":%d,"type":"Feature","properties":%s,"geometry":%s}',
        "id",
        properties_json,
        to_geojson(),
    )
    return repartition_if_small(places.select("id", "name", "layer", "geom")).select(
        line.alias("line")
    )


def write_jsonl(places: DataFrame, path: str) -> None:
    """Export places as JSON Lines to a new directory, one file per task."""
    to_feature_lines(places).write.text(path, compression="gzip")


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read places (id, name, layer, geom) from a JSON Lines export, keeping each raw `line`."""
    lines = spark.read.schema("line string").text(literal_glob(path))
    return with_document(repartition_if_small(lines), "line").select(
        properties.place_id().alias("id"),
        properties.place_name().alias("name"),
        properties.place_layer().alias("layer"),
        feature_geometry().alias("geom"),
        "line",
    )
