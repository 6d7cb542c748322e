"""Parse raw feature files (path, content) into places and assign each file a validation verdict.

Spark parses all JSON first. Only documents it rejects fall back to a Python parser without Spark's limits, so results
do not depend on the size or structure of valid JSON.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType

from gazetile.functions import evaluate_once, properties
from gazetile.functions.geojson import from_geojson
from gazetile.functions.json_values import (
    READERS,
    at_path,
    get_member_json,
    parse_object,
    parse_json_path,
)
from gazetile.kernels import documents
from gazetile.operators.skew import (
    skew_aware_join,
    estimate_row_bytes,
    repartition_if_small,
)
from gazetile.schemas import DOUBLE, INT, STRING, nullable_struct
from gazetile.session import materialize_with_metrics

FEATURE_SUFFIX = ".geojson"

ACCEPTED = "accepted"
RETIRED = "retired"
ZERO_AREA = "zero_area"
DUPLICATE = "duplicate_id"
INVALID_VERDICTS = ("bad_json", "no_id", "no_name", "bad_geometry")

_SUMMARY = nullable_struct(stand_in=STRING, text=STRING)
_MEMBERS = MapType(STRING, nullable_struct(own=_SUMMARY, first=_SUMMARY))
_PART = nullable_struct(
    kind=STRING, numbers=ArrayType(ArrayType(ArrayType(ArrayType(DOUBLE))))
)
_FEATURE = nullable_struct(
    members=_MEMBERS,
    blob=STRING,
    geometry=nullable_struct(kind=STRING, parts=ArrayType(_PART)),
)


def is_feature_file() -> Column:
    return F.col("path").endswith(FEATURE_SUFFIX)


def is_accepted() -> Column:
    return F.col("verdict") == ACCEPTED


def _fallback_parse(
    text: Column, parsed_col: str, extract: Callable[[dict], Any], return_type: DataType
) -> Column:
    """Apply `extract` in Python where `parsed_col` is null but `text` is a single JSON object. Return null otherwise."""

    def parse_batch(unparsed: pa.Array) -> pa.Array:
        objects = (
            documents.read_object(content) if content else None
            for content in unparsed.to_pylist()
        )
        return pa.array(
            [None if obj is None else extract(obj) for obj in objects],
            to_arrow_type(return_type),
        )

    return evaluate_once(
        F.arrow_udf(parse_batch, return_type)(
            F.when(F.isnull(parsed_col), text.cast("binary"))
        )
    )


def with_document(files: DataFrame, content: str = "content") -> DataFrame:
    """Add the columns required by `gazetile.functions.properties`, `feature_geometry` and `properties_text`.

    Spark's parser populates the variant columns `document`, `properties` and `geometry`. If it fails, the fallback
    parser populates the struct `reread` instead. All are null unless the content is a single JSON object.
    """
    text = F.col(content)
    extract = partial(documents.feature, properties.CORE_PROPERTIES)
    return (
        files.withColumn("document", evaluate_once(parse_object(text)))
        .withColumn("reread", _fallback_parse(text, "document", extract, _FEATURE))
        .withColumns(
            {
                name: at_path("document", f"$.{name}")
                for name in ("properties", "geometry")
            }
        )
    )


def feature_geometry() -> Column:
    return from_geojson("geometry", "reread.geometry")


def properties_text() -> Column:
    """Return the full properties object of `content` as a JSON string."""
    return F.coalesce(
        "reread.blob",
        F.when(
            F.isnotnull("document"), get_member_json(F.col("content"), "properties")
        ),
    )


def read_property_columns(properties_df: DataFrame, **members: Column) -> DataFrame:
    """Select `id` and the given `gazetile.functions.properties` columns from a properties table, parsing blobs once."""
    return (
        repartition_if_small(properties_df)
        .withColumn("properties", evaluate_once(parse_object(F.col("blob"))))
        .withColumn(
            "reread",
            _fallback_parse(
                F.col("blob"),
                "properties",
                documents.members,
                nullable_struct(members=_MEMBERS),
            ),
        )
        .select(
            F.col("place_id").alias("id"),
            *(member.alias(name) for name, member in members.items()),
        )
    )


def with_property_count(df: DataFrame, name: str) -> DataFrame:
    """Add the number of distinct keys in `blob` as column `name`. It is null if `blob` is not a JSON object."""
    counted = df.withColumn(
        name, F.array_size(F.array_distinct(F.json_object_keys("blob")))
    )
    with_fallback = counted.withColumn(
        "_recounted", _fallback_parse(F.col("blob"), name, len, INT)
    )
    return with_fallback.withColumn(name, F.coalesce(name, "_recounted")).drop(
        "_recounted"
    )


def extract_json(files: DataFrame, fields: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Return one row per feature file with its path and a column for each `name: (JSON path, type)` in `fields`.

    Supported types are integer, number, text, boolean and json. A type mismatch yields null. For documents that exceed
    the limits of Spark's parser, the fallback parser returns only the values at these paths, regardless of their size.
    """

    def extract_field(index: int, path: str, type_name: str) -> Column:
        parsed = at_path("document", path)
        fallback = F.get("reread", index)
        if type_name in ("text", "json"):
            return F.coalesce(READERS[type_name](parsed), fallback["text"])
        return READERS[type_name](
            F.coalesce(parsed, F.parse_json(fallback["stand_in"]))
        )

    extract = partial(
        documents.chosen_values,
        [
            (parse_json_path(path), type_name == "json")
            for path, type_name in fields.values()
        ],
    )
    return (
        repartition_if_small(files.where(is_feature_file()))
        .withColumn("document", evaluate_once(parse_object(F.col("content"))))
        .withColumn(
            "reread",
            _fallback_parse(F.col("content"), "document", extract, ArrayType(_SUMMARY)),
        )
        .select(
            "path",
            *(
                extract_field(i, *field).alias(name)
                for i, (name, field) in enumerate(fields.items())
            ),
        )
    )


def flag_zero_area(files: DataFrame) -> DataFrame:
    """Add a `zero_area` flag for feature files whose reported area is zero. The geometry is not inspected."""
    is_zero_area = is_feature_file() & properties.reported_area().eqNullSafe(0)
    return with_document(repartition_if_small(files)).select(
        *files.columns, is_zero_area.alias("zero_area")
    )


def parse_features(files: DataFrame, drop_zero_area: bool = False) -> DataFrame:
    """Parse and validate each feature file independently, adding id, name, layer, geom, blob and `verdict`.

    The verdict is the first match among bad_json, zero_area (if `drop_zero_area`), retired, no_id, no_name and
    bad_geometry, otherwise accepted. Materialize the result before filtering it, or Spark will parse more than once.
    """
    verdict = (
        F.when(F.isnull("document") & F.isnull("reread"), "bad_json")
        .when(
            properties.reported_area() == 0 if drop_zero_area else F.lit(False),
            ZERO_AREA,
        )
        .when(properties.is_retired(), RETIRED)
        .when(F.col("id").isNull(), "no_id")
        .when(F.col("name").isNull(), "no_name")
        .when(F.col("geom").isNull(), "bad_geometry")
        .otherwise(ACCEPTED)
    )
    columns = {
        "id": properties.place_id(),
        "name": properties.place_name(),
        "layer": properties.place_layer(),
        "geom": feature_geometry(),
        "blob": properties_text(),
    }
    parsed = with_document(
        repartition_if_small(files.where(is_feature_file()))
    ).withColumns(columns)
    return parsed.select(*files.columns, *columns, verdict.alias("verdict"))


def mark_duplicates(
    features: DataFrame, order_by: Sequence[str] = ("path",), within: Sequence[str] = ()
) -> DataFrame:
    """Mark duplicates among accepted files with the same id and `within` columns, keeping the first by `order_by`.

    `order_by` must end with path. Duplicates get the verdict duplicate_id and the kept file's path as `winner_path`.
    Only key columns are aggregated and only duplicated ids are joined back, so geometry is normally not shuffled.
    """
    keyed = features.withColumn("_claim", F.struct("id", *within))
    duplicate_keys = (
        keyed.where(is_accepted())
        .groupBy("_claim")
        .agg(
            F.min(F.struct(*order_by)).alias("_winner"), F.count("*").alias("_n_files")
        )
        .where(F.col("_n_files") > 1)
    )
    duplicate_keys, metrics = materialize_with_metrics(
        duplicate_keys, bytes=F.sum(estimate_row_bytes(duplicate_keys))
    )
    is_duplicate = is_accepted() & (F.struct(*order_by) != F.col("_winner"))
    return (
        skew_aware_join(
            keyed, duplicate_keys, "_claim", "left", other_bytes=metrics["bytes"] or 0
        )
        .withColumn("winner_path", F.when(is_duplicate, F.col("_winner.path")))
        .withColumn(
            "verdict", F.when(is_duplicate, DUPLICATE).otherwise(F.col("verdict"))
        )
        .drop(*duplicate_keys.columns)
    )


def accepted_places(features: DataFrame) -> DataFrame:
    """Return the places from accepted files, with their source path and bundle (if present)."""
    source_columns = [name for name in ("bundle", "path") if name in features.columns]
    return features.where(is_accepted()).select(
        "id", "name", "layer", "geom", *source_columns
    )


def accepted_properties(features: DataFrame) -> DataFrame:
    return features.where(is_accepted()).select(F.col("id").alias("place_id"), "blob")


def rejected_files(features: DataFrame) -> DataFrame:
    """Return the rejected files with their original columns and the rejection reason."""
    return (
        features.where(~is_accepted())
        .drop("name", "layer", "geom", "blob")
        .withColumnRenamed("verdict", "reason")
    )
