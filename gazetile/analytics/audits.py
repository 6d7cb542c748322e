"""Data quality and consistency checks for a gazetteer and its sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetile.analytics.hierarchy import with_declared_parent
from gazetile.functions import properties
from gazetile.functions.geometry import area, has_surface, interior_point, surfaces
from gazetile.operators.containment import containment
from gazetile.operators.copies import DuplicateGroups
from gazetile.operators.coverage import covered_areas
from gazetile.operators.edges import COVERED, locate_in_own_shape
from gazetile.operators.features import (
    ACCEPTED,
    INVALID_VERDICTS,
    RETIRED,
    ZERO_AREA,
    is_accepted,
    parse_features,
    read_property_columns,
)
from gazetile.operators.lookup import tile_index
from gazetile.operators.relations import outline_index, relate
from gazetile.operators.skew import skew_aware_join, repartition_if_small
from gazetile.session import run_concurrently, materialize
from gazetile.sources.gazetteer import Gazetteer

# A reported area passes if its error is within the relative tolerance plus the absolute one (in square degrees).
AREA_REL_TOLERANCE = 0.01
AREA_ABS_TOLERANCE = 1e-9


def summarize_places(
    gazetteer: Gazetteer, *extra_keys: str, how: str = "left"
) -> DataFrame:
    """Return each place with has_properties, blob, n_tiles, tiled_area and max_complexity.

    `extra_keys` are additional join keys shared by all three tables. `how="full"` also includes orphaned properties.
    """
    keys = [F.col("place_id").alias("id"), *extra_keys]
    tile_stats = gazetteer.tiles.groupBy(*keys).agg(
        F.count("*").alias("n_tiles"),
        F.sum(area()).alias("tiled_area"),
        F.max("complexity").alias("max_complexity"),
    )
    blobs = gazetteer.properties.select(
        *keys, F.lit(True).alias("has_properties"), "blob"
    )
    return (
        gazetteer.places.join(blobs, ["id", *extra_keys], how)
        .join(tile_stats, ["id", *extra_keys], "left")
        .fillna({"has_properties": False, "n_tiles": 0, "tiled_area": 0.0})
    )


def find_integrity_problems(
    places: DataFrame, stored_properties: DataFrame
) -> DataFrame:
    """Return (id, problem) rows for missing places, missing or unreadable properties, and mismatched fields."""
    parsed_properties = read_property_columns(
        stored_properties,
        readable=properties.is_readable(),
        own_id=properties.place_id(),
        own_name=properties.place_name(),
        own_layer=properties.place_layer(),
    )
    mismatches = (
        F.when(~F.col(f"own_{name}").eqNullSafe(F.col(name)), f"{name}_differs")
        for name in ("id", "name", "layer")
    )
    problems = (
        F.when(F.isnull("readable"), F.lit(["no_properties"]))
        .when(F.isnull("is_place"), F.lit(["no_place"]))
        .when(~F.col("readable"), F.lit(["bad_blob"]))
        .otherwise(F.array(*mismatches))
    )
    joined = places.select("id", "name", "layer", F.lit(True).alias("is_place")).join(
        parsed_properties, "id", "full"
    )
    return joined.select("id", F.explode(problems).alias("problem")).where(
        F.col("problem").isNotNull()
    )


def profile_properties(places: DataFrame, stored_properties: DataFrame) -> DataFrame:
    """Count places by layer, top-level JSON member and JSON type."""
    members = read_property_columns(
        stored_properties, members=properties.member_types()
    )
    return (
        members.join(places.select("id", "layer"), "id")
        .select("layer", F.explode_outer("members").alias("member", "json_type"))
        .where(F.col("member").isNotNull())
        .groupBy("layer", "member", "json_type")
        .agg(F.count("*").alias("n_places"))
    )


def audit_declared_parents(
    places: DataFrame, stored_properties: DataFrame
) -> DataFrame:
    """Validate each place's declared parent and return (id, parent_id, verdict).

    The verdict is undeclared, self, unknown, or the spatial relation to the parent: contained, partial or apart.
    """
    declared = materialize(with_declared_parent(places.select("id"), stored_properties))
    index = outline_index(places.select("id", "geom").join(declared, "id"))
    is_self_reference = F.col("parent_id") == F.col("id")
    relations = relate(
        index,
        index.where(~is_self_reference),
        F.col("left_id") == F.col("right_parent_id"),
    )
    known_ids = places.select(
        F.col("id").alias("parent_id"), F.lit(True).alias("known")
    )
    verdict = (
        F.when(F.isnull("parent_id"), "undeclared")
        .when(is_self_reference, "self")
        .when(F.isnull("known"), "unknown")
        .when(F.col("left_contains"), "contained")
        .when(~F.col("left_contains"), "partial")
        .otherwise("apart")
    )
    return (
        skew_aware_join(declared, known_ids, "parent_id", "left")
        .join(
            relations.select(F.col("right_id").alias("id"), "left_contains"),
            "id",
            "left",
        )
        .select("id", "parent_id", verdict.alias("verdict"))
    )


def audit_reported_geometry(
    places: DataFrame, stored_properties: DataFrame
) -> DataFrame:
    """Compare each place's computed and reported areas, and check that its surface covers its label point.

    The false_zero verdict flags polygons with positive area that a release would drop for reporting zero area.
    """
    reported = read_property_columns(
        stored_properties,
        reported_area=properties.reported_area(),
        lon=properties.label_longitude(),
        lat=properties.label_latitude(),
    )
    joined = repartition_if_small(places.select("id", "geom")).join(
        reported, "id", "left"
    )
    label = F.array(F.struct(F.col("lon").alias("x"), F.col("lat").alias("y"))).alias(
        "positions"
    )
    label_coverage = locate_in_own_shape(
        joined.dropna(subset=["lon", "lat"]).select("id", label, "geom"), ["id"]
    )
    actual_area = F.col("area")
    reported_area = F.col("reported_area")
    area_verdict = (
        F.when(reported_area.isNull(), "unreported")
        .when((reported_area == 0) & (actual_area > 0), "false_zero")
        .when(
            F.abs(reported_area - actual_area)
            <= AREA_ABS_TOLERANCE + AREA_REL_TOLERANCE * actual_area,
            "ok",
        )
        .otherwise("off")
    )
    label_verdict = (
        F.when(F.isnull("lon") | F.isnull("lat"), "unreported")
        .when(~F.col("has_surface"), "no_surface")
        .when(F.col(COVERED), "inside")
        .otherwise("outside")
    )
    return (
        joined.withColumns({"area": area(), "has_surface": has_surface()})
        .join(label_coverage.select("id", COVERED), "id", "left")
        .select(
            "id",
            "area",
            "reported_area",
            area_verdict.alias("area_verdict"),
            label_verdict.alias("label_verdict"),
        )
    )


def run_lookup_self_test(places: DataFrame, tiles: DataFrame) -> DataFrame:
    """Look up each surface's interior point in the tile index. Returns id, layer, lon, lat, found and n_matches."""
    interior_points = repartition_if_small(surfaces(places)).select(
        "id", "layer", interior_point().alias("spot")
    )
    probes, index = run_concurrently(
        places.sparkSession,
        lambda: materialize(interior_points),
        lambda: tile_index(tiles),
    )
    coordinates = F.col("spot.x").alias("lon"), F.col("spot.y").alias("lat")
    # Identical shapes share an interior point, so deduplicate before the lookup.
    distinct_points = (
        probes.groupBy("spot")
        .agg(F.min("id").alias("point_id"))
        .select("point_id", *coordinates)
    )
    point_key = F.struct(F.col("lon").alias("x"), F.col("lat").alias("y")).alias("spot")
    matches = materialize(
        index.matches(distinct_points).select(
            "id", point_key, F.lit(True).alias("found")
        )
    )
    match_counts = skew_aware_join(
        probes,
        matches.groupBy("spot").agg(F.count("*").alias("n_matches")),
        "spot",
        "left",
    )
    return (
        match_counts.join(matches, ["id", "spot"], "left")
        .select("id", "layer", *coordinates, "found", "n_matches")
        .fillna({"found": False, "n_matches": 0})
    )


def compute_layer_coverage(
    places: DataFrame, parent_layer: str, child_layers: Sequence[str]
) -> DataFrame:
    """Return coverage per parent and child layer: parent_id, layer, n_contained, covered_area and covered_share."""
    is_parent = (F.col("layer") == parent_layer) & has_surface()
    is_child = F.col("layer").isin(*child_layers)

    def count_contained() -> DataFrame:
        duplicates = DuplicateGroups(
            places.where(is_parent | is_child).select("id", "layer", "geom"), "layer"
        )
        index = outline_index(duplicates.originals)
        pairs = containment(
            index.where(~is_child), index.where(is_child), carried=("layer", "n_copies")
        )
        by_layer = pairs.groupBy("parent_id", F.col("child_layer").alias("layer"))
        return duplicates.restore(
            by_layer.agg(F.sum("child_n_copies").alias("n_contained")), "parent_id"
        )

    contained_counts, coverage = run_concurrently(
        places.sparkSession,
        count_contained,
        lambda: covered_areas(places, parent_layer, child_layers),
    )
    parents = places.where(is_parent).select(
        F.col("id").alias("parent_id"), area().alias("area")
    )
    return (
        parents.withColumn("layer", F.explode(F.lit(list(child_layers))))
        .join(contained_counts, ["parent_id", "layer"], "left")
        .join(coverage, ["parent_id", "layer"], "left")
        .fillna({"n_contained": 0, "covered_area": 0.0})
        .withColumn("covered_area", F.least("covered_area", "area"))
        .withColumn("covered_share", F.try_divide("covered_area", "area"))
        .drop("area")
    )


def count_dropped_files(
    archives: DataFrame, files: DataFrame, corrupt_archives: DataFrame
) -> DataFrame:
    """Count feature files dropped at each import stage and places remaining, per archive. Set `keep` if any remain."""
    stages = {
        "n_zero_area": [ZERO_AREA],
        "n_retired": [RETIRED],
        "n_bad": INVALID_VERDICTS,
        "n_loadable": [ACCEPTED],
    }
    counts = (
        parse_features(files, drop_zero_area=True)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_files"),
            *(
                F.count_if(F.col("verdict").isin(*verdicts)).alias(name)
                for name, verdicts in stages.items()
            ),
            F.count_distinct(F.when(is_accepted(), F.col("id"))).alias("n_places"),
        )
    )
    return (
        archives.select("file_name")
        .join(corrupt_archives, "file_name", "left")
        .join(counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            F.col("damage").isNotNull().alias("damaged"),
            "n_files",
            "n_zero_area",
            "n_retired",
            "n_bad",
            (F.col("n_loadable") - F.col("n_places")).alias("n_duplicate"),
            "n_places",
            (F.col("n_places") > 0).alias("keep"),
        )
    )
