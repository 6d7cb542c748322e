"""Overlap and adjacency detection between surfaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetile.functions.geometry import area, surfaces
from gazetile.operators.copies import DuplicateGroups
from gazetile.operators.graphs import connected_components
from gazetile.operators.grid import GridIndex
from gazetile.operators.relations import intersecting_pairs, outline_index, relate
from gazetile.operators.skew import with_group_aggregates

# Intersections up to this area, in square degrees, are treated as slivers rather than overlaps.
MIN_OVERLAP = 1e-9


def same_layer_pair_condition() -> Column:
    """Return a join condition that matches each unordered pair of distinct shapes in the same layer once."""
    return (F.col("left_layer") == F.col("right_layer")) & (
        F.col("left_id") < F.col("right_id")
    )


def area_index(places: DataFrame, *columns: str) -> GridIndex:
    """Build an outline index of the places' surfaces that includes `layer`, `area` and any extra `columns`."""
    return outline_index(
        surfaces(places).select("id", "layer", area().alias("area"), *columns, "geom")
    )


def find_overlaps(
    left: GridIndex, right: GridIndex, condition: Column | None = None
) -> DataFrame:
    """Find overlapping pairs from two area indexes that satisfy `condition`.

    Returns the id, layer and area of both sides, plus `overlap_area`.
    """
    return (
        relate(
            left,
            right,
            F.lit(True) if condition is None else condition,
            carried=("layer", "area"),
        )
        .where(F.col("overlap_area") > MIN_OVERLAP)
        .select(
            *(
                f"{side}_{name}"
                for name in ("id", "layer", "area")
                for side in ("left", "right")
            ),
            F.least("overlap_area", "left_area", "right_area").alias("overlap_area"),
        )
    )


def find_same_layer_overlaps(places: DataFrame) -> DataFrame:
    """Return (id_a, id_b, layer, overlap_area, share) for overlapping surfaces in the same layer.

    `share` is the overlap as a fraction of the smaller surface's area.
    """
    duplicates = DuplicateGroups(places.select("id", "layer", "geom"), "layer")
    index = area_index(duplicates.originals, "n_copies")
    is_self_pair = F.col("left_id") == F.col("right_id")
    condition = same_layer_pair_condition() | is_self_pair & (
        F.col("left_n_copies") > 1
    )
    pairs = find_overlaps(index, index, condition).withColumn(
        "among_copies", is_self_pair
    )
    return (
        duplicates.restore(pairs, "left_id", "right_id")
        .where((F.col("left_id") < F.col("right_id")) | ~F.col("among_copies"))
        .select(
            F.least("left_id", "right_id").alias("id_a"),
            F.greatest("left_id", "right_id").alias("id_b"),
            F.col("left_layer").alias("layer"),
            "overlap_area",
            (F.col("overlap_area") / F.least("left_area", "right_area")).alias("share"),
        )
    )


def find_neighbours(places: DataFrame) -> DataFrame:
    """Return (id_a, id_b, layer, shared_length) for surfaces in the same layer that touch but do not overlap."""
    duplicates = DuplicateGroups(
        surfaces(places.select("id", "layer", "geom")), "layer"
    )
    index = outline_index(duplicates.originals)
    touching = relate(
        index, index, same_layer_pair_condition(), carried=("layer",)
    ).where(~F.col("surfaces_overlap"))
    return duplicates.restore(touching, "left_id", "right_id").select(
        F.least("left_id", "right_id").alias("id_a"),
        F.greatest("left_id", "right_id").alias("id_b"),
        F.col("left_layer").alias("layer"),
        "shared_length",
    )


def find_landmasses(places: DataFrame) -> DataFrame:
    """Group intersecting surfaces into connected components and return id, landmass_id, n_places and landmass_area."""
    duplicates = DuplicateGroups(surfaces(places.select("id", "geom")))
    index = outline_index(duplicates.originals)
    edges = intersecting_pairs(index, index, F.col("left_id") < F.col("right_id"))
    components = connected_components(edges.toDF("a", "b"))
    joined = duplicates.originals.join(components.toDF("id", "component"), "id", "left")
    labelled = joined.select(
        "id", area().alias("area"), F.coalesce("component", "id").alias("component")
    )
    aggregates = {
        "landmass_id": F.min("id"),
        "n_places": F.count("*"),
        "landmass_area": F.sum("area"),
    }
    return with_group_aggregates(
        duplicates.restore(labelled, "id"), "component", **aggregates
    ).select("id", *aggregates)
