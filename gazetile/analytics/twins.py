"""Find places with topologically equal geometries.

Equal geometries have equal bounding boxes, which filters out nearly all places up front. The rest are grouped by a
vertex fingerprint, avoiding pairwise comparison. Only lines and collections, which have more equivalent
representations, are compared geometrically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetile.functions.geometry import bounding_box, side_of_line
from gazetile.operators.containment import containment
from gazetile.operators.copies import fingerprint
from gazetile.operators.relations import outline_index
from gazetile.operators.skew import (
    skew_aware_join,
    repartition_if_small,
    with_group_aggregates,
)
from gazetile.session import materialize


def _geometry_fingerprint() -> Column:
    """Return a fingerprint that matches for topologically equal polygons or point sets, and for identical lines."""

    def next_vertex(ring: Column, i: Column) -> Column:
        return ring[(i + 1) % F.size(ring)]

    def drop_collinear_vertices(ring: Column) -> Column:
        def is_corner(vertex: Column, i: Column) -> Column:
            before = ring[F.pmod(i - 1, F.size(ring))]
            after = next_vertex(ring, i)
            return (
                side_of_line(before.x, before.y, vertex.x, vertex.y, after.x, after.y)
                != 0
            )

        return F.filter(ring, is_corner)

    def to_undirected_edges(ring: Column) -> Column:
        return F.transform(
            ring, lambda vertex, i: F.sort_array(F.array(vertex, next_vertex(ring, i)))
        )

    rings = F.transform(
        F.flatten("geom.polygons"),
        lambda ring: F.filter(
            ring, lambda vertex, i: (i > 0) & (vertex != ring[i - 1])
        ),
    )
    edges = F.sort_array(
        F.flatten(
            F.transform(
                F.transform(rings, drop_collinear_vertices), to_undirected_edges
            )
        )
    )
    undirected = F.transform(
        "geom.lines",
        lambda line: F.struct(F.size(line), F.least(line, F.reverse(line))),
    )
    lines = F.sort_array(F.array_distinct(undirected))
    points = F.sort_array(F.array_distinct("geom.points"))
    return fingerprint(edges, F.lit("lines"), lines, F.lit("points"), points)


def _group_fingerprints(hashed: DataFrame) -> DataFrame:
    """Map each fingerprint (`ground`) to a `group_id` shared by all fingerprints of equal geometries."""
    representatives = hashed.join(
        hashed.groupBy("ground").agg(F.min("id").alias("id")), "id", "semi"
    )
    needs_comparison = (F.size("geom.lines") > 0) | (F.size("geom.polygons") > 0) & (
        F.size("geom.points") > 0
    )
    index = outline_index(
        representatives.select("id", "box", needs_comparison.alias("free_form"), "geom")
    )
    is_candidate_pair = (
        (F.col("left_box") == F.col("right_box"))
        & (F.col("left_id") < F.col("right_id"))
        & (F.col("left_free_form") | F.col("right_free_form"))
    )
    min_equal_ids = (
        containment(index, index, is_candidate_pair)
        .where(F.col("mutual"))
        .groupBy(F.col("child_id").alias("id"))
        .agg(F.min("parent_id").alias("lowest"))
    )
    return representatives.join(min_equal_ids, "id", "left").select(
        "ground", F.coalesce("lowest", "id").alias("group_id")
    )


def find_duplicate_shapes(places: DataFrame) -> DataFrame:
    """Return places with duplicate geometries: id, layer, group_id (the lowest id), group_size and same_layer_twin."""
    with_bbox = places.select("id", "layer", "geom", bounding_box().alias("box"))
    duplicate_bboxes = materialize(
        with_bbox.groupBy("box").count().where(F.col("count") > 1).select("box")
    )
    candidates = repartition_if_small(
        skew_aware_join(with_bbox, duplicate_bboxes, "box", "semi")
    )
    hashed = materialize(candidates.withColumn("ground", _geometry_fingerprint()))
    grouped = skew_aware_join(
        hashed.select("id", "layer", "ground"),
        materialize(_group_fingerprints(hashed)),
        "ground",
    )
    duplicates = with_group_aggregates(
        grouped, "group_id", group_size=F.count("*")
    ).where(F.col("group_size") > 1)
    by_layer = duplicates.withColumn("group_layer", F.struct("group_id", "layer"))
    flagged = with_group_aggregates(
        by_layer, "group_layer", same_layer_twin=F.count("*") > 1
    )
    return flagged.select("id", "layer", "group_id", "group_size", "same_layer_twin")
