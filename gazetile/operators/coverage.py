"""Compute the area of a place that is covered by the union of other places.

The union geometry is never built, so a parent may have any number of children. The covered region is bounded by the
parts of the parent's boundary inside a child, and by the parts of the children's boundaries that are inside the parent
and not covered by a sibling. Its area is the sum of the areas swept by these boundary pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazetile.functions.geometry import surfaces
from gazetile.operators.copies import deduplicate_shapes
from gazetile.operators.grid import GridIndex
from gazetile.operators.overlaps import same_layer_pair_condition
from gazetile.operators.relations import (
    baseline_shift,
    is_overlap_boundary,
    outline_index,
    outline_pieces,
    piece_area,
)
from gazetile.session import materialize

# Composite key of a shape's outline within the coverage of one parent by one layer.
_OUTLINE_KEYS = ("parent_id", "layer", "outline_id")


def _intersection_boundary_pieces(parents: GridIndex, children: GridIndex) -> DataFrame:
    """Return the boundary pieces of each parent-child intersection."""
    pieces = outline_pieces(parents, children, F.lit(True), carried=("layer",))
    return pieces.where(is_overlap_boundary()).select(
        F.col("left_id").alias("parent_id"),
        F.col("right_layer").alias("layer"),
        F.when(F.col("of_left"), F.col("left_id"))
        .otherwise(F.col("right_id"))
        .alias("outline_id"),
        baseline_shift().alias("shift"),
        "start",
        "end",
    )


def _interior_boundary_pieces(children: GridIndex) -> DataFrame:
    """Return boundary pieces whose outer side is covered by a sibling, plus one copy of each duplicated piece."""
    pieces = outline_pieces(children, children, same_layer_pair_condition())
    interior = pieces.where(
        F.col("lies").isin("inside", "against")
        | (F.col("lies") == "along") & ~F.col("of_left")
    )
    outline_id = F.when(F.col("of_left"), F.col("left_id")).otherwise(F.col("right_id"))
    return interior.select(outline_id.alias("outline_id"), "start", "end")


def _union_boundary_pieces(
    boundary_pieces: DataFrame, interior_pieces: DataFrame
) -> DataFrame:
    """Return the intervals of each outline that lie in at least one boundary piece and in no interior piece."""

    def to_sweep_events(
        pieces: DataFrame, boundary_delta: int, interior_delta: int
    ) -> DataFrame:
        events = F.stack(
            F.lit(2),
            "start",
            F.lit(boundary_delta),
            F.lit(interior_delta),
            "end",
            F.lit(-boundary_delta),
            F.lit(-interior_delta),
        )
        return pieces.select(
            *_OUTLINE_KEYS, "shift", events.alias("stop", "bounds", "hides")
        )

    interior_per_parent = interior_pieces.join(
        boundary_pieces.select(*_OUTLINE_KEYS, "shift").distinct(), "outline_id"
    )
    endpoints = (
        to_sweep_events(boundary_pieces, 1, 0)
        .union(to_sweep_events(interior_per_parent, 0, 1))
        .groupBy(*_OUTLINE_KEYS, "shift", "stop.number", "stop.at")
        .agg(
            F.struct(
                F.max("stop.x").alias("x"), F.max("stop.swept").alias("swept")
            ).alias("end"),
            F.sum("bounds").alias("bounds"),
            F.sum("hides").alias("hides"),
        )
    )
    window = Window.partitionBy(*_OUTLINE_KEYS).orderBy("number", "at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_visible = (F.sum("bounds").over(preceding_window) > 0) & (
        F.sum("hides").over(preceding_window) == 0
    )
    return endpoints.withColumns(
        {"start": F.lag("end").over(window), "visible": is_visible}
    ).where(F.col("visible"))


def covered_areas(
    places: DataFrame, parent_layer: str, child_layers: Sequence[str]
) -> DataFrame:
    """Return (parent_id, layer, covered_area): the area of each parent covered by the union of each child layer."""
    shapes = surfaces(places.select("id", "layer", "geom"))
    is_parent = F.col("layer") == parent_layer
    is_child = F.col("layer").isin(*child_layers)
    index = outline_index(
        shapes.where(is_parent).union(
            deduplicate_shapes(shapes.where(is_child), "layer")
        )
    )
    children = index.where(is_child)
    boundary_pieces = materialize(
        _intersection_boundary_pieces(index.where(is_parent), children)
    )
    return (
        _union_boundary_pieces(boundary_pieces, _interior_boundary_pieces(children))
        .groupBy("parent_id", "layer")
        .agg(
            F.greatest(F.sum(piece_area(F.col("shift"))), F.lit(0.0)).alias(
                "covered_area"
            )
        )
    )
