"""Spatial relationships between shapes, computed by joining their outlines on grid cells.

No step needs two complete geometries in the same task:

1. A grid join pairs the overlapping index entries of two shapes. Each entry has a few dozen edges.
2. Each edge intersection produces events on both outlines: the outline enters or leaves the other shape, or starts
   or stops running along it. Path endpoints get a point-in-shape test to initialize and close the count.
3. A running sum of the events along each outline splits it into pieces inside, outside or on the other shape.
4. A single aggregation over the pieces yields containment, adjacency, shared length and shared area.

Entry and exit are evaluated as if the outline were shifted infinitesimally east, and by an even smaller amount north,
so touching vertices need no special cases (Edelsbrunner and Mücke, 1990). All orientation tests are exact.

A join condition selects the pairs. It can reference the columns the shapes were indexed with, and their bounding box
fields west, south, east and north, each prefixed with `left_` or `right_`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gazetile.functions.geometry import BOX_COLUMNS, with_bounding_box
from gazetile.kernels.entries import outline_entries
from gazetile.kernels.events import STEPS, bounded_slices, outline_events
from gazetile.operators.grid import GridIndex, with_cells
from gazetile.operators.shapes import cell_entries
from gazetile.operators.skew import skew_aware_join, repartition_by_keys
from gazetile.schemas import (
    BOOLEAN,
    DOUBLE,
    GEOM,
    INT,
    LONG,
    OUTLINE_ENTRY,
    SHAPE_BBOX_FIELDS,
    XY,
    nullable_struct,
)

# A position on an outline is an edge `number` plus a value `at` that increases along the edge from negative infinity.
_EVENT = nullable_struct(
    of_left=BOOLEAN,
    border=BOOLEAN,
    number=INT,
    at=DOUBLE,
    x=DOUBLE,
    swept=DOUBLE,
    shared_length=DOUBLE,
    lines_meet=LONG,
    **dict.fromkeys(STEPS, LONG),
)


def baseline_shift() -> Column:
    """Return the northward offset from the left shape's baseline to the baseline of the piece's own shape."""
    return F.when(F.col("of_left"), 0.0).otherwise(
        F.col("right_baseline") - F.col("left_baseline")
    )


def piece_area(shift: Column) -> Column:
    """Return a piece's contribution to an enclosed area, relative to the left shape's baseline (Green's theorem)."""
    return (
        F.col("end.swept")
        - F.col("start.swept")
        + shift * (F.col("start.x") - F.col("end.x"))
    )


def box_contains_box(outer: str, inner: str) -> Column:
    """Test whether the `outer` side's bounding box contains the `inner` side's. Each is "left" or "right"."""
    outer_box, inner_box = (
        [F.col(f"{side}_{name}") for name in SHAPE_BBOX_FIELDS]
        for side in (outer, inner)
    )
    return (
        (outer_box[0] <= inner_box[0])
        & (outer_box[1] <= inner_box[1])
        & (inner_box[2] <= outer_box[2])
        & (inner_box[3] <= outer_box[3])
    )


def outline_rows(shapes: DataFrame) -> DataFrame:
    """Build the outline index entries that a gazetteer stores."""
    shapes_with_bbox = with_bounding_box(shapes).withColumnsRenamed(
        dict(zip(BOX_COLUMNS, SHAPE_BBOX_FIELDS))
    )
    return cell_entries(shapes_with_bbox, outline_entries, OUTLINE_ENTRY)


def outline_index(shapes: DataFrame) -> GridIndex:
    """Index rows with an `id`, a valid `geom` and any join condition columns. Stored entries are used as is."""
    if "geom" not in shapes.columns:
        return GridIndex.of_stored(shapes.drop("shape_key"))
    return GridIndex.of_computed(outline_rows(shapes))


class SkewedOutlineIndex(GridIndex):
    """An outline index of many shapes, such as track legs, that may be heavily skewed toward a single cell.

    When used as the left side of a relation, its hot cells are split in every join.
    """


def _prefix_columns(index: GridIndex, side: str) -> DataFrame:
    return index.entries.withColumnsRenamed(
        {name: f"{side}_{name}" for name in index.entries.columns}
    )


def _probe_with(
    finer: GridIndex,
    finer_side: str,
    coarser: GridIndex,
    coarser_side: str,
    condition: Column,
    max_level: Column,
) -> DataFrame:
    probes = _prefix_columns(finer, finer_side)
    corner = (f"{finer_side}_xmin", f"{finer_side}_ymin")
    entries = _prefix_columns(coarser, coarser_side).withColumns(
        {name: F.col(f"{coarser_side}_{name}") for name in ("grid_level", "cell")}
    )
    if isinstance(coarser, SkewedOutlineIndex):
        keyed_probes = with_cells(
            probes, *corner, coarser.level_bytes or [0], max_level
        )
        return skew_aware_join(entries, keyed_probes, "cell", condition=condition).drop(
            "cell"
        )
    return replace(coarser, entries=entries).probe(
        probes, *corner, condition, max_level
    )


def _self_join_entries(index: GridIndex, condition: Column) -> DataFrame:
    """Pair the entries of different shapes in one self-join. Each pair appears once, with the lower id on the left."""
    in_order = F.col("left_id") < F.col("right_id")
    dedup_condition = in_order | (F.col("left_id") > F.col("right_id")) & (
        F.col("left_grid_level") > F.col("right_grid_level")
    )
    pairs = _probe_with(
        index,
        "left",
        index,
        "right",
        condition & dedup_condition,
        F.col("left_grid_level"),
    )
    return pairs.select(
        *(
            F.when(in_order, F.col(f"{side}_{name}"))
            .otherwise(F.col(f"{other_side}_{name}"))
            .alias(f"{side}_{name}")
            for side, other_side in (("left", "right"), ("right", "left"))
            for name in index.entries.columns
        )
    )


def _entry_pairs(
    left: GridIndex, right: GridIndex | None, condition: Column
) -> DataFrame:
    """Join overlapping entries that can produce events. Cells are nested, so the finer entry probes for the coarser."""
    is_candidate = (
        (F.col("left_xmin") <= F.col("right_xmax"))
        & (F.col("right_xmin") <= F.col("left_xmax"))
        & (F.col("left_ymin") <= F.col("right_ymax"))
        & (F.col("right_ymin") <= F.col("left_ymax"))
        & (
            F.col("left_has_outline") & F.col("right_has_outline")
            | F.col("left_has_path_end")
            | F.col("right_has_path_end")
        )
        & condition
    )
    if right is None:
        return _self_join_entries(left, is_candidate)
    left_probe_pairs = _probe_with(
        left, "left", right, "right", is_candidate, F.col("left_grid_level")
    )
    return left_probe_pairs.unionByName(
        _probe_with(
            right, "right", left, "left", is_candidate, F.col("right_grid_level") - 1
        )
    )


def _intersection_events(
    left: GridIndex,
    right: GridIndex | None,
    condition: Column,
    carried: Sequence[str] = (),
) -> DataFrame:
    pair_columns = [
        f"{side}_{name}"
        for side in ("left", "right")
        for name in ("id", "n_edges", "baseline", *carried)
    ]
    pairs = _entry_pairs(left, right, condition).select(
        *pair_columns,
        *(
            F.greatest(f"left_{name}", f"right_{name}").alias(name)
            for name in ("xmin", "ymin")
        ),
        *(
            F.least(f"left_{name}", f"right_{name}").alias(name)
            for name in ("xmax", "ymax")
        ),
        "left_edges",
        "right_edges",
    )

    def find_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(bounded_slices, batches)):
            events = outline_events(batch)
            columns = [
                *batch.select(pair_columns).take(events["pair"].to_numpy()),
                *events.select(_EVENT.names),
            ]
            yield from pa.table(columns, pair_columns + _EVENT.names).to_batches()

    return pairs.mapInArrow(
        find_events, StructType([*pairs.schema[: len(pair_columns)], *_EVENT])
    )


def intersecting_pairs(
    left: GridIndex, right: GridIndex, condition: Column
) -> DataFrame:
    """Return the distinct pairs (left_id, right_id) that intersect and satisfy `condition`."""
    return (
        _intersection_events(left, right, condition)
        .select("left_id", "right_id")
        .distinct()
    )


def outline_pieces(
    left: GridIndex,
    right: GridIndex | None,
    condition: Column,
    carried: Sequence[str] = (),
) -> DataFrame:
    """For every intersecting pair that satisfies `condition`, split each shape's outline by the other shape.

    A piece belongs to the left shape if `of_left`, and to a ring if `border`. It runs from `start` to `end`, each a
    struct (number, at, x, swept). `lies` is its location relative to the other shape: "along" its boundary (both
    surfaces on the same side), "against" its boundary, "inside" its surface, "on_line" or "outside". Outside pieces are
    identified only by their `end`. Two events at the same position produce a piece labeled "nowhere".
    """
    position = ("of_left", "number", "at")
    outline_window = Window.partitionBy("left_id", "right_id").orderBy(*position)
    preceding_rows = outline_window.rowsBetween(Window.unboundedPreceding, -1)
    location = F.coalesce(
        F.when(
            F.lag(F.struct(*position)).over(outline_window) == F.struct(*position),
            "nowhere",
        ),
        *(F.when(F.sum(step).over(preceding_rows) > 0, step) for step in STEPS),
        F.lit("outside"),
    )
    return (
        repartition_by_keys(
            _intersection_events(left, right, condition, carried), "left_id", "right_id"
        )
        .withColumn("end", F.struct("number", "at", "x", "swept"))
        .withColumns({"start": F.lag("end").over(outline_window), "lies": location})
        .drop("number", "at", "x", "swept", *STEPS)
    )


def _contains(is_inner: Column, n_inner_edges: str) -> Column:
    """Test that the inner outline is fully covered, the outer boundary does not enter it, and interiors intersect."""
    location = F.col("lies")
    is_boundary = F.col("border")
    n_edges = F.col("end.number") - F.col("start.number")
    return (
        (
            F.sum(F.when(is_inner & (location != "outside"), n_edges).otherwise(0))
            == F.max(n_inner_edges)
        )
        & ~F.bool_or(
            is_inner & (location == "outside") & (F.col("end.at") > float("-inf"))
        )
        & ~F.bool_or(
            is_boundary & ((location == "against") | ~is_inner & (location == "inside"))
        )
        & F.bool_or(
            (location == "inside")
            | is_boundary & (location == "along")
            | (F.col("lines_meet") > 0)
        )
    )


def is_overlap_boundary() -> Column:
    """Test whether a piece is on the boundary of the area where the two shapes overlap."""
    return F.col("border") & (
        (F.col("lies") == "inside") | (F.col("lies") == "along") & F.col("of_left")
    )


def relate(
    left: GridIndex,
    right: GridIndex | None,
    condition: Column,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per pair of intersecting shapes that satisfies `condition`.

    Columns: left_id, right_id, left_contains, right_contains, surfaces_overlap, overlap_area, shared_length, and both
    shapes' `carried` columns. A contains B if no part of B is outside A and their interiors intersect.

    If `right` is None, `left` is self-joined with the lower id on the left, which shuffles less data. `condition` must
    then be symmetric.
    """
    is_left = F.col("of_left")
    area = F.sum(F.when(is_overlap_boundary(), piece_area(baseline_shift())))
    return (
        outline_pieces(left, right, condition, carried)
        .groupBy(
            *(
                f"{side}_{name}"
                for name in ("id", *carried)
                for side in ("left", "right")
            )
        )
        .agg(
            _contains(~is_left, "right_n_edges").alias("left_contains"),
            _contains(is_left, "left_n_edges").alias("right_contains"),
            F.bool_or(is_overlap_boundary()).alias("surfaces_overlap"),
            F.greatest(area, F.lit(0.0)).alias("overlap_area"),
            F.sum(F.when(is_left, F.col("shared_length")).otherwise(0.0)).alias(
                "shared_length"
            ),
        )
    )


def covered_lengths(segments: DataFrame, shapes: GridIndex) -> DataFrame:
    """Compute the length of each stored line segment (id, ax, ay, bx, by, ...) covered by each shape's surface.

    Returns the segment's columns, `shape_id` and `length` for each overlapping pair. Boundaries count as covered.
    """
    ax, ay, bx, by = map(F.col, ("ax", "ay", "bx", "by"))
    endpoints = F.array(F.struct(ax, ay).cast(XY), F.struct(bx, by).cast(XY))
    line = F.struct(F.lit("LineString"), F.array(), F.array(endpoints), F.array())
    line_index = SkewedOutlineIndex.of_computed(
        outline_rows(segments.select("id", line.cast(GEOM).alias("geom")))
    )
    pieces = outline_pieces(line_index, shapes, F.lit(True))
    covered = pieces.where(
        F.col("of_left") & F.col("lies").isin("inside", "along", "against")
    )

    # `at` is the coordinate on the edge's dominant axis, signed so that it increases along the edge.
    is_x_dominant = F.abs(bx - ax) >= F.abs(by - ay)
    origin = F.when(is_x_dominant, ax).otherwise(ay)
    delta = F.when(is_x_dominant, bx - ax).otherwise(by - ay)

    def to_segment_fraction(position: Column) -> Column:
        fraction = (position["at"] - origin * F.signum(delta)) / F.abs(delta)
        return F.when(position["at"] == float("-inf"), position["number"]).otherwise(
            fraction
        )

    length = (
        to_segment_fraction(F.col("_end")) - to_segment_fraction(F.col("_start"))
    ) * F.hypot(bx - ax, by - ay)
    intervals = covered.select("left_id", "right_id", "start", "end").toDF(
        "id", "shape_id", "_start", "_end"
    )
    return (
        intervals.join(segments, "id")
        .groupBy(*segments.columns, "shape_id")
        .agg(F.sum(length).alias("length"))
    )
