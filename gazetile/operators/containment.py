"""Spatial containment between places, based only on geometry.

A place contains another if no part of the other lies outside it and their interiors intersect. Shared boundaries are
allowed and equal shapes contain each other, so the relation is not a tree. Polygons, lines and points can each be a
parent or a child.

`places` may be rows with a `geom` column or a gazetteer's stored `outlines`. Queries by id also accept that gazetteer's
places table as `places_table`. Bounding boxes are then looked up in that table, and only the rows of `places` near
those boxes are read, regardless of the number of ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetile.functions import evaluate_once
from gazetile.functions.geometry import BOX_COLUMNS, bounding_box, shape_columns
from gazetile.operators.copies import DuplicateGroups
from gazetile.operators.grid import GridIndex, explode_box_cells, box_covers_point
from gazetile.operators.patches import prune_by_boxes
from gazetile.operators.relations import box_contains_box, outline_index, relate
from gazetile.operators.skew import skew_aware_join, estimate_row_bytes
from gazetile.schemas import SHAPE_BBOX_FIELDS
from gazetile.session import materialize, materialize_with_metrics


def containment(
    parents: GridIndex,
    children: GridIndex,
    pair_filter: Column | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Join two outline indexes on containment, returning (parent_id, child_id, mutual).

    `pair_filter` refers to the parent as the left side and defaults to excluding self-pairs. Each `carried` column of
    the indexes is returned twice, prefixed with `parent_` and `child_`.
    """
    pair_filter = (
        F.col("left_id") != F.col("right_id") if pair_filter is None else pair_filter
    )
    pairs = relate(
        parents, children, box_contains_box("left", "right") & pair_filter, carried
    ).where(F.col("left_contains"))
    roles = {"left": "parent", "right": "child"}
    columns = (
        F.col(f"{side}_{name}").alias(f"{roles[side]}_{name}")
        for name in ("id", *carried)
        for side in roles
    )
    return pairs.select(*columns, F.col("right_contains").alias("mutual"))


def find_containment_pairs(
    places: DataFrame,
    carried: Sequence[str] = (),
    parents: Column | None = None,
    children: Column | None = None,
) -> DataFrame:
    """Find all pairs of distinct places where one contains the other. Large duplicate groups are compared only once.

    `parents` and `children` are predicates on the `carried` columns that filter each side of the join.
    """
    duplicates = DuplicateGroups(
        places.select("id", *carried, *shape_columns(places)), *carried
    )
    index = outline_index(duplicates.originals)
    join_sides = (
        index if condition is None else index.where(condition)
        for condition in (parents, children)
    )
    pair_filter = (F.col("left_id") != F.col("right_id")) | (F.col("left_n_copies") > 1)
    pairs = containment(*join_sides, pair_filter, carried)
    return duplicates.restore(pairs, "parent_id", "child_id").where(
        F.col("parent_id") != F.col("child_id")
    )


def get_bounding_boxes(ids: DataFrame, places_table: DataFrame) -> DataFrame:
    """Return the distinct bounding boxes in `places_table` for the places in the `id` column of `ids`."""
    return materialize(
        places_table.join(ids.select("id"), "id", "semi")
        .select(*BOX_COLUMNS)
        .distinct()
    )


def find_containment_candidates(
    places: DataFrame,
    ids: DataFrame,
    inside_asked: bool,
    places_table: DataFrame | None = None,
) -> DataFrame:
    """Prefilter `places` by bounding box against the query places in `ids`, which are flagged as `asked`.

    A candidate's box must lie inside a query box if `inside_asked` is true, and must enclose one otherwise. Boxes are
    deduplicated and matched before any geometry is compared. The result is materialized, so `places` is scanned twice
    in total. For stored outlines, entries far from all query places may be pruned, as they do not affect containment.
    """
    box_cols = next(
        (
            names
            for names in (tuple(SHAPE_BBOX_FIELDS), BOX_COLUMNS)
            if names[0] in places.columns
        ),
        None,
    )
    box_expr = (
        F.struct(*(F.col(col).alias(name) for col, name in zip(box_cols, BOX_COLUMNS)))
        if box_cols
        else bounding_box()
    )
    ids = ids.select("id", F.lit(True).alias("asked")).distinct()
    if places_table is not None:
        places = prune_by_boxes(places, get_bounding_boxes(ids, places_table))

    with_boxes = places.withColumn("box", evaluate_once(box_expr))
    flagged = with_boxes.select("id", "box").join(ids, "id", "left")
    flagged = materialize(flagged.groupBy("box").agg(F.max("asked").alias("asked")))
    all_boxes = flagged.select("box")
    query_boxes = flagged.where(F.col("asked")).select("box")
    outer, inner = (
        (query_boxes, all_boxes) if inside_asked else (all_boxes, query_boxes)
    )
    covers_box = box_covers_point("box.xmin", "box.ymin") & box_covers_point(
        "box.xmax", "box.ymax"
    )
    pairs = GridIndex.of_stored(explode_box_cells(outer.select("box.*"))).probe(
        inner, "box.xmin", "box.ymin", covers_box
    )
    matched = pairs.select(
        "box" if inside_asked else F.struct(*BOX_COLUMNS).alias("box")
    ).distinct()
    matched, metrics = materialize_with_metrics(
        matched, bytes=F.sum(estimate_row_bytes(matched))
    )
    candidates = skew_aware_join(
        with_boxes, matched, "box", "semi", other_bytes=metrics["bytes"] or 0
    ).drop("box")
    return materialize(
        candidates.select("id", *shape_columns(candidates)).join(ids, "id", "left")
    )


def descendants(
    places: DataFrame, ids: DataFrame, places_table: DataFrame | None = None
) -> DataFrame:
    """Return (parent_id, child_id) for every place contained in a place in `ids`. Unknown ids produce no rows."""
    pairs = find_containment_pairs(
        find_containment_candidates(places, ids, True, places_table),
        ["asked"],
        parents=F.col("asked"),
    )
    return pairs.select("parent_id", "child_id")


def ancestors(
    places: DataFrame, ids: DataFrame, places_table: DataFrame | None = None
) -> DataFrame:
    """Return (parent_id, child_id) for every place that contains a place in `ids`."""
    pairs = find_containment_pairs(
        find_containment_candidates(places, ids, False, places_table),
        ["asked"],
        children=F.col("asked"),
    )
    return pairs.select("parent_id", "child_id")


def members(
    places: DataFrame, roots: DataFrame, places_table: DataFrame | None = None
) -> DataFrame:
    """Return (root_id, id) pairing each known place in the `id` column of `roots` with itself and its descendants."""
    known_roots = (
        roots.select("id")
        .distinct()
        .join(places if places_table is None else places_table, "id", "semi")
    )
    return known_roots.select(F.col("id").alias("root_id"), "id").union(
        descendants(places, roots, places_table)
    )
