"""Create and incrementally refresh gazetteer extracts. Places are always copied in full, never clipped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetile.functions.geometry import BOX_COLUMNS
from gazetile.operators.containment import ancestors, get_bounding_boxes, members
from gazetile.operators.grid import box_index, box_join
from gazetile.operators.patches import prune_by_boxes
from gazetile.operators.skew import skew_aware_join, with_group_aggregates
from gazetile.operators.tiling import Tiling
from gazetile.plans.maintenance import upsert
from gazetile.session import run_concurrently, materialize
from gazetile.sources.gazetteer import ExtractStore, Gazetteer, GazetteerStore


def _prune_to_roots(source: Gazetteer, roots: DataFrame) -> Gazetteer:
    return source._replace(
        places=prune_by_boxes(source.places, get_bounding_boxes(roots, source.places))
    )


def extract_regions(
    source: Gazetteer,
    roots: DataFrame,
    output: ExtractStore,
    include_all_tables: bool = False,
    outlines: DataFrame | None = None,
) -> ExtractStore:
    """Create an extract for each `id` in `roots`, consisting of the root place and all places it contains.

    Only places are copied by default; `include_all_tables` adds properties and tiles. Pass the `outlines` of a stored
    source to skip reindexing and read only the places near the roots.
    """
    roots = roots.select("id").dropna().distinct()
    if outlines is None:
        membership = members(source.places, roots)
    else:
        membership = members(outlines, roots, source.places)
        source = _prune_to_roots(source, roots)
    return output.save(
        source,
        roots,
        materialize(membership) if include_all_tables else membership,
        include_all_tables,
    )


def extract_packs(
    source: Gazetteer,
    output: ExtractStore,
    layer: str = "country",
    outlines: DataFrame | None = None,
) -> ExtractStore:
    """Create a complete, searchable gazetteer for each place in `layer`."""
    return extract_regions(
        source, source.places.where(F.col("layer") == layer), output, True, outlines
    )


def _members_after(
    store: GazetteerStore,
    roots: DataFrame,
    old_members: DataFrame,
    updated_ids: DataFrame,
) -> DataFrame:
    """Return the (root_id, id) pairs after an update. Only pairs involving `updated_ids` are retested for containment."""
    places = store.places()
    outlines = store.outlines()
    candidate_outlines = skew_aware_join(
        outlines, roots.union(updated_ids), "id", "semi"
    )
    updated_root_members, updated_ancestors = run_concurrently(
        store.spark,
        lambda: members(outlines, roots.join(updated_ids, "id", "semi"), places),
        lambda: ancestors(candidate_outlines, updated_ids, places),
    )
    candidate_pairs = skew_aware_join(old_members, updated_ids, "id", "anti").union(
        updated_ancestors
    )
    return updated_root_members.union(
        skew_aware_join(
            candidate_pairs,
            roots.join(updated_ids, "id", "anti").toDF("root_id"),
            "root_id",
        )
    )


def refresh_extracts(
    store: GazetteerStore,
    extracts: ExtractStore,
    places: DataFrame,
    properties: DataFrame | None = None,
    tiling: Tiling = Tiling(),
) -> ExtractStore:
    """Upsert places into a gazetteer and rewrite the affected extracts.

    The result matches a full rebuild, even if a root's geometry changed or the root was previously missing. An interrupted
    refresh can be rerun with the same places. The `changes` table lists each (root_id, id) present before or after the
    refresh, with its `outcome` (added, removed, replaced or kept) and whether its extract was `rewritten`.
    """
    updated_ids, old_members, _ = run_concurrently(
        store.spark,
        lambda: materialize(places.select("id")),
        lambda: materialize(extracts.places().select("root_id", "id")),
        lambda: upsert(store, places, properties, tiling),
    )
    new_members = _members_after(
        store, extracts.read("roots"), old_members, updated_ids
    )

    pairs = old_members.withColumn("was", F.lit(True)).join(
        new_members.withColumn("is", F.lit(True)), old_members.columns, "full"
    )
    outcome = (
        F.when(F.isnull("was"), "added")
        .when(F.isnull("is"), "removed")
        .when(F.col("revised"), "replaced")
    )
    flagged = skew_aware_join(
        pairs, updated_ids.withColumn("revised", F.lit(True)), "id", "left"
    )
    classified = flagged.select(
        "root_id", "id", outcome.otherwise("kept").alias("outcome")
    )
    changes = materialize(
        with_group_aggregates(
            classified, "root_id", rewritten=F.bool_or(F.col("outcome") != "kept")
        )
    )

    affected = changes.where(F.col("rewritten"))
    root_ids = affected.select(F.col("root_id").alias("id")).distinct()
    members_to_write = affected.where(F.col("outcome") != "removed").select(
        "root_id", "id"
    )
    return extracts.rewrite(
        _prune_to_roots(store.load(), root_ids),
        root_ids,
        members_to_write,
        changes=changes,
    )


def extract_around_points(
    source: Gazetteer, points: DataFrame, output: GazetteerStore
) -> GazetteerStore:
    """Extract the places whose bounding box contains any of `points`, which is sufficient to look up those points.

    Coordinates and bounding boxes are deduplicated first to avoid a many-to-many join explosion.
    """
    place_boxes = source.places.select("id", F.struct(*BOX_COLUMNS).alias("box"))
    index = box_index(place_boxes.select("box").distinct().select("box.*"))
    matched_boxes = box_join(points.select("lon", "lat").distinct(), index).select(
        F.struct(*BOX_COLUMNS).alias("box")
    )
    matched_ids = skew_aware_join(
        place_boxes, materialize(matched_boxes.distinct()), "box", "semi"
    ).select("id")
    return output.save(*source.joined(materialize(matched_ids), "semi"))
