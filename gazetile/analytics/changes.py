"""Compare a staged gazetteer with the stored one to review changes before a merge or upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetile.functions.geometry import area
from gazetile.operators.copies import deduplicate_shapes
from gazetile.operators.overlaps import area_index, find_overlaps
from gazetile.operators.relations import outline_index, relate
from gazetile.operators.repair import repair
from gazetile.session import run_concurrently, materialize

_COMPARED_COLUMNS = ("name", "layer", "geom")


def diff_places(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each id's status (only_stored, only_staged, changed or same) and change flags for name, layer and geom.

    Geometries are compared vertex by vertex, so the same ring with a different start vertex counts as changed.
    """
    old = stored.select("id", F.struct(*_COMPARED_COLUMNS).alias("old"))
    new = staged.select("id", F.struct(*_COMPARED_COLUMNS).alias("new"))
    status = (
        F.when(F.isnull("new"), "only_stored")
        .when(F.isnull("old"), "only_staged")
        .when(F.col("old") == F.col("new"), "same")
        .otherwise("changed")
    )
    in_both = F.isnotnull("old") & F.isnotnull("new")
    change_flags = (
        F.when(in_both, ~F.col("old")[name].eqNullSafe(F.col("new")[name])).alias(
            f"{name}_changed"
        )
        for name in _COMPARED_COLUMNS
    )
    return old.join(new, "id", "full").select(
        "id", status.alias("status"), *change_flags
    )


def find_boundary_changes(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return topological equality (`same_ground`) and the area gained and lost for each id whose vertices differ.

    This distinguishes representation changes from actual boundary changes. Staged geometries are measured after repair.
    """
    pairs = stored.select("id", F.col("geom").alias("old")).join(
        staged.select("id", "geom"), "id"
    )
    pairs = materialize(repair(pairs.where(F.col("old") != F.col("geom"))))
    stored_index, staged_index = run_concurrently(
        stored.sparkSession,
        lambda: outline_index(pairs.select("id", F.col("old").alias("geom"))),
        lambda: outline_index(pairs.select("id", "geom")),
    )
    overlaps = relate(
        stored_index, staged_index, F.col("left_id") == F.col("right_id")
    ).withColumnRenamed("left_id", "id")

    def compute_difference_area(area_col: str, is_contained_col: str) -> Column:
        difference = F.greatest(
            F.col(area_col) - F.zeroifnull("overlap_area"), F.lit(0.0)
        )
        return F.when(F.col(is_contained_col), 0.0).otherwise(difference)

    return (
        pairs.select("id", area("old").alias("area_before"), area().alias("area_after"))
        .join(overlaps, "id", "left")
        .select(
            "id",
            (F.col("left_contains") & F.col("right_contains"))
            .eqNullSafe(True)
            .alias("same_ground"),
            "area_before",
            compute_difference_area("area_after", "left_contains").alias("area_gained"),
            compute_difference_area("area_before", "right_contains").alias("area_lost"),
        )
    )


def find_likely_duplicates(
    stored: DataFrame, staged: DataFrame, min_similarity: float
) -> DataFrame:
    """Find staged places with new ids that overlap a stored place in the same layer. Merging by id would keep both.

    Returns id, layer, the best-matching `stored_id`, and their `similarity` (intersection over union).
    """
    staged_index, stored_index = run_concurrently(
        stored.sparkSession,
        lambda: area_index(materialize(repair(staged.join(stored, "id", "anti")))),
        lambda: area_index(
            deduplicate_shapes(stored.select("id", "layer", "geom"), "layer")
        ),
    )
    union_area = F.col("left_area") + F.col("right_area") - F.col("overlap_area")
    best_match_id = F.min(F.struct(-F.col("similarity"), "right_id"))["right_id"]
    return (
        find_overlaps(
            staged_index, stored_index, F.col("left_layer") == F.col("right_layer")
        )
        .withColumn("similarity", F.col("overlap_area") / union_area)
        .where(F.col("similarity") >= min_similarity)
        .groupBy(F.col("left_id").alias("id"), F.col("left_layer").alias("layer"))
        .agg(best_match_id.alias("stored_id"), F.max("similarity").alias("similarity"))
    )
