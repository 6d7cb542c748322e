"""Derive parents and labels from geometry, and resolve the parent and successor chains declared in the sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetile.functions import properties
from gazetile.functions.layers import LAYERS, layer_rank
from gazetile.operators.containment import containment
from gazetile.operators.copies import DuplicateGroups
from gazetile.operators.features import (
    is_feature_file,
    read_property_columns,
    with_document,
)
from gazetile.operators.graphs import resolve_chain_ends, resolve_lineages
from gazetile.operators.relations import outline_index
from gazetile.operators.skew import (
    skew_aware_join,
    repartition_if_small,
    with_group_aggregates,
)
from gazetile.session import materialize

LABEL_LAYERS = ("locality", "region", "country")


def _aggregate_containing_places(
    places: DataFrame, parent_layers: Sequence[str], **aggregates: Column
) -> DataFrame:
    """For each id, aggregate over the containing places in coarser layers, restricted to `parent_layers`."""
    ranked = places.select("id", "layer", layer_rank().alias("rank"), "geom").where(
        F.col("rank") >= 0
    )
    duplicates = DuplicateGroups(ranked, "layer")
    index = outline_index(duplicates.originals)
    is_coarser = F.col("left_rank") < F.col("right_rank")
    aggregated = (
        containment(
            index.where(F.col("layer").isin(*parent_layers)),
            index,
            is_coarser,
            ["rank"],
        )
        .groupBy(F.col("child_id").alias("id"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return places.select("id").join(duplicates.restore(aggregated, "id"), "id", "left")


def build_hierarchy_tree(places: DataFrame) -> DataFrame:
    """Assign each place a parent: the containing place in the nearest coarser layer, with ties broken by lowest id.

    Returns id, parent_id, depth, root_id and n_descendants. Places in unknown layers have no parent or children.
    """
    nearest_parent = F.min(F.struct(-F.col("parent_rank"), "parent_id"))["parent_id"]
    lineages = resolve_lineages(
        _aggregate_containing_places(places, LAYERS, parent_id=nearest_parent)
    )
    descendant_counts = (
        lineages.select(F.explode("lineage").alias("id"))
        .groupBy("id")
        .agg(F.count("*").alias("n_descendants"))
    )
    return lineages.join(descendant_counts, "id", "left").select(
        "id",
        F.get("lineage", 0).alias("parent_id"),
        F.size("lineage").alias("depth"),
        F.coalesce(F.try_element_at("lineage", F.lit(-1)), "id").alias("root_id"),
        F.zeroifnull("n_descendants").alias("n_descendants"),
    )


def build_place_labels(places: DataFrame) -> DataFrame:
    """Build each place's label from its name and the names of its containing locality, region and country.

    `n_same_label` counts the places sharing a label, so a value above 1 means the label is ambiguous.
    """
    min_parent_ids = {
        f"{layer}_id": F.min(
            F.when(F.col("parent_rank") == LAYERS.index(layer), F.col("parent_id"))
        )
        for layer in LABEL_LAYERS
    }
    enriched = _aggregate_containing_places(
        places, LABEL_LAYERS, **min_parent_ids
    ).join(places.select("id", "name"), "id")
    for layer in LABEL_LAYERS:
        names = (
            places.where(F.col("layer") == layer)
            .select("id", "name")
            .toDF(f"{layer}_id", f"{layer}_name")
        )
        enriched = skew_aware_join(enriched, names, f"{layer}_id", "left")
    label = F.concat_ws(", ", "name", *(f"{layer}_name" for layer in LABEL_LAYERS))
    return with_group_aggregates(
        enriched.select("id", *min_parent_ids, label.alias("label")),
        "label",
        n_same_label=F.count("*"),
    )


def with_declared_parent(places: DataFrame, stored_properties: DataFrame) -> DataFrame:
    """Add the `parent_id` declared in each place's properties, or null if there is none."""
    return places.join(
        read_property_columns(
            stored_properties, parent_id=properties.declared_parent()
        ),
        "id",
        "left",
    )


def build_declared_lineage(
    places: DataFrame, stored_properties: DataFrame
) -> DataFrame:
    """Return each place's declared ancestors: id, status (rooted, dangling or cycle), lineage and depth."""
    lineages = resolve_lineages(
        with_declared_parent(places.select("id"), stored_properties)
    )
    return lineages.select("id", "status", "lineage", F.size("lineage").alias("depth"))


def resolve_superseded(files: DataFrame) -> DataFrame:
    """Resolve each superseded id to its final successor. Returns id, final_id, hops and status.

    Files are deduplicated by id, keeping the first by path even if it is retired. The status is current, retired or
    missing depending on the final id's file, or cycle if the successor chain loops.
    """
    record = F.struct(
        "path",
        properties.successor().alias("next"),
        properties.is_retired().alias("retired"),
    )
    records = materialize(
        with_document(repartition_if_small(files.where(is_feature_file())))
        .groupBy(properties.place_id().alias("id"))
        .agg(F.min(record).alias("first"))
        .where(F.col("id").isNotNull())
        .select("id", "first.next", "first.retired")
    )
    chain_ends = resolve_chain_ends(
        records.where(F.col("next").isNotNull())
    ).withColumnRenamed("end_id", "final_id")
    status = (
        F.when(F.isnull("final_id"), "cycle")
        .when(F.isnull("retired"), "missing")
        .when(F.col("retired"), "retired")
        .otherwise("current")
    )
    joined = skew_aware_join(
        chain_ends,
        records.select(F.col("id").alias("final_id"), "retired"),
        "final_id",
        "left",
    )
    return joined.select(
        "id", "final_id", F.col("hops").cast("int"), status.alias("status")
    )
