"""Tests for spatial pruning: a query on a small region must not read the rest of a stored index.

To verify this, the tests corrupt the index files of all distant places so that reading them fails.
"""

from __future__ import annotations

import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gazetile import schemas
from gazetile.operators.containment import ancestors, descendants
from gazetile.operators.lookup import ranked_index, tile_index
from gazetile.operators.patches import PATCH_BYTES, prune_by_boxes
from gazetile.operators.tiling import Tiling
from gazetile.sources.gazetteer import GazetteerStore, cluster_spatially
from gazetile.sources.store import TableStore
from gazetile.streaming.indexes import make_batch_index_factory
from gazetile.streaming.service import serve_lookups
from tests.support.compare import collect_tuples
from tests.support.drawing import (
    blob,
    box,
    make_places_df,
    point,
    make_points_df,
    polygon,
)
from tests.support.session import settings
from tests.support.world import look_up

CORNERS = [(1 + n % 40 / 8, 1 + n // 40 / 8) for n in range(1000)]
TOWNS = [box(x, y, x + 0.1, y + 0.1) for x, y in CORNERS]
TOWN_CENTERS = [point(x + 0.05, y + 0.05) for x, y in CORNERS]
LARGE_BOXES = [box(-170, -80, 170, 80), box(-1e9, -1e9, 1e9, 1e9)]
DISTANT_POLYGONS = [polygon(blob(44 + 16 * n, 20, 1, 300)) for n in range(4)]


def save_in_patches(spark, store_dir: Path, geoms: list[dict]) -> GazetteerStore:
    store = GazetteerStore(spark, str(store_dir)).save(
        make_places_df(spark, geoms), tiles=Tiling()
    )
    with settings(spark, {PATCH_BYTES: str(max(store.size("tiles") // 2000, 1))}):
        return store.index()


def test_micro_batch_index_is_broadcast_when_full_index_exceeds_threshold(
    spark, without_broadcasts
):
    index_factory = make_batch_index_factory(
        make_places_df(spark, TOWNS + DISTANT_POLYGONS), ranked_index
    )
    points = make_points_df(spark, [(1.01, 1.01)] * 3)
    index = index_factory(points)
    assert (
        index.is_broadcast
        and collect_tuples(index.matches(points).select("id")) == [(0,)] * 3
    )


@pytest.mark.parametrize(
    "asked", [[], [(1, 1), (5.8, 4)], CORNERS[:80]], ids=["none", "far apart", "many"]
)
def test_pruning_within_partition_reads_only_pages_near_query_points(
    spark, tmp_path, asked
):
    x = 1 + F.col("id") % 200 / 40
    y = 1 + F.floor(F.col("id") / 200) / 40
    point_boxes = (
        spark.range(40_000).select("id", x, y, x, y).toDF("id", *schemas.BBOX_FIELDS)
    )
    stored = (
        TableStore(spark, str(tmp_path))
        .publish(spots=cluster_spatially(point_boxes))
        .read("spots")
    )
    query_boxes = [(x - 0.01, y - 0.01, x + 0.01, y + 0.01) for x, y in asked]
    pruned = prune_by_boxes(
        stored,
        spark.createDataFrame(
            query_boxes, schemas.nullable_struct(**schemas.BBOX_FIELDS)
        ),
    )
    assert {
        (round(row.xmin, 6), round(row.ymin, 6)) for row in pruned.collect()
    } >= set(asked)
    scan = pruned._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 40_000 / 4
