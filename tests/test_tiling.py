from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gazetile.functions.geometry import BOX_COLUMNS, area
from gazetile.operators.tiling import (
    Tiling,
    level_progress,
    create_root_tiles,
    split_level,
    tessellate,
)
from gazetile.session import materialize
from tests.support.compare import assert_rows_equal, collect_dicts, collect_tuples
from tests.support.drawing import (
    DONUT,
    U_SHAPE,
    blob,
    box_ring,
    geometry,
    line,
    scale_and_translate,
    multipolygon,
    path,
    make_places_df,
    point,
    polygon,
    random_polygons,
    ring,
)
from tests.support.world import jts_tiles

ARCHIPELAGO = multipolygon(
    [blob(10, 20, 5, 900), blob(10.5, 20, 1, 150, seed=1)],
    [blob(30, 25, 2, 300, seed=2)],
)


def summarize_tiles(tiles):
    return tiles.select("place_id", "quad", "level", "complexity", area(), *BOX_COLUMNS)


def test_root_tiles_are_created_only_for_polygons(spark):
    collection = geometry(
        "GeometryCollection", DONUT["polygons"], [path(-5, -5, 20, 20)]
    )
    root_tiles = create_root_tiles(
        make_places_df(spark, [collection, line(0, 0, 1, 1), point(1, 1)])
    )
    assert collect_tuples(summarize_tiles(root_tiles)) == [
        (0, "", 0, 10, 48, 0, 0, 8, 8)
    ]


@pytest.mark.parametrize(
    ("shape", "expected"),
    [
        (
            polygon(ring(0, 0, 8, 0, 8, 4, 4, 4, 4, 8, 0, 8)),
            {"0": 16, "1": 16, "2": 16},
        ),
        (
            polygon(ring(0, 0, 8, 0, 8, 4, 4, 4, 4, 6, 6, 6, 6, 8, 0, 8)),
            {"0": 16, "1": 16, "2": 16, "3": 4},
        ),
        (U_SHAPE, {"0": 12, "1": 12, "2": 8, "3": 8}),
        (
            polygon(box_ring(0, 0, 8, 8), box_ring(1, 1, 2, 2)),
            {"0": 15, "1": 16, "2": 16, "3": 16},
        ),
    ],
)
def test_split_drops_only_zero_area_quadrants(spark, shape, expected):
    tiles = split_level(
        create_root_tiles(make_places_df(spark, [shape])), level=0, max_points=5
    )
    assert dict(collect_tuples(tiles.select("quad", area()))) == expected


def test_tile_at_max_points_is_not_split(spark):
    places = make_places_df(spark, [DONUT])
    assert [Tiling(max_points=limit)(places).count() for limit in (10, 9)] == [1, 4]


def test_splits_through_vertices_and_touching_rings_match_jts(spark, jts):
    rng = random.Random(2)
    geoms = [
        geom
        for geom in (random_polygons(rng) for _ in range(2500))
        if jts.is_valid(geom)
    ]
    tiles = materialize(
        split_level(
            create_root_tiles(make_places_df(spark, geoms)), level=0, max_points=3
        )
    )
    expected = [
        (n, *tile)
        for n, geom in enumerate(geoms)
        for tile in jts_tiles(jts, jts.read(geom), 3, last_level=0)
    ]
    assert_rows_equal(summarize_tiles(tiles), expected, n_keys=2)
    assert all(jts.is_valid(row["geom"]) for row in collect_dicts(tiles))


def test_splits_within_rounding_error_of_vertices_produce_valid_tiles(spark, jts):
    rng = random.Random(3)
    geoms = [
        geom
        for geom in (
            scale_and_translate(random_polygons(rng), 0.1, -41.3, 0.7)
            for _ in range(2500)
        )
        if jts.is_valid(geom)
    ]
    tiles = materialize(
        tessellate(
            create_root_tiles(make_places_df(spark, geoms)), max_points=4, last_level=1
        )
    )
    assert_rows_equal(
        tiles.groupBy("place_id").agg(F.sum(area())),
        ((n, jts.read(g).getArea()) for n, g in enumerate(geoms)),
    )
    assert all(jts.is_valid(row["geom"]) for row in collect_dicts(tiles))


def test_single_pass_matches_level_by_level_and_repartitioned_tiling(spark):
    root_tiles = level_tiles = create_root_tiles(
        make_places_df(spark, [ARCHIPELAGO, DONUT])
    )
    for level in range(4):
        level_tiles = materialize(split_level(level_tiles, level, 40))
    expected = collect_tuples(
        summarize_tiles(tessellate(root_tiles, 40, last_level=50))
    )
    assert max(tile[3] for tile in expected) <= 40
    assert_rows_equal(
        summarize_tiles(level_tiles),
        collect_tuples(summarize_tiles(tessellate(root_tiles, 40, last_level=3))),
        n_keys=2,
    )
    assert_rows_equal(
        summarize_tiles(tessellate(level_tiles, 40, last_level=50)), expected, n_keys=2
    )
    assert_rows_equal(
        summarize_tiles(tessellate(root_tiles, 40, last_level=50, points_per_task=500)),
        expected,
        n_keys=2,
    )


def test_last_level_is_inclusive_and_may_leave_tiles_above_max_points(spark):
    tiles = Tiling(max_points=20, last_level=0)(
        make_places_df(spark, [polygon(blob(0, 0, 1, 400)), DONUT])
    )
    assert sorted(collect_tuples(level_progress(tiles, 20, last_level=2))) == [
        (0, 2, 1),
        (1, 4, 4),
        (2, 0, 0),
    ]


def test_rejects_max_points_below_rectangle_point_count():
    with pytest.raises(ValueError, match="never end"):
        Tiling(max_points=4)
