from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from gazetile.functions.coordinates import parse_decimal, wrap_longitude
from gazetile.functions.geometry import with_bounding_box
from gazetile.operators import lookup
from gazetile.operators.edges import COVERED, IN_INTERIOR, STRICTLY_INSIDE
from gazetile.operators.grid import box_index, box_join
from gazetile.operators.nearest import nearest_shapes
from gazetile.operators.tiling import Tiling, create_root_tiles, split_level, tessellate
from gazetile.session import materialize
from gazetile.sources.gazetteer import GazetteerStore
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.drawing import (
    DONUT,
    SQUARE,
    blob,
    box,
    box_ring,
    line,
    scale_and_translate,
    multipolygon,
    path,
    make_places_df,
    point,
    make_points_df,
    polygon,
    random_lines,
    random_polygons,
    ring,
)
from tests.support.world import find_positions_in_boxes, look_up

INVALID_POSITIONS = [
    (None, 1),
    (1, None),
    (math.nan, 1),
    (1, math.inf),
    (-math.inf, math.nan),
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_lookup_matches_brute_force(spark, geoms, positions):
    index = lookup.place_index(make_places_df(spark, geoms))
    located = materialize(
        index.locate(make_points_df(spark, positions + INVALID_POSITIONS))
    )
    reference = look_up(dict(enumerate(geoms)), dict(enumerate(positions)))
    for predicate, matches in (
        (COVERED, reference.covered),
        (STRICTLY_INSIDE, reference.inside),
        (IN_INTERIOR, reference.interior),
    ):
        expected = [
            (point_id, place_id)
            for point_id, place_ids in matches.items()
            for place_id in place_ids
        ]
        assert_rows_equal(
            located.where(predicate).select("point_id", "id"), expected, n_keys=2
        )


@pytest.mark.parametrize(
    "placement", [(1, -3, -3), (0.1, -41.3, 0.7), (0.1, -0.2, -0.3)]
)
def test_lookup_on_and_near_edges_of_valid_and_invalid_geometries(spark, placement):
    rng, (scale, dx, dy) = random.Random(8), placement
    geoms = (
        [random_polygons(rng) for _ in range(80)]
        + [random_lines(rng) for _ in range(20)]
        + [point(2, 2)]
    )
    positions = [
        (round(x / 2 * scale + dx, 6), round(y / 2 * scale + dy, 6))
        for x in range(14)
        for y in range(14)
    ]
    assert_lookup_matches_brute_force(
        spark, [scale_and_translate(geom, *placement) for geom in geoms], positions
    )


def test_lookup_with_complex_geometries_and_skewed_points(spark, either_join):
    rng = random.Random(9)
    coast = multipolygon(
        [blob(0, 0, 20, 5000), blob(1, 1, 3, 800, seed=1)],
        [blob(170, 60, 0.001, 500, seed=2)],
    )
    near_coast = [
        (x + rng.gauss(0, 1e-4), y)
        for x, y in rng.sample(brute_force.vertices(coast), 400)
    ]
    on_grid_lines = [
        (rng.randint(-160, 160) / 8, rng.randint(-20, 20)) for _ in range(400)
    ]
    positions = (
        near_coast
        + on_grid_lines
        + rng.sample(brute_force.vertices(coast), 200)
        + [(5.0, 5.0)] * 500
    )
    assert_lookup_matches_brute_force(
        spark, [coast, SQUARE, box(-1e9, -1e9, 1e9, 1e9)], [*positions, (1e300, -1e300)]
    )


def test_scan_matches_indexed_lookup(spark):
    places = with_bounding_box(
        make_places_df(spark, [DONUT, line(0, 1, 4, 1, 4, 4), point(1, 2)])
    )
    positions = [(1, 1), (4, 1), (1, 2), (0, 1), (2, 4), (4, 4), (9, 9)]
    expected = [(1, 1, 0), (1, 1, 1), (1, 2, 0), (1, 2, 2), (4, 1, 0), (4, 1, 1)]
    indexed = lookup.place_index(places).matches(
        make_points_df(spark, positions), IN_INTERIOR
    )
    for matches in (
        indexed,
        *(
            lookup.scan_positions(places, positions, use_boxes=use_boxes)
            for use_boxes in (False, True)
        ),
    ):
        assert sorted(collect_tuples(matches.select("lon", "lat", "id"))) == expected


def test_tile_seams_do_not_drop_or_duplicate_matches(spark):
    places = make_places_df(spark, [DONUT])
    points = make_points_df(spark, [(4, 1), (4, 0), (4, 4), (1, 1)])
    tiles = Tiling(max_points=9)(places)
    assert sorted(
        collect_tuples(
            lookup.tile_index(tiles, places).matches(points).select("point_id")
        )
    ) == [(0,), (1,), (3,)]
    assert collect_tuples(
        lookup.find_seam_misses(points, places, tiles).select("point_id")
    ) == [(0,)]


def test_reverse_geocode_lists_places_in_layer_order_for_every_point(
    spark, either_join
):
    places = make_places_df(
        spark, [SQUARE] * 5, ["locality", "country", "moonbase", None, "country"]
    )
    geocoded = lookup.reverse_geocode(
        make_points_df(spark, [(1, 1), (0, 0), *INVALID_POSITIONS]),
        lookup.ranked_index(places),
    )
    expected = [
        (0, 5, [2, 3, 1, 4, 0], ["moonbase", "", "country", "country", "locality"])
    ]
    expected += [(point_id, 0, [], []) for point_id in range(1, 7)]
    assert_rows_equal(
        geocoded.select("point_id", "n_places", "places.id", "places.placetype"),
        expected,
    )


def test_weighted_index_counts_duplicate_geometries_without_indexing_each(spark):
    places = make_places_df(
        spark,
        [SQUARE] * 2000 + [DONUT] * 3,
        ["region", "county"] * 1000 + ["country"] * 3,
    )
    index = lookup.weighted_index(places)
    result = lookup.most_specific_place(
        make_points_df(spark, [(1, 1), (4, 4), (9, 9)]), index
    )
    assert index.entries.select("id").distinct().count() == 5
    assert_rows_equal(
        result.select("point_id", "n_places", "id"),
        [(0, 2003, 1), (1, 2000, 1), (2, 0, None)],
    )


def test_lookup_handles_empty_index_or_empty_points(spark):
    empty_index = lookup.ranked_index(make_places_df(spark, [point(1, 1)]))
    points = make_points_df(spark, [(1, 1)])
    assert collect_tuples(lookup.reverse_geocode(points, empty_index)) == [
        (0, 1, 1, 0, [])
    ]
    assert (
        lookup.place_index(make_places_df(spark, [SQUARE]))
        .matches(points.where("false"))
        .isEmpty()
    )


def test_box_join_includes_boundary_points_for_all_box_sizes(spark, either_join):
    rng = random.Random(10)
    sizes = [0, 1e-7, 0.01, 0.125, 1, 8, 500]
    boxes = [
        (x, y, x + rng.choice(sizes), y + rng.choice(sizes))
        for x in range(-3, 3)
        for y in range(-3, 3)
    ]
    positions = [
        (bbox[i], bbox[j]) for bbox in boxes for i in (0, 2) for j in (1, 3)
    ] + [(0.0, 0.0)] * 200
    index = box_index(
        with_bounding_box(make_places_df(spark, [line(*bbox) for bbox in boxes])).drop(
            "geom"
        )
    )
    expected = [
        (point_id, box_id)
        for box_id, point_ids in find_positions_in_boxes(
            dict(enumerate(boxes)), dict(enumerate(positions))
        ).items()
        for point_id in point_ids
    ]
    assert_rows_equal(
        box_join(make_points_df(spark, positions + INVALID_POSITIONS), index).select(
            "point_id", "id"
        ),
        expected,
        2,
    )


def test_lookup_plan_is_jvm_only_broadcast_hash_join_with_one_shuffle(spark):
    plan = get_executed_plan(
        lookup.place_index(make_places_df(spark, [DONUT])).matches(
            make_points_df(spark, [(1, 1)])
        )
    )
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1
    assert not any(
        operator in plan for operator in ("NestedLoop", "Cartesian", "Python", "Arrow")
    )


def test_index_over_broadcast_threshold_uses_salted_sort_merge_join(
    spark, without_broadcasts
):
    index = lookup.place_index(make_places_df(spark, [polygon(blob(0, 0, 1, 500))]))
    plan = get_executed_plan(index.matches(make_points_df(spark, [(0.1, 0.1)] * 500)))
    assert not index.is_broadcast and "SortMergeJoin" in plan and "_lane" in plan


def test_edge_hits_are_aggregated_without_shuffle_for_large_index(
    spark, without_broadcasts
):
    index = lookup.ranked_index(
        make_places_df(spark, [polygon(blob(0, 0, 1, 500)), box(-90, -90, 90, 90)])
    )
    plan = get_executed_plan(
        lookup.reverse_geocode(make_points_df(spark, [(0.1, 0.1)] * 500), index)
    )
    local_aggregates = re.findall(
        r"functions=\[bit_.*\n.*functions=\[partial_bit_", plan
    )
    assert (
        len(local_aggregates)
        == plan.count("partial_bit_xor")
        == len(index.parts())
        == 2
    )
    assert plan.count("SortMergeJoin") == 1


def test_nearest_shapes_measures_distance_to_boundary_line_or_point(spark, either_join):
    places = make_places_df(
        spark, [point(11, 4), DONUT, line(20, 0, 20, 9), polygon(blob(50, 0, 5, 3000))]
    )
    result = nearest_shapes(
        make_points_df(spark, [(3, 4), (9.5, 4), (19, 10), (14, 4), (55, 0)]),
        places,
        reach=2,
    )
    blob_distance = brute_force.distances([blob(50, 0, 5, 3000)], [(55, 0)])[0]
    assert_rows_equal(
        result, [(0, 1, 1), (1, 0, 1.5), (2, 2, math.sqrt(2)), (4, 3, blob_distance)]
    )


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    valid_cases = {
        "1.5": 1.5,
        "-.5": -0.5,
        "+5.": 5,
        "1E-2": 0.01,
        "-00041.10": -41.1,
        "1" + "0" * 300: 1e300,
    }
    invalid_cases = [
        None,
        "",
        " 1.5",
        "1.5\n",
        "1,5",
        "1.5d",
        "NaN",
        "Infinity",
        "1e999",
        ".",
        "1e",
        "0x10",
        "١",
        "1" * 9999 + "x",
    ]
    df = spark.createDataFrame(
        [(text,) for text in [*valid_cases, *invalid_cases]], "text string"
    )
    assert dict(collect_tuples(df.select("text", parse_decimal(F.col("text"))))) == {
        **valid_cases,
        **dict.fromkeys(invalid_cases),
    }


def test_longitudes_wrap_by_smallest_multiple_of_360(spark):
    expected = {
        180: 180,
        -180: -180,
        181: -179,
        540: 180,
        -540: -180,
        725.5: 5.5,
        -360: 0,
        0.1: 0.1,
    }
    points = make_points_df(spark, [(lon, 0) for lon in expected])
    assert (
        dict(collect_tuples(points.select("lon", wrap_longitude(F.col("lon")))))
        == expected
    )


def test_stored_tile_index_matches_seam_points_once_per_place(spark, jts, tmp_path):
    rng = random.Random(21)
    geoms = [
        geom
        for geom in (random_polygons(rng, 8) for _ in range(300))
        if jts.is_valid(geom)
    ]
    geoms += [
        polygon(ring(0, 0, 8, 0, 8, 4, 4, 4, 4, 8, 0, 8)),
        multipolygon([box_ring(0, 4, 4, 8)], [box_ring(4, 0, 8, 4)]),
    ]
    positions = [(x / 2, y / 2) for x in range(-1, 18) for y in range(-1, 18)]
    split_tiles = materialize(
        split_level(create_root_tiles(make_places_df(spark, geoms)), 0, 3)
    )
    store = (
        GazetteerStore(spark, str(tmp_path))
        .update(tiles=tessellate(split_tiles, 4, last_level=2))
        .index_tiles()
    )

    matches = lookup.tile_index(store.tile_cells()).matches(
        make_points_df(spark, positions)
    )
    covered = look_up(dict(enumerate(geoms)), dict(enumerate(positions))).covered
    plan = matches._jdf.queryExecution().optimizedPlan().toString()
    assert (
        plan.count("Aggregate") == 1
        and plan.count("LogicalRDD") == 1
        and "parquet" in plan
    )
    assert_rows_equal(
        matches.select("point_id", "id"),
        [
            (point_id, place_id)
            for point_id, place_ids in covered.items()
            for place_id in place_ids
        ],
        n_keys=2,
    )
