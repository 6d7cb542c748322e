from __future__ import annotations

import random
from functools import reduce
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from gazetile.functions.geometry import with_bounding_box
from gazetile.operators.containment import (
    find_containment_pairs,
    ancestors,
    find_containment_candidates,
    descendants,
    members,
)
from gazetile.operators.coverage import covered_areas
from gazetile.operators.overlaps import (
    find_landmasses,
    find_neighbours,
    find_same_layer_overlaps,
)
from gazetile.operators.relations import covered_lengths, outline_index, relate
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.drawing import (
    DONUT,
    SQUARE,
    U_SHAPE,
    blob,
    box,
    box_ring,
    geometry,
    line,
    scale_and_translate,
    multipolygon,
    path,
    make_places_df,
    point,
    polygon,
    random_lines,
    random_polygons,
    ring,
)
from tests.support.jts import contains, intersects, within

MIXED_COLLECTION = geometry(
    "GeometryCollection", [[box_ring(0, 0, 2, 2)]], [path(1, 1, 6, 1)], path(9, 9)
)

CASES = {
    "itself redrawn": (SQUARE, polygon(ring(8, 8, 8, 0, 4, 0, 0, 0, 0, 8)), True),
    "with a hole": (SQUARE, DONUT, True),
    "in a corner": (SQUARE, box(0, 0, 2, 2), True),
    "inner point": (SQUARE, point(1, 1), True),
    "line from the border inward": (SQUARE, line(0, 0, 4, 0, 4, 4), True),
    "straddling": (SQUARE, box(6, 6, 10, 10), False),
    "point on the border": (SQUARE, point(0, 4), False),
    "line on the border": (SQUARE, line(0, 0, 8, 0), False),
    "across a bay": (U_SHAPE, box(1, 5, 7, 6), False),
    "over a hole": (DONUT, box(1, 1, 7, 7), False),
    "filling a hole": (DONUT, box(2, 2, 6, 6), False),
    "one piece in a hole": (
        DONUT,
        multipolygon([box_ring(0, 0, 1, 1)], [box_ring(3, 3, 4, 4)]),
        False,
    ),
    "a hair outside": (
        polygon(ring(0, 0, 3, 0, 3, 1)),
        polygon(ring(1, 0, 2, 0, 1.5, 0.5000000000000001)),
        False,
    ),
    "part of a line": (line(0, 0, 4, 4, 8, 4), line(6, 4, 4, 4, 1, 1), True),
    "point on a line": (line(0, 0, 4, 4), point(1, 1), True),
    "end of a line": (line(0, 0, 4, 4), point(4, 4), False),
    "equal points": (point(1, 1), point(1, 1), True),
    "equal collections": (MIXED_COLLECTION, MIXED_COLLECTION, True),
    "line from surface onto line": (MIXED_COLLECTION, line(0, 1, 5, 1), True),
    "line beyond both": (MIXED_COLLECTION, line(0, 1, 7, 1), False),
}


def test_containment_cases(spark):
    index = outline_index(
        make_places_df(spark, [geom for case in CASES.values() for geom in case[:2]])
    )
    related = relate(
        index, index, F.expr("left_id % 2 = 0 AND right_id = left_id + 1")
    ).where("left_contains")
    actual = {
        list(CASES)[left_id // 2]
        for (left_id,) in collect_tuples(related.select("left_id"))
    }
    assert actual == {name for name, case in CASES.items() if case[2]}


def random_surfaces(
    jts, seed: int, count: int, placement: tuple = (1, 0, 0)
) -> list[dict]:
    rng = random.Random(seed)
    single_ring = []
    multi_ring = []
    while len(multi_ring) < count // 2:
        geom = scale_and_translate(random_polygons(rng), *placement)
        if jts.is_valid(geom):
            (
                single_ring
                if [len(rings) for rings in geom["polygons"]] == [1]
                else multi_ring
            ).append(geom)
    return single_ring[: count // 2] + multi_ring


def assert_relations_match_jts(spark, jts, geoms):
    jts_geoms = [jts.read(geom) for geom in geoms]
    expected = []
    for a, b in combinations(range(len(geoms)), 2):
        matrix = jts.matrix(jts_geoms[a], jts_geoms[b])
        shared_area = (
            jts.intersection(jts_geoms[a], jts_geoms[b]).getArea()
            if matrix[0] == "2"
            else 0.0
        )
        expected += [
            (a, b, contains(matrix), within(matrix), matrix[0] == "2", shared_area)
        ] * intersects(matrix)
    index = outline_index(make_places_df(spark, geoms))
    assert_rows_equal(
        relate(index, index, F.expr("left_id < right_id")).drop("shared_length"),
        expected,
        n_keys=2,
    )


def test_relations_match_jts_for_mixed_lattice_geometries(spark, jts, either_join):
    rng = random.Random(4)
    polygons = random_surfaces(jts, 4, 80)
    lines = [
        line(*(v[axis] for v in random_lines(rng)["lines"][0] for axis in "xy"))
        for _ in range(30)
    ]
    points = [point(rng.randint(0, 6), rng.randint(0, 6)) for _ in range(15)]
    assert_relations_match_jts(spark, jts, polygons + polygons[-20:] + lines + points)


def test_relations_match_jts_for_complex_polygons_of_varying_size(spark, jts):
    rng = random.Random(5)
    sizes = [(3, 4000), (1, 900), (1, 700)] + [(0.2, 150)] * 20 + [(0.02, 12)] * 60
    geoms = [
        polygon(blob(rng.uniform(-2, 2), rng.uniform(30, 32), *size, seed=k))
        for k, size in enumerate(sizes)
    ]
    assert_relations_match_jts(
        spark,
        jts,
        [
            *geoms,
            geoms[1],
            polygon(box_ring(-50, 0, 50, 60), geoms[2]["polygons"][0][0]),
        ],
    )


def test_containment_queries_by_place_id(spark):
    places = make_places_df(
        spark, [SQUARE, box(1, 1, 4, 4), point(2, 2), box(20, 20, 21, 21), SQUARE]
    )
    ids = spark.createDataFrame([(1,), (1,), (None,), (99,), (3,)], "id bigint")
    assert collect_tuples(descendants(places, ids)) == [(1, 2)]
    assert sorted(collect_tuples(ancestors(places, ids))) == [(0, 1), (4, 1)]
    assert sorted(collect_tuples(members(places, ids))) == [(1, 1), (1, 2), (3, 3)]
    assert sorted(collect_tuples(find_containment_pairs(places).where("mutual"))) == [
        (0, 4, True),
        (4, 0, True),
    ]
    assert descendants(places, ids.where("id = 99")).isEmpty()


@pytest.mark.parametrize("boxed", [False, True])
def test_containment_candidates_exclude_places_between_distant_targets(spark, boxed):
    towns = [box(0, 0, 2, 2), box(50, 50, 52, 52)]
    between = [box(k, k, k + 2, k + 2) for k in range(1, 50)]
    places = make_places_df(
        spark, [*towns, point(1, 0.5), box(49, 49, 60, 60), *between]
    )
    places = with_bounding_box(places) if boxed else places
    ids = spark.range(2)
    assert sorted(
        collect_tuples(
            find_containment_candidates(places, ids, inside_asked=True).select("id")
        )
    ) == [(0,), (1,), (2,)]
    assert sorted(
        collect_tuples(
            find_containment_candidates(places, ids, inside_asked=False).select("id")
        )
    ) == [(0,), (1,), (3,)]


def test_geometry_deduplication_preserves_all_pairs(spark, either_join):
    places = make_places_df(
        spark,
        [polygon(blob(0, 0, 1, 500))] * 300
        + [box(-2, -2, 2, 2)]
        + [polygon(blob(0, 0, 1, 500))],
    )
    assert sorted(
        collect_tuples(find_containment_pairs(places).groupBy("mutual").count())
    ) == [(False, 301), (True, 301 * 300)]
    actual = find_same_layer_overlaps(places).select("id_a", "id_b", "share")
    assert_rows_equal(
        actual, ((a, b, 1) for a, b in combinations(range(302), 2)), n_keys=2
    )


def test_neighbours_touch_without_overlapping(spark):
    geoms = [
        DONUT,
        box(2, 2, 6, 6),
        box(8, 1, 9, 4),
        box(8, 8, 9, 9),
        box(8, 1, 9, 4),
        box(7.999, 5, 9, 6),
        box(-1, 0, 0, 8),
    ]
    actual = find_neighbours(
        make_places_df(spark, geoms, ["county"] * 6 + ["region"])
    ).drop("layer")
    assert sorted(collect_tuples(actual)) == [
        (0, 1, 16),
        (0, 2, 3),
        (0, 3, 0),
        (0, 4, 3),
    ]


def test_find_landmasses_handles_long_chains_and_duplicate_geometries(
    spark, many_partitions
):
    chain = [box(k, k, k + 1, k + 1) for k in range(60)]
    duplicates = [box(100, 0, 101, 1)] * 3000
    actual = (
        find_landmasses(
            make_places_df(
                spark, [*chain, *duplicates, box(-9, -9, -8, -8), point(0, 0)]
            )
        )
        .drop("id")
        .distinct()
    )
    assert sorted(collect_tuples(actual)) == [
        (0, 60, 60),
        (60, 3000, 3000),
        (3060, 1, 1),
    ]


@pytest.mark.parametrize(
    "placement", [(1, 0, 0), (0.1, -41.3, 0.7)], ids=["lattice", "decimal"]
)
def test_covered_areas_do_not_double_count_overlaps(spark, jts, placement):
    parents = random_surfaces(jts, 6, 10, placement)
    children = random_surfaces(jts, 7, 24, placement)
    layers = [f"layer {k % 8}" for k in range(len(children))]
    places = make_places_df(
        spark, parents + children * 2, ["region"] * len(parents) + layers * 2
    )
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(covered_areas(places, "region", sorted(set(layers))))
    }
    for k in range(8):
        union = reduce(jts.union, map(jts.read, children[k::8]))
        for parent_id, parent in enumerate(parents):
            expected = jts.intersection(jts.read(parent), union).getArea()
            assert actual.get((parent_id, layers[k]), 0) == pytest.approx(
                expected, abs=1e-9
            )


def test_covered_lengths_for_segments_crossing_touching_or_overlapping_boundaries(
    spark, jts, either_join
):
    rng = random.Random(11)
    geoms = [DONUT, U_SHAPE, *random_surfaces(jts, 12, 12, (1, 0, 0))]
    endpoints = [
        tuple(float(rng.randint(-1, 9)) for _ in range(4)) for _ in range(150)
    ] + [(0.0, 2.0, 8.0, 2.0)] * 100
    segment_rows = [
        (segment_id, *xy) for segment_id, xy in enumerate(endpoints) if xy[:2] != xy[2:]
    ]
    segments = spark.createDataFrame(segment_rows, ["id", "ax", "ay", "bx", "by"])
    boundaries = [brute_force.edges(brute_force.rings(geom)) for geom in geoms]
    expected = (
        (row[0], shape_id, brute_force.covered_length(boundary, row[1:3], row[3:]))
        for row in collect_tuples(segments)
        for shape_id, boundary in enumerate(boundaries)
    )
    actual = covered_lengths(
        segments, outline_index(make_places_df(spark, geoms).select("id", "geom"))
    )
    assert_rows_equal(
        actual.select("id", "shape_id", "length"),
        (row for row in expected if row[2]),
        n_keys=2,
    )
