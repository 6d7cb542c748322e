from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from gazetile.functions.geometry import area
from gazetile.kernels import rings
from gazetile.kernels.arrays import polygons_array
from gazetile.kernels.mending import mend
from gazetile.operators.repair import find_invalid, repair
from tests.support import brute_force
from tests.support.compare import collect_dicts
from tests.support.drawing import (
    BOW_TIE,
    DONUT,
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

SPIKE = polygon(ring(0, 0, 4, 0, 4, 4, 6, 6, 4, 4, 0, 4))

# Each case is (invalid geometry, reason, repaired geometry type, repaired polygon count, repaired area).
INVALID_GEOMETRY_CASES = [
    (BOW_TIE, "ring crosses itself", "MultiPolygon", 2, 8),
    (SPIKE, "spike or retraced edge", "Polygon", 1, 16),
    (
        multipolygon([box_ring(0, 0, 4, 4)], [box_ring(2, 2, 6, 6)]),
        "rings cross",
        "MultiPolygon",
        2,
        24,
    ),
    (
        multipolygon([box_ring(0, 0, 4, 4)], [box_ring(4, 0, 8, 4)]),
        "rings share an edge",
        "MultiPolygon",
        1,
        32,
    ),
    (
        multipolygon([box_ring(0, 0, 8, 8)], [box_ring(2, 2, 4, 4)]),
        "nested polygons",
        "MultiPolygon",
        1,
        60,
    ),
    (
        polygon(box_ring(0, 0, 2, 2), box_ring(4, 4, 5, 5)),
        "hole outside its polygon",
        "MultiPolygon",
        2,
        5,
    ),
    (
        polygon(ring(0, 0, 4, 0, 3, 2, 5, 2, 4, 0, 8, 0, 8, 8, 0, 8)),
        "ring touches itself",
        "Polygon",
        1,
        62,
    ),
    (
        polygon(box_ring(0, 0, 4, 4), ring(0, 2, 4, 2, 2, 3)),
        "rings cross or split the interior",
        "MultiPolygon",
        2,
        14,
    ),
    (polygon(ring(0, 0, 2, 2, 2, 2)), "collapsed ring", "LineString", 0, 0),
    (polygon(ring(1, 1, 1, 1, 1, 1)), "collapsed ring", "Point", 0, 0),
]

VALID_GEOMETRIES = [
    DONUT,
    polygon(ring(0, 0, 0, 4, 0, 4, 4, 4, 4, 0)),
    polygon(box_ring(0, 0, 4, 4), ring(2, 0, 3, 1, 1, 1)),
    multipolygon(DONUT["polygons"][0], [box_ring(3, 3, 5, 5)]),
    multipolygon([box_ring(0, 0, 1, 1)], [box_ring(1, 1, 2, 2)]),
    line(0, 0, 2, 2, 2, 0, 0, 2),
    point(1, 1),
]


def test_find_invalid_reports_reasons(spark):
    actual = collect_dicts(
        find_invalid(
            make_places_df(
                spark, [case[0] for case in INVALID_GEOMETRY_CASES] + VALID_GEOMETRIES
            )
        )
    )
    assert {row["id"]: row["reason"] for row in actual} == {
        place_id: case[1] for place_id, case in enumerate(INVALID_GEOMETRY_CASES)
    }


def test_repair_preserves_even_odd_area(spark):
    repaired = (
        repair(make_places_df(spark, [case[0] for case in INVALID_GEOMETRY_CASES]))
        .withColumn("area", area())
        .orderBy("id")
    )
    actual = [
        (row["geom"]["kind"], len(row["geom"]["polygons"]), row["area"])
        for row in collect_dicts(repaired)
    ]
    assert actual == [case[2:] for case in INVALID_GEOMETRY_CASES]


def test_repair_leaves_valid_geometries_unchanged(spark):
    actual = collect_dicts(
        repair(make_places_df(spark, VALID_GEOMETRIES)).orderBy("id")
    )
    assert [(row["geom"], row["was_valid"]) for row in actual] == [
        (geom, True) for geom in VALID_GEOMETRIES
    ]


def test_repair_preserves_lines_and_points_in_collections(spark):
    collection = geometry(
        "GeometryCollection", BOW_TIE["polygons"], [path(0, 0, 9, 9)], path(7, 7)
    )
    (repaired,) = (
        row["geom"]
        for row in collect_dicts(repair(make_places_df(spark, [collection])))
    )
    assert {**repaired, "polygons": collection["polygons"]} == collection


@pytest.mark.parametrize(
    "placement", [(1, 0, 0), (0.1, -41.3, 0.7)], ids=["lattice", "decimal"]
)
def test_repair_of_random_polygons_matches_jts_and_even_odd_rule(spark, jts, placement):
    rng = random.Random(1)
    geoms = [scale_and_translate(random_polygons(rng), *placement) for _ in range(1500)]
    repaired = repair(make_places_df(spark, geoms))
    for row in collect_dicts(repaired.withColumn("area", area())):
        assert row["was_valid"] == jts.is_valid(geoms[row["id"]])
        assert jts.is_valid(row["geom"])
        assert row["area"] == pytest.approx(
            brute_force.even_odd_area(geoms[row["id"]]), abs=1e-9
        )
    assert find_invalid(repaired).isEmpty()


def test_repair_of_long_jagged_boundary_stays_within_memory_limit(jts):
    boundary = np.linspace(0, 10, 60_000) + 0.01j * np.random.default_rng(0).random(
        60_000
    )
    spiked_ring = np.append(boundary, [10 + 5j, 12 + 7j, 10 + 5j, 5j, boundary[0]])
    tracemalloc.start()
    repaired = mend(polygons_array([[[spiked_ring]]]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    (polygons,) = repaired.field("polygons").to_pylist()
    assert (
        peak_bytes < 200 << 20
        and len(polygons[0][0]) == 60_003
        and jts.is_valid(multipolygon(*polygons))
    )


def test_repair_rounds_only_geometries_that_do_not_converge(monkeypatch):
    monkeypatch.setattr(rings, "_EXACT_PASSES", 1)
    bow_tie_ring, spiked_ring = (
        np.array([complex(*xy) / 3 for xy in brute_force.vertices(geom)])
        for geom in (BOW_TIE, SPIKE)
    )
    repaired_batch = mend(
        polygons_array([[[bow_tie_ring]], [[spiked_ring]]])
    ).to_pylist()
    assert [row["rounded"] for row in repaired_batch] == [True, False]
    assert repaired_batch[1:] == mend(polygons_array([[[spiked_ring]]])).to_pylist()
