from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from gazetile.queries import shapes
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    assert_simplified,
    collect_dicts,
    collect_tuples,
)
from tests.support.documents import read_geometry
from tests.support.drawing import multipolygon
from tests.support.jts import contains, intersects
from tests.support.world import find_positions_in_boxes, look_up


def parse_geometries(rows: list[dict]) -> dict[int, dict]:
    return {row["id"]: read_geometry(json.loads(row["geometry"])) for row in rows}


def test_find_invalid_geometry(spark, folder, world, jts):
    actual = collect_tuples(shapes.find_invalid_geometry(spark, folder))
    invalid = [place for place in world.staged.values() if not jts.is_valid(place.geom)]
    assert_rows_equal(
        [row[:3] for row in actual],
        [(p.id, p.layer, len(brute_force.vertices(p.geom))) for p in invalid],
    )
    for place_id, *_, reason, x, y in actual:
        assert (
            reason
            and brute_force.distances(
                brute_force.paths(world.staged[place_id].geom), [(x, y)]
            )
            < 1e-9
        )


def test_repair_places(spark, folder, world, jts):
    actual = collect_dicts(shapes.repair_places(spark, folder))
    expected = []
    repaired = parse_geometries(actual)
    for place_id, place in world.staged.items():
        was_valid = jts.is_valid(place.geom)
        polygons = repaired[place_id]["polygons"]
        assert (
            repaired[place_id] == place.geom
            if was_valid
            else jts.is_valid(repaired[place_id])
        )
        perimeter = jts.read(multipolygon(*polygons)).getLength()
        expected.append(
            (place_id, was_valid, world.area_of(place.geom), perimeter, len(polygons))
        )
    assert_rows_equal([tuple(row.values())[:-1] for row in actual], expected)


def test_simplify_places(spark, folder, world, jts):
    actual = collect_dicts(shapes.simplify_places(spark, folder))
    simplified = parse_geometries(actual)
    expected = []
    for place_id, geom in world.geoms.items():
        assert_simplified(jts, geom, simplified[place_id], 0.1)
        vertex_counts = (
            len(brute_force.vertices(shape)) for shape in (geom, simplified[place_id])
        )
        expected.append((place_id, *vertex_counts, len(brute_force.rings(geom))))
    assert_rows_equal([tuple(row.values())[:-1] for row in actual], expected)
    rings = [ring for geom in world.geoms.values() for ring in brute_force.rings(geom)]
    assert sum(row["n_after"] for row in actual) <= 1.5 * sum(
        max(jts.plainly_simplified_size(r, 0.1), 4) for r in rings
    )


def test_realign_simplified_borders(spark, folder, world, jts):
    simplified = parse_geometries(
        collect_dicts(shapes.realign_simplified_borders(spark, folder))
    )
    retained_vertices = {
        vertex for geom in simplified.values() for vertex in brute_force.vertices(geom)
    }
    for place_id, geom in world.geoms.items():
        assert_simplified(jts, geom, simplified[place_id], shapes.BORDER_TOLERANCE)
        assert (
            set(brute_force.vertices(simplified[place_id]))
            == set(brute_force.vertices(geom)) & retained_vertices
        )
    assert (
        len(retained_vertices)
        < len(
            {
                vertex
                for geom in world.geoms.values()
                for vertex in brute_force.vertices(geom)
            }
        )
        / 2
    )

    jts_geoms = {place_id: jts.read(geom) for place_id, geom in simplified.items()}
    assert all(
        contains(jts.matrix(jts_geoms[parent], jts_geoms[child]))
        for parent, child in world.containment
    )
    for (a, b), matrix in world.matrices.items():
        if (
            world.places[a].layer == world.places[b].layer is not None
            and intersects(matrix)
            and matrix[0] == "F"
        ):
            assert (
                intersects(new_matrix := jts.matrix(jts_geoms[a], jts_geoms[b]))
                and new_matrix[0] == "F"
            )


def test_simplification_drift(spark, folder, world):
    def group_points_by_place(places_by_point: dict) -> dict[int, set]:
        points_by_place = defaultdict(set)
        for point_id, place_ids in places_by_point.items():
            for place_id in place_ids:
                points_by_place[place_id].add(point_id)
        return points_by_place

    actual = collect_dicts(shapes.simplification_drift(spark, folder))
    before = group_points_by_place(world.matches.covered)
    expected = []
    for tolerance in (0.0001, 0.1):
        simplified = parse_geometries(
            [row for row in actual if row["tolerance"] == tolerance]
        )
        after = group_points_by_place(look_up(simplified, world.positions).covered)
        for pid in world.surfaces:
            expected.append(
                (
                    tolerance,
                    pid,
                    len(before[pid]),
                    len(before[pid] - after[pid]),
                    len(after[pid] - before[pid]),
                )
            )
    assert_rows_equal([tuple(row.values())[:-1] for row in actual], expected, n_keys=2)


def test_approx_complexity_quantiles(spark, folder, world):
    actual = collect_tuples(shapes.approx_complexity_quantiles(spark, folder))
    layer_counts = Counter(world.places[place_id].layer for place_id in world.surfaces)
    assert_rows_equal(
        [row[:3] for row in actual],
        [(layer, q, n) for layer, n in layer_counts.items() for q in (0.5, 0.9, 0.99)],
        2,
    )
    for layer, quantile, n_places, n_vertices, area in actual:
        ids, rank_tolerance = (
            world.of_layer(world.surfaces, layer),
            1 + 0.005 * n_places,
        )
        vertex_counts = sorted(
            len(brute_force.vertices(world.geoms[place_id])) for place_id in ids
        )
        for estimate, values in (
            (n_vertices, vertex_counts),
            (area, sorted(world.areas[place_id] for place_id in ids)),
        ):
            min_rank = bisect_left(values, estimate * (1 - 1e-9)) + 1
            max_rank = bisect_right(values, estimate * (1 + 1e-9))
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * n_places
                <= max_rank + rank_tolerance
            )


def test_build_box_index(spark, folder, world):
    assert sorted(collect_tuples(shapes.build_box_index(spark, folder))) == sorted(
        (pid, *box) for pid, box in world.boxes.items()
    )


@pytest.mark.parametrize(
    ("query", "max_points", "last_level"),
    [
        (shapes.start_tiles, 100, -1),
        (shapes.split_tiles_once, 200, 0),
        (shapes.tessellate_places, 100, 50),
    ],
)
def test_tiles(spark, folder, world, query, max_points, last_level):
    assert_rows_equal(
        query(spark, folder), world.tiles(max_points, last_level), n_keys=2
    )


def test_tile_level_progress(spark, folder, world):
    leaf_counts = Counter(tile[2] for tile in world.tiles(100, 50))
    split_counts = Counter(
        len(quad)
        for _, quad in {
            (t[0], t[1][:k]) for t in world.tiles(100, 50) for k in range(t[2])
        }
    )
    assert_rows_equal(
        shapes.tile_level_progress(spark, folder),
        [(k, leaf_counts[k] + split_counts[k], split_counts[k]) for k in range(31)],
    )


def test_compare_tile_limits(spark, folder, world):
    expected = []
    for limit in (50, 100, 200):
        ids, _, levels, vertex_counts, areas, *box_columns = zip(
            *world.tiles(limit, 50)
        )
        n_split = len({place_id for place_id, level in zip(ids, levels) if level})
        n_candidates = sum(
            map(
                len,
                find_positions_in_boxes(
                    dict(enumerate(zip(*box_columns))), world.positions
                ).values(),
            )
        )
        expected.append(
            (
                limit,
                len(ids),
                n_split,
                max(levels),
                sum(vertex_counts),
                n_candidates,
                sum(areas),
            )
        )
    assert_rows_equal(shapes.compare_tile_limits(spark, folder), expected)
