from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce

from gazetile.queries import relations
from tests.support.compare import assert_rows_equal
from tests.support.jts import intersects
from tests.support.world import find_connected_components, layer_rank


def find_intersecting_surfaces(world, layer_filter) -> list[tuple[int, int]]:
    """Return the ordered id pairs of intersecting surfaces whose layers satisfy `layer_filter`."""
    ordered_pairs = (
        pair[::step]
        for pair, matrix in world.matrices.items()
        if intersects(matrix)
        for step in (1, -1)
    )
    return [
        (a, b)
        for a, b in ordered_pairs
        if layer_filter(world.places[a].layer, world.places[b].layer)
        and {a, b} <= world.surfaces.keys()
        and world.surfaces[a].intersects(world.surfaces[b])
    ]


def same_layer(one: str | None, other: str | None) -> bool:
    return one == other and one is not None


def compute_overlaps(world, layer_filter) -> list[tuple[int, int, float]]:
    pairs = find_intersecting_surfaces(world, layer_filter)
    areas = (
        world.jts.intersection(world.surfaces[a], world.surfaces[b]).getArea()
        for a, b in pairs
    )
    return [(*pair, area) for pair, area in zip(pairs, areas) if area > 1e-9]


def test_place_descendants(spark, folder, world):
    requested_ids = world.requested("contains")
    expected = [
        (parent, *world.named(child))
        for parent, child in world.containment
        if parent in requested_ids
    ]
    assert_rows_equal(relations.place_descendants(spark, folder), expected, n_keys=2)


def test_place_ancestors(spark, folder, world):
    expected = [
        (child, *world.named(parent))
        for child in world.requested("within")
        for parent in world.parents[child]
    ]
    assert_rows_equal(relations.place_ancestors(spark, folder), expected, n_keys=2)


def test_containment_pairs(spark, folder, world):
    expected = [
        (
            parent,
            child,
            world.places[parent].layer,
            world.places[child].layer,
            (child, parent) in world.containment,
        )
        for parent, child in world.containment
    ]
    assert_rows_equal(relations.containment_pairs(spark, folder), expected, n_keys=2)


def test_hierarchy_tree(spark, folder, world):
    ranks = {
        place_id: layer_rank(place.layer) for place_id, place in world.places.items()
    }

    def get_path_to_root(place_id: int) -> list[int]:
        candidates = [
            (-ranks[parent], parent)
            for parent in world.parents[place_id]
            if 0 <= ranks[parent] < ranks[place_id]
        ]
        return (
            [place_id, *get_path_to_root(min(candidates)[1])]
            if candidates
            else [place_id]
        )

    paths = [get_path_to_root(place_id) for place_id in world.places]
    descendant_counts = Counter(place_id for path in paths for place_id in path[1:])
    expected = [
        (path[0], [*path, None][1], len(path) - 1, path[-1], descendant_counts[path[0]])
        for path in paths
    ]
    assert_rows_equal(relations.hierarchy_tree(spark, folder), expected)


def test_place_labels(spark, folder, world):
    label_rows = []
    for place_id, place in world.places.items():
        ids = [
            (
                min(world.of_layer(world.parents[place_id], layer), default=None)
                if layer_rank(layer) < layer_rank(place.layer)
                else None
            )
            for layer in ("locality", "region", "country")
        ]
        label_rows.append(
            (
                place_id,
                *ids,
                ", ".join(
                    world.places[pid].name
                    for pid in (place_id, *ids)
                    if pid is not None
                ),
            )
        )
    counts = Counter(row[-1] for row in label_rows)
    assert_rows_equal(
        relations.place_labels(spark, folder),
        [(*row, counts[row[-1]]) for row in label_rows],
    )


def test_equal_shapes(spark, folder, world):
    expected = []
    for place_id, place in world.places.items():
        if duplicate_ids := [
            parent
            for parent in world.parents[place_id]
            if (place_id, parent) in world.containment
        ]:
            has_same_layer_duplicate = bool(world.of_layer(duplicate_ids, place.layer))
            expected.append(
                (
                    place_id,
                    place.layer,
                    min(place_id, *duplicate_ids),
                    len(duplicate_ids) + 1,
                    has_same_layer_duplicate,
                )
            )
    assert_rows_equal(relations.equal_shapes(spark, folder), expected)


def test_same_layer_overlaps(spark, folder, world):
    expected = [
        (a, b, world.places[a].layer, area, area / min(world.areas[a], world.areas[b]))
        for a, b, area in compute_overlaps(world, same_layer)
        if a < b
    ]
    assert_rows_equal(relations.same_layer_overlaps(spark, folder), expected, n_keys=2)


def test_postalcode_crosswalk(spark, folder, world):
    overlaps = compute_overlaps(
        world, lambda *layers: layers == ("postalcode", "locality")
    )
    expected = [
        (a, b, area, area / world.areas[a], area / world.areas[b])
        for a, b, area in overlaps
    ]
    assert_rows_equal(relations.postalcode_crosswalk(spark, folder), expected, n_keys=2)


def test_place_neighbours(spark, folder, world):
    expected = [
        (
            a,
            b,
            world.places[a].layer,
            world.surfaces[a].intersection(world.surfaces[b]).getLength(),
        )
        for a, b in find_intersecting_surfaces(world, same_layer)
        if a < b and world.surfaces[a].touches(world.surfaces[b])
    ]
    assert_rows_equal(relations.place_neighbours(spark, folder), expected, n_keys=2)


def test_region_coverage(spark, folder, world, jts):
    intersecting_surfaces = defaultdict(list)
    contained_counts = Counter()
    expected = []
    for region, child in find_intersecting_surfaces(
        world, lambda one, other: one == "region" and other in ("county", "locality")
    ):
        intersecting_surfaces[region, world.places[child].layer].append(
            world.surfaces[child]
        )
    contained_counts.update(
        (parent, world.places[child].layer) for parent, child in world.containment
    )
    for key in (
        (region, layer)
        for region in world.of_layer(world.surfaces, "region")
        for layer in ("county", "locality")
    ):
        children = intersecting_surfaces[key]
        area = (
            jts.intersection(
                world.surfaces[key[0]], reduce(jts.union, children)
            ).getArea()
            if children
            else 0.0
        )
        expected.append((*key, contained_counts[key], area, area / world.areas[key[0]]))
    assert_rows_equal(relations.region_coverage(spark, folder), expected, n_keys=2)


def test_connected_landmasses(spark, folder, world):
    edges = find_intersecting_surfaces(
        world, lambda *layers: layers == ("county", "county")
    )
    expected = [
        (place_id, min(component), len(component), area)
        for component in find_connected_components(
            world.of_layer(world.surfaces, "county"), edges
        )
        for area in [sum(world.areas[member] for member in component)]
        for place_id in component
    ]
    assert_rows_equal(relations.connected_landmasses(spark, folder), expected)
