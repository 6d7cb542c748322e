from __future__ import annotations

import json
from collections import Counter

import pytest

from gazetile.operators.repair import repair
from gazetile.queries import builds
from tests.support import brute_force, documents
from tests.support.compare import (
    assert_rows_equal,
    assert_simplified,
    collect_dicts,
    collect_tuples,
)
from tests.support.jts import contains
from tests.support.world import find_positions_in_boxes


def n_vertices(geom: dict) -> int:
    return len(brute_force.vertices(geom))


def expected_release_sources(world) -> dict[int, tuple]:
    """Map each place id in a release to its source bundle and feature file."""
    return {
        place_id: (bundle, f)
        for bundle in reversed(world.bundle_lines)
        for place_id, f in world.bundle_places(bundle).items()
    }


def test_build_gazetteer(spark, folder, world):
    actual = collect_tuples(builds.build_gazetteer(spark, folder))
    expected = [
        (f.id, f.name, f.layer, *[world.area_of(f.geom)] * 2)
        for f in documents.deduplicate_features(world.features).values()
    ]
    assert_rows_equal([(*row[:4], row[5]) for row in actual], expected)
    for *_, area, n_tiles, _, max_complexity in actual:
        assert (
            n_tiles > 0 and max_complexity <= 100
            if area
            else (n_tiles, max_complexity) == (0, None)
        )


def test_build_simplified_stepwise(spark, folder, world, jts):
    actual = collect_dicts(builds.build_simplified_stepwise(spark, folder))
    deduplicated = documents.deduplicate_features(world.features)
    expected = [
        (f.id, f.name, f.layer, world.area_of(f.geom)) for f in deduplicated.values()
    ]
    assert_rows_equal([tuple(row.values())[:4] for row in actual], expected)
    for row in actual:
        original = deduplicated[row["id"]].geom
        simplified = documents.read_geometry(json.loads(row["geometry"]))
        assert jts.is_valid(simplified) and row["n_vertices"] == n_vertices(simplified)
        assert [row["area"], row["tiled_area"]] == pytest.approx(
            [world.area_of(simplified)] * 2
        )
        if jts.is_valid(original):
            assert_simplified(jts, original, simplified, 0.1)


def test_import_feature_files(spark, folder, world):
    expected = [
        (
            f.id,
            f.name,
            f.layer,
            f.path,
            f.geom["kind"],
            n_vertices(f.geom),
            *brute_force.bounds(f.geom),
            len(f.properties),
        )
        for f in documents.deduplicate_features(world.features).values()
    ]
    assert sorted(collect_tuples(builds.import_feature_files(spark, folder))) == sorted(
        expected
    )


def test_append_feature_files(spark, folder, world):
    existing_rows = [
        (
            *world.named(place_id),
            n_vertices(geom),
            None,
            place_id in world.table("place_properties"),
        )
        for place_id, geom in world.geoms.items()
    ]
    new_features = [
        f
        for f in documents.deduplicate_features(world.features).values()
        if f.id not in world.places
    ]
    appended_rows = [
        (f.id, f.name, f.layer, n_vertices(f.geom), f.path, True) for f in new_features
    ]
    assert_rows_equal(
        builds.append_feature_files(spark, folder), existing_rows + appended_rows
    )


def test_build_release(spark, folder, world, jts):
    actual = collect_tuples(builds.build_release(spark, folder))
    sources = expected_release_sources(world)
    assert_rows_equal(
        [row[:5] for row in actual],
        [(f.id, f.name, f.layer, bundle, f.large) for bundle, f in sources.values()],
    )
    for place_id, *_, is_large, area, tiled_area in actual:
        geom = sources[place_id][1].geom
        assert area == pytest.approx(
            world.area_of(geom),
            abs=0.0002 * jts.read(geom).getLength() * is_large + 1e-12,
        )
        assert tiled_area == pytest.approx(area)


def test_resume_release(spark, folder, world):
    actual = collect_tuples(builds.resume_release(spark, folder))
    merged_counts = Counter(
        bundle for bundle, _ in expected_release_sources(world).values()
    )
    assert_rows_equal(
        [row[:3] for row in actual],
        [
            (b, len(world.bundle_places(b)), merged_counts[b])
            for b in world.bundle_lines
        ],
    )
    assert {row[3] for row in actual} == {True, False}


def test_merge_gazetteers(spark, folder, world):
    main_rows = [
        (
            *world.named(place_id),
            "main",
            place_id in world.staged,
            world.blob(place_id),
            world.areas[place_id],
        )
        for place_id in world.places
    ]
    external_rows = [
        (
            place_id,
            place.name,
            place.layer,
            "external",
            False,
            world.blob(place_id, "staged_properties"),
            world.area_of(place.geom),
        )
        for place_id, place in world.staged.items()
        if place_id not in world.places
    ]
    assert_rows_equal(builds.merge_gazetteers(spark, folder), main_rows + external_rows)


def test_upsert_places(spark, folder, world):
    expected = {
        place_id: (
            *world.named(place_id),
            "kept",
            world.blob(place_id),
            world.areas[place_id],
            world.areas[place_id],
        )
        for place_id in world.places
    }
    for place_id, place in world.staged.items():
        outcome = "replaced" if place_id in expected else "inserted"
        area = world.area_of(place.geom)
        expected[place_id] = (
            place_id,
            place.name,
            place.layer,
            outcome,
            world.blob(place_id, "staged_properties"),
            area,
            area,
        )
    assert_rows_equal(builds.upsert_places(spark, folder), expected.values())


def test_export_jsonl(spark, folder, world):
    actual = collect_tuples(builds.export_jsonl(spark, folder))
    assert_rows_equal(
        [row[:-1] for row in actual],
        [
            (*world.named(place_id), geom["kind"], n_vertices(geom))
            for place_id, geom in world.geoms.items()
        ],
    )
    for place_id, name, layer, *_, line in actual:
        feature = json.loads(line)
        properties = {"wof:id": place_id, "wof:placetype": layer, "wof:name": name}
        assert documents.read_geometry(feature.pop("geometry")) == world.geoms[place_id]
        assert feature == {
            "id": place_id,
            "type": "Feature",
            "properties": properties,
        } and line.splitlines() == [line]


def test_extract_regions(spark, folder, world):
    roots = world.requested("extract")
    pairs = [pair for pair in world.containment if pair[0] in roots] + [
        (root, root) for root in roots
    ]
    expected = [
        (root, *world.named(place_id), n_vertices(world.geoms[place_id]))
        for root, place_id in pairs
    ]
    assert_rows_equal(builds.extract_regions(spark, folder), expected, n_keys=2)


def test_extract_country_packs(spark, folder, world):
    roots = world.of_layer(world.places, "country")
    pairs = [pair for pair in world.containment if pair[0] in roots] + [
        (root, root) for root in roots
    ]
    expected = [
        (
            root,
            *world.named(place_id),
            place_id in world.table("place_properties"),
            world.areas[place_id],
        )
        for root, place_id in pairs
    ]
    assert_rows_equal(builds.extract_country_packs(spark, folder), expected, n_keys=2)


def test_extract_around_points(spark, folder, world):
    matched_ids = [
        place_id
        for place_id, matches in find_positions_in_boxes(
            world.boxes, world.positions
        ).items()
        if matches
    ]
    assert_rows_equal(
        builds.extract_around_points(spark, folder),
        [
            (*world.named(place_id), n_vertices(world.geoms[place_id]))
            for place_id in matched_ids
        ],
    )


def test_refresh_extracts(spark, folder, world, jts):
    staged = collect_dicts(
        repair(spark.read.parquet(f"{folder}/staged_places.parquet"))
    )
    geoms = world.geoms | {row["id"]: row["geom"] for row in staged}
    places = world.places | world.staged
    shapes, bboxes = (
        {place_id: convert(geom) for place_id, geom in geoms.items()}
        for convert in (jts.read, brute_force.bounds)
    )
    expected = []
    for root in {
        r.place_id
        for r in world.table("place_requests").values()
        if r.command == "extract"
    } & geoms.keys():
        old_ids = {root} & world.places.keys() | {
            child for parent, child in world.containment if parent == root
        }
        candidate_ids = (
            place_id
            for place_id, bbox in bboxes.items()
            if brute_force.boxes_intersect(bbox, bboxes[root])
        )
        new_ids = {root} | {
            place_id
            for place_id in candidate_ids
            if contains(jts.matrix(shapes[root], shapes[place_id]))
        }
        rewritten = old_ids != new_ids or bool(new_ids & world.staged.keys())
        expected += [
            (root, place_id, "removed", None, None, None, rewritten)
            for place_id in old_ids - new_ids
        ]
        for place_id in new_ids:
            outcome = (
                "added"
                if place_id not in old_ids
                else "replaced" if place_id in world.staged else "kept"
            )
            attributes = (
                places[place_id].name,
                places[place_id].layer,
                shapes[place_id].getArea(),
            )
            expected.append((root, place_id, outcome, *attributes, rewritten))
    assert_rows_equal(builds.refresh_extracts(spark, folder), expected, n_keys=2)
