from __future__ import annotations

from collections import Counter

from gazetile.operators.repair import repair
from gazetile.queries import quality
from tests.support import brute_force, documents
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.documents import typed_or_none
from tests.support.drawing import multipolygon
from tests.support.jts import contains, intersects, within

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def test_diff_gazetteers(spark, folder, world):
    expected = []
    for place_id in world.places.keys() | world.staged.keys():
        old = world.places.get(place_id)
        new = world.staged.get(place_id)
        if old and new:
            change_flags = (
                old.name != new.name,
                old.layer != new.layer,
                old.geom != new.geom,
            )
            expected.append(
                (place_id, "changed" if any(change_flags) else "same", *change_flags)
            )
        else:
            expected.append(
                (place_id, "only_stored" if old else "only_staged", None, None, None)
            )
    assert_rows_equal(quality.diff_gazetteers(spark, folder), expected)


def repair_staged_places(spark, folder) -> dict[int, dict]:
    """Return repaired staged geometries by id. Safe to use for expected values because repair is tested separately."""
    return dict(
        collect_tuples(
            repair(spark.read.parquet(f"{folder}/staged_places.parquet")).select(
                "id", "geom"
            )
        )
    )


def test_measure_boundary_changes(spark, folder, world, jts):
    expected = []
    for place_id, geom in repair_staged_places(spark, folder).items():
        if (
            place_id in world.places
            and world.staged[place_id].geom != world.geoms[place_id]
        ):
            matrix = jts.matrix(jts.read(world.geoms[place_id]), jts.read(geom))
            old, new = (
                jts.read(multipolygon(*shape["polygons"]))
                for shape in (world.geoms[place_id], geom)
            )
            overlap_area = jts.intersection(old, new).getArea()
            topologically_equal = contains(matrix) and within(matrix)
            expected.append(
                (
                    place_id,
                    topologically_equal,
                    old.getArea(),
                    new.getArea() - overlap_area,
                    old.getArea() - overlap_area,
                )
            )
    assert_rows_equal(quality.measure_boundary_changes(spark, folder), expected)


def test_find_staged_duplicates(spark, folder, world, jts):
    expected = []
    for place_id, geom in repair_staged_places(spark, folder).items():
        layer = world.staged[place_id].layer
        staged_shape = jts.read(multipolygon(*geom["polygons"]))
        if place_id in world.places or layer is None:
            continue
        candidates = []
        for stored_id in world.of_layer(world.surfaces, layer):
            if brute_force.boxes_intersect(
                brute_force.bounds(geom), world.boxes[stored_id]
            ):
                overlap_area = jts.intersection(
                    staged_shape, world.surfaces[stored_id]
                ).getArea()
                candidates.append(
                    (
                        overlap_area
                        / (
                            staged_shape.getArea()
                            + world.areas[stored_id]
                            - overlap_area
                        ),
                        -stored_id,
                    )
                )
        iou, negated_id = max(candidates, default=(0, 0))
        expected += [(place_id, layer, -negated_id, iou)] * (iou >= 0.5)
    assert_rows_equal(quality.find_staged_duplicates(spark, folder), expected)


def test_check_integrity(spark, folder, world):
    ids_with_properties = world.table("place_properties").keys()
    expected = [
        (place_id, "no_place" if place_id in ids_with_properties else "no_properties")
        for place_id in ids_with_properties ^ world.places.keys()
    ]
    for place_id in ids_with_properties & world.places.keys():
        properties = documents.parse_json_object(world.blob(place_id))
        if properties is None:
            expected.append((place_id, "bad_blob"))
            continue
        declared_values = (
            typed_or_none(properties.get(name), value_type)
            for name, value_type in (
                ("wof:id", int),
                ("wof:name", str),
                ("wof:placetype", str),
            )
        )
        comparisons = zip(
            ("id", "name", "layer"), declared_values, world.named(place_id)
        )
        expected += [
            (place_id, f"{name}_differs")
            for name, declared, stored in comparisons
            if declared != stored
        ]
    assert_rows_equal(quality.check_integrity(spark, folder), expected, n_keys=2)


def test_property_key_profile(spark, folder, world):
    counts = Counter(
        (place.layer, name, JSON_TYPES.get(type(value), "null"))
        for place in world.places.values()
        for name, value in world.members(place.id).items()
    )
    assert_rows_equal(
        quality.property_key_profile(spark, folder),
        [(*key, n) for key, n in counts.items()],
        n_keys=3,
    )


def test_audit_declared_parents(spark, folder, world):
    def classify_parent(place_id: int, parent_id: int | None) -> str:
        conditions = {
            "undeclared": parent_id is None,
            "self": parent_id == place_id,
            "unknown": parent_id not in world.places,
            "contained": (parent_id, place_id) in world.containment,
            "partial": any(
                intersects(world.matrices.get(pair, "FFFFF"))
                for pair in ((parent_id, place_id), (place_id, parent_id))
            ),
        }
        return next((status for status in conditions if conditions[status]), "apart")

    declared_parents = {
        place_id: world.positive(place_id, "wof:parent_id") for place_id in world.places
    }
    assert_rows_equal(
        quality.audit_declared_parents(spark, folder),
        [(*pair, classify_parent(*pair)) for pair in declared_parents.items()],
    )


def test_audit_reported_geometry(spark, folder, world):
    def classify_area(area: float, reported: float | None) -> str:
        if reported is None or reported == 0 < area:
            return "unreported" if reported is None else "false_zero"
        return "ok" if abs(area - reported) <= 1e-9 + 0.01 * area else "off"

    def classify_label(place_id: int) -> str:
        label_point = [
            typed_or_none(world.members(place_id).get(name), int, float)
            for name in ("lbl:longitude", "lbl:latitude")
        ]
        if None in label_point or place_id not in world.surfaces:
            return "unreported" if None in label_point else "no_surface"
        return (
            "inside"
            if any(
                brute_force.classify_positions(world.geoms[place_id], [label_point])[0][
                    :2
                ]
            )
            else "outside"
        )

    areas = {
        place_id: (area, documents.get_reported_area(world.members(place_id)))
        for place_id, area in world.areas.items()
    }
    expected = [
        (place_id, *area_pair, classify_area(*area_pair), classify_label(place_id))
        for place_id, area_pair in areas.items()
    ]
    assert_rows_equal(quality.audit_reported_geometry(spark, folder), expected)


def test_declared_lineage(spark, folder, world):
    expected = []
    for place_id in world.places:
        chain = [place_id]
        while (
            parent_id := world.positive(chain[-1], "wof:parent_id")
        ) in world.places and parent_id not in chain:
            chain.append(parent_id)
        status = (
            "rooted"
            if parent_id is None
            else "cycle" if parent_id in chain else "dangling"
        )
        expected.append((place_id, status, chain[1:], len(chain) - 1))
    assert_rows_equal(quality.declared_lineage(spark, folder), expected)


def test_resolve_superseded(spark, folder, world):
    features = {
        feature.id: feature
        for feature in reversed(world.features)
        if feature.id is not None
    }
    successors = {
        place_id: documents.first(feature.properties.get("wof:superseded_by"), int)
        for place_id, feature in features.items()
    }
    expected = []
    for place_id in (
        place_id for place_id in features if successors[place_id] is not None
    ):
        chain = [place_id]
        while (
            successor := successors.get(chain[-1])
        ) is not None and successor not in chain:
            chain.append(successor)
        status = (
            "missing"
            if chain[-1] not in features
            else "retired" if features[chain[-1]].retired else "current"
        )
        expected.append(
            (place_id, chain[-1], len(chain) - 1, status)
            if successor is None
            else (place_id, None, None, "cycle")
        )
    assert_rows_equal(quality.resolve_superseded(spark, folder), expected)
