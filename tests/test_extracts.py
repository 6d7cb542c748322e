from __future__ import annotations

import pytest

from gazetile import schemas
from gazetile.operators.tiling import Tiling
from gazetile.plans.extracts import extract_regions, refresh_extracts
from gazetile.sources.gazetteer import ExtractStore, GazetteerStore, open_gazetteer
from tests.support.compare import collect_tuples
from tests.support.drawing import BOW_TIE, SQUARE, box, make_places_df, point


def test_refresh_rewrites_only_changed_extracts_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    root_geoms = [SQUARE, box(10, 0, 18, 8), box(20, 0, 28, 8)]
    places = make_places_df(
        spark,
        [*root_geoms, box(1, 1, 2, 2), point(11, 1), point(17, 7), box(21, 1, 22, 2)],
    )
    store = GazetteerStore(spark, f"{tmp_path}/gazetteer").save(
        places, tiles=Tiling(), indexed=True
    )
    root_ids = spark.createDataFrame([(0,), (1,), (2,), (2,), (9,), (None,)], "id long")
    output = extract_regions(
        store.load(),
        root_ids,
        ExtractStore(spark, f"{tmp_path}/extracts"),
        True,
        store.outlines(),
    )
    unchanged_files = sorted(tmp_path.glob("extracts/*/*/root_id=2/*"))

    # Move place 3 to another root, shrink root 1, and insert place 8 (which needs repair) and root 9.
    updates = {
        3: box(11, 2, 12, 3),
        1: box(10, 0, 14, 4),
        8: BOW_TIE,
        9: box(16, 6, 19, 9),
    }
    updates = spark.createDataFrame(
        [(place_id, "new", None, geom) for place_id, geom in updates.items()],
        schemas.INPUT_SCHEMAS["places"],
    )
    with monkeypatch.context() as patched, pytest.raises(
        TypeError, match="not callable"
    ):
        patched.setattr("gazetile.plans.extracts._members_after", None)
        refresh_extracts(store, output, updates)
    output = refresh_extracts(
        GazetteerStore(spark, store.root), ExtractStore(spark, output.root), updates
    )

    expected = {
        0: {0: "kept", 3: "removed", 8: "added"},
        1: {1: "replaced", 3: "added", 4: "kept", 5: "removed"},
        2: {2: "kept", 6: "kept"},
        9: {9: "added", 5: "added"},
    }
    changes = [
        (root_id, place_id, outcome, root_id != 2)
        for root_id, outcomes in expected.items()
        for place_id, outcome in outcomes.items()
    ]
    assert sorted(collect_tuples(output.read("changes"))) == sorted(changes)
    assert (
        unchanged_files
        and sorted(tmp_path.glob("extracts/*/*/root_id=2/*")) == unchanged_files
    )
    expected_members = sorted(row[:2] for row in changes if row[2] != "removed")
    assert (
        sorted(collect_tuples(output.places().select("root_id", "id")))
        == expected_members
    )
    extract = open_gazetteer(spark, f"{output.root}#1")
    assert sorted(collect_tuples(extract.places.select("id", "name"))) == [
        (1, "new"),
        (3, "new"),
        (4, "place 4"),
    ]
    assert sorted(collect_tuples(extract.tiles.select("place_id", "xmax"))) == [
        (1, 14),
        (3, 12),
    ]


def test_extracts_sharing_files_can_be_opened_and_rewritten_independently(
    spark, tmp_path
):
    n_roots = 300
    geoms = [
        geom
        for n in range(n_roots)
        for geom in (box(n / 2, 0, n / 2 + 0.25, 1), point(n / 2 + 0.125, 0.5))
    ]
    store = GazetteerStore(spark, f"{tmp_path}/gazetteer").save(
        make_places_df(spark, geoms), tiles=Tiling()
    )
    members = spark.range(2 * n_roots).selectExpr("id - id % 2 AS root_id", "id")
    root_ids = spark.range(0, 2 * n_roots, 2)
    output = ExtractStore(spark, f"{tmp_path}/extracts").save(
        store.load(), root_ids, members, complete=True
    )
    file_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("extracts/places/**/*.parquet")
    }
    assert 0 < len(file_mtimes) <= 16

    ExtractStore(spark, output.root).rewrite(
        store.load(), spark.range(4, 5), members.where("id = 4")
    )
    rewritten, unchanged, unknown = (
        open_gazetteer(spark, f"{output.root}#{root_id}") for root_id in (4, 6, 7)
    )
    assert [
        sorted(collect_tuples(extract.places.select("id")))
        for extract in (rewritten, unchanged, unknown)
    ] == [[(4,)], [(6,), (7,)], []]
    assert [
        collect_tuples(extract.tiles.select("place_id"))
        for extract in (rewritten, unchanged)
    ] == [[(4,)], [(6,)]]
    assert [table.columns for table in unchanged] == [
        table.columns for table in store.load()
    ]
    assert {path: path.stat().st_mtime_ns for path in file_mtimes} == file_mtimes
