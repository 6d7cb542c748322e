"""Tests for the command-line interface. All feature files are synthetic test data."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pytest

from gazetile import cli
from gazetile.sources.gazetteer import open_gazetteer
from gazetile.sources.store import TableStore
from tests.support.compare import collect_tuples
from tests.support.documents import feature_text
from tests.support.drawing import make_points_df

BOW_TIE = {"type": "Polygon", "coordinates": [[[0, 0], [4, 4], [4, 0], [0, 4], [0, 0]]]}

INPUT_FILES = {
    "data/1/0 1%.geojson": feature_text(1, "Squareton"),
    "data/2.geojson": feature_text(2, "Bow", shape=BOW_TIE),
    "data/3.geojson": feature_text(3, "Flat", size=1, geom__area=0),
    "data/4.geojson": "{",
    "meta/5.json": feature_text(5),
}


@pytest.fixture
def delivery(tmp_path) -> str:
    for path, content in INPUT_FILES.items():
        file = tmp_path / "delivery" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(content)
    return str(tmp_path / "delivery")


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command on the test gazetteer and returns its result rows, if any."""
    monkeypatch.setenv(cli.LOCATION_ENV_VAR, str(tmp_path / "gazetteer"))
    run_ids = count()

    def run_command(*args) -> list[tuple] | None:
        result_path = tmp_path / f"result-{next(run_ids)}"
        cli.main(["--save", str(result_path), *map(str, args)])
        return (
            sorted(collect_tuples(spark.read.parquet(str(result_path))), key=repr)
            if result_path.exists()
            else None
        )

    return run_command


def test_unknown_command_lists_available_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["frobnicate"])
    stderr = capsys.readouterr().err
    assert all(name in stderr for name in cli.COMMANDS)


def test_builds_and_queries_gazetteer_step_by_step(spark, run, delivery, tmp_path):
    run("create")
    assert run("import", f"{delivery}/data/2.geojson") == []
    assert run("import", delivery) == [
        ("data/2.geojson", "id_taken"),
        ("data/4.geojson", "bad_json"),
    ]
    assert run("repair") == [(2,)]
    run("simplify", 0.1, "--keep-borders")
    run("start-tiles")
    run("split-tiles", 0, "--max-points", 7)
    assert run("tile", "--max-points", 7) == [(0, 3, 1), (1, 4, 0)]
    run("compact")
    assert run(
        "sql", "SELECT id, path FROM places WHERE id < :n", "--parameters", '{"n": 3}'
    ) == [
        (1, "data/1/0 1%.geojson"),
        (2, "2.geojson"),
    ]
    matches = [(row[0], row[3]) for row in run("lookup", 2, 2)]
    assert matches == [("indexed", 1), ("scan", 1), ("tiled", 1), ("tiled", 2)]
    assert run("lookup", -2.5, 2, "--method", "indexed") == []
    assert [row[1:3] for row in run("descendants", 1)] == [(2, "Bow"), (3, "Flat")]
    assert run("ancestors", 2) == [(1, 2, "Squareton", "locality")]


def test_outputs_feed_downstream_commands(spark, run, delivery, tmp_path):
    assert run("json", f"{delivery}/data/2.geojson", '$.properties."wof:name"') == [
        ("2.geojson", '"Bow"')
    ]
    assert run("validate", delivery, tmp_path / "checked") == [
        ("accepted", 3),
        ("bad_json", 1),
    ]
    assert run("drop-zero-area", delivery, tmp_path / "trimmed") == [
        ("data/3.geojson",)
    ]
    assert run(
        "simplify-files", tmp_path / "trimmed", tmp_path / "thin", "--min-bytes", 0
    ) == [("data/4.geojson",)]

    make_points_df(spark, [(0.5, 2), (9, 9)]).write.parquet(str(tmp_path / "points"))
    run(
        "build-and-geocode",
        tmp_path / "thin",
        tmp_path / "points",
        tmp_path / "matches",
    )
    assert sorted(
        collect_tuples(
            TableStore(spark, str(tmp_path / "matches")).read("matches").select("id")
        )
    ) == [(1,), (2,)]
    run("index-shapes", tmp_path / "index")
    assert [
        row[:2] for row in run("match", tmp_path / "index", tmp_path / "points")
    ] == [(0, 1), (0, 2)]
    run("stream", "geocode", tmp_path / "points", tmp_path / "tagged")
    assert sorted(
        collect_tuples(
            TableStore(spark, str(tmp_path / "tagged"))
            .read("points")
            .select("n_places")
        )
    ) == [(0,), (2,)]

    run("extract", tmp_path / "extracts", 1, 2, "--complete")
    extracts = [f"{tmp_path}/extracts#{root_id}" for root_id in (2, 1)]
    assert run("--gazetteer", tmp_path / "merged", "merge", *extracts) == [(2, 0, True)]
    assert [
        table.count() for table in open_gazetteer(spark, str(tmp_path / "merged"))
    ] == [2, 2, 2]


def test_extract_supports_upsert_geocode_export_and_compaction(
    spark, run, delivery, tmp_path, capsys
):
    run("build", delivery, "--tolerance", 0.1)
    make_points_df(spark, [(6, 6)]).write.parquet(str(tmp_path / "points"))
    run("extract-around", tmp_path / "points", tmp_path / "small")
    run("extract-packs", tmp_path / "packs", "--layer", "locality")
    gazetteer_args = ("--gazetteer", tmp_path / "small")
    run(*gazetteer_args, "upsert", f"{tmp_path}/packs#3")
    assert sorted(
        collect_tuples(
            open_gazetteer(spark, str(tmp_path / "small")).tiles.select("place_id")
        )
    ) == [(1,), (3,)]

    run(
        *gazetteer_args,
        "geocode",
        tmp_path / "points",
        tmp_path / "columns",
        "--form",
        "columns",
    )
    assert collect_tuples(
        TableStore(spark, str(tmp_path / "columns"))
        .read("points")
        .select("locality_id")
    ) == [(1,)]
    run(*gazetteer_args, "export", tmp_path / "export")
    assert spark.read.text(capsys.readouterr().out.strip()).count() == 2
    run(*gazetteer_args, "compact")
    run(*gazetteer_args, "unused")
    assert "withdrawn/segment=" in capsys.readouterr().out


def test_runs_predefined_job_by_name(run, folder):
    assert run("run", "select_bundles", folder)


def test_staging_cleanup_extract_refresh_and_tile_lookup(
    spark, run, delivery, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.glob("delivery-*"))
    run("build", f"{delivery}/data/1")
    run("--gazetteer", tmp_path / "revised", "import", f"{delivery}/data/3.geojson")
    assert set(checkpoint_dir.glob("delivery-*")) == staged_before

    run("extract", tmp_path / "extracts", 1)
    assert run("refresh-extracts", tmp_path / "extracts", tmp_path / "revised") == [
        (1, 3, "added")
    ]
    make_points_df(spark, [(1, 1), (9, 9)]).write.parquet(str(tmp_path / "points"))
    matches = run("match-tiles", tmp_path / "points")
    assert matches == [
        (0, 1, 1, 1, "Squareton", "locality"),
        (0, 3, 1, 1, "Flat", "locality"),
    ]
