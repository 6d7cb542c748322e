"""Release tests. All archives, including the corrupt ones, are synthetic test data."""

from __future__ import annotations

import bz2
import datetime
import random
from pathlib import Path

import pytest

from gazetile.plans import release as release_module
from gazetile.plans.release import Release, ReleaseSettings, get_or_create_selection
from gazetile.sources.bundles import read_archives, read_bundle_index, unpack
from gazetile.sources.gazetteer import GazetteerStore
from gazetile.sources.jsonl import read_jsonl
from gazetile.sources.store import TableStore, Transaction
from tests.support.compare import collect_tuples
from tests.support.documents import feature_text, make_tar_bytes

DATE = datetime.date(2024, 4, 1)

BUNDLES = {
    "région/β": [
        ("b.geojson", feature_text(1, "first listed")),
        ("c.geojson", feature_text(1, "higher path")),
    ],
    "country": [
        ("a.geojson", feature_text(1, "listed later")),
        ("b.geojson", feature_text(2)),
    ],
    "campus": [("a.geojson", feature_text(3, geom__area=0))],
    "avenue": [("a.geojson", feature_text(4))],
    "unlisted": [("a.geojson", feature_text(5))],
}
LISTED_BUNDLES = [
    "région/β",
    "country",
    "campus",
    "avenue",
    "lost",
    "broken",
    "country",
]


def make_archive(members: list[tuple[str, str]]) -> bytes:
    return bz2.compress(
        make_tar_bytes([(f"top/{name}", text) for name, text in members])
    )


def make_archives_df(spark, archives: dict[str, bytes]):
    return spark.createDataFrame(archives.items(), "file_name string, content binary")


@pytest.fixture
def inputs(spark) -> tuple:
    index = spark.createDataFrame(
        enumerate(f"wof-{name}-latest-bundle.tar.bz2" for name in LISTED_BUNDLES),
        "line_no bigint, line string",
    )
    contents = {
        **{name: make_archive(members) for name, members in BUNDLES.items()},
        "broken": b"<html>404</html>",
    }
    return index, make_archives_df(
        spark,
        {
            f"wof-{name}-latest-bundle.tar.bz2": content
            for name, content in contents.items()
        },
    )


def test_unpack_skips_and_reports_corrupt_archives(spark, tmp_path):
    members = [
        ("top/a", "old"),
        ("top/README.txt", ""),
        ("top/d/README.txt", ""),
        ("bare", ""),
        ("top/é", ""),
        ("top/a", "new"),
    ]
    tar = make_tar_bytes(members)
    corrupt = {
        "empty": b"",
        "error page": b"<html></html>",
        "cut stream": bz2.compress(tar)[:-4],
        "cut header": bz2.compress(tar[:1100]),
        "cut member": bz2.compress(tar[:513]),
        "no tar": bz2.compress(b"x" * 2000),
    }
    valid = {
        "sound": bz2.compress(tar),
        "two streams": bz2.compress(tar[:700]) + bz2.compress(tar[700:]),
    }
    files, errors = unpack(
        make_archives_df(spark, {**valid, **corrupt}), str(tmp_path / "members")
    )
    assert sorted(collect_tuples(files)) == sorted(
        row for name in valid for row in [("a", name, 3, "new"), ("é", name, 0, "")]
    )
    assert {name for name, _ in collect_tuples(errors)} == corrupt.keys()


def test_reads_bundle_index_and_archives_from_files(spark, tmp_path):
    downloads = tmp_path / "down loads"
    downloads.mkdir()
    (downloads / "index.txt").write_text(
        "# mirror\r\n\r\nwof-a b-latest-bundle.tar.bz2.sha1\r\n"
    )
    (downloads / "wof-a b-latest-bundle.tar.bz2").write_bytes(
        make_archive(BUNDLES["campus"])
    )
    index = read_bundle_index(spark, str(downloads / "index.txt"))
    archives = read_archives(spark, str(downloads))
    store = TableStore(spark, str(tmp_path / "store"))
    assert collect_tuples(get_or_create_selection(index, archives, store)) == [
        ("a b", 3, 1, True)
    ]
    assert collect_tuples(
        get_or_create_selection(index.where("false"), archives, store)
    ) == [("a b", 3, 1, True)]
    assert (
        collect_tuples(
            unpack(archives, str(tmp_path / "members"))[0].select("path", "content")
        )
        == BUNDLES["campus"]
    )


def test_release_resumes_after_interruption_and_failure_and_merges_once(
    spark, tmp_path, inputs, monkeypatch
):
    def open_release() -> Release:
        return Release(spark, str(tmp_path), DATE, ReleaseSettings(bundles_per_wave=2))

    interrupted = open_release()
    assert interrupted.build_wave(*inputs)
    with pytest.raises(RuntimeError, match="all of its bundles"):
        interrupted.merge()

    def fail_on_tiles(txn, name, *args):
        assert name != "tiles", "stopped for the test"
        original_append(txn, name, *args)

    with monkeypatch.context() as patched, pytest.raises(
        AssertionError, match="stopped for the test"
    ):
        original_append = Transaction.append
        patched.setattr(Transaction, "append", fail_on_tiles)
        open_release().run(*inputs)

    finished = open_release().run(*inputs, publish_to=str(tmp_path / "public"))
    assert sorted(
        collect_tuples(
            finished.report().selectExpr(
                "bundle", "problem IS NULL", "n_places", "n_merged", "reused"
            )
        )
    ) == [
        ("broken", False, 0, 0, False),
        ("campus", True, 0, 0, False),
        ("country", True, 2, 1, True),
        ("lost", False, 0, 0, False),
        ("région/β", True, 1, 1, True),
    ]
    exported = read_jsonl(spark, finished.gazetteer.paths("export")[0])
    assert sorted(collect_tuples(exported.select("id", "name"))) == [
        (1, "first listed"),
        (2, "Squareton"),
    ]
    assert [table.count() for table in finished.gazetteer.load()] == [2, 2, 2]
    assert sorted(
        collect_tuples(finished.bundles.read("quarantine").select("reason"))
    ) == [("duplicate_id",), ("zero_area",)]
    assert not (tmp_path / "public").exists()
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("unpacked-*"))

    rerun = open_release().run(*inputs)
    assert (rerun.bundles.version, rerun.gazetteer.version) == (
        finished.bundles.version,
        finished.gazetteer.version,
    )
    assert rerun.publish(str(tmp_path / "public"), min_gazetteer_bytes=10) == [
        "gazetteer"
    ]
    published = GazetteerStore(spark, str(tmp_path / "public"))
    assert published.load().tiles.count() == 2 and not published.has("export")


def test_empty_bundle_index_produces_empty_gazetteer(spark, tmp_path, inputs):
    release = Release(spark, str(tmp_path)).run(inputs[0].where("false"), inputs[1])
    assert release.report().isEmpty() and release.gazetteer.load().places.isEmpty()


def test_default_release_commits_wave_and_next_release_builds_incrementally(
    spark, tmp_path, inputs, monkeypatch
):
    index, archives = inputs
    settings = ReleaseSettings(min_waves=1)
    next_date = DATE + datetime.timedelta(days=1)
    partial_archives = archives.where("file_name NOT LIKE '%région%'")
    assert Release(spark, str(tmp_path), DATE).build_wave(index, partial_archives)
    previous = Release(spark, str(tmp_path), DATE, settings).run(
        index, partial_archives
    )
    assert ("country", 2, "reused") in collect_tuples(
        previous.report().select("bundle", "n_merged", "outcome")
    )

    unpacked = []
    files_before = sorted((tmp_path / str(DATE)).rglob("*"))

    def spy_on_unpack(selected_archives, path):
        unpacked.extend(
            name.split("-")[1]
            for (name,) in collect_tuples(selected_archives.select("file_name"))
        )
        return unpack(selected_archives, path)

    monkeypatch.setattr(release_module, "unpack", spy_on_unpack)
    refreshed = Release(spark, str(tmp_path), next_date, settings).run(
        index, archives, last=f"{tmp_path}/{DATE}"
    )
    assert (
        unpacked == ["région/β"]
        and sorted((tmp_path / str(DATE)).rglob("*")) == files_before
    )
    assert sorted(
        collect_tuples(refreshed.report().select("bundle", "n_merged", "outcome"))
    ) == [
        ("broken", 0, "damaged"),
        ("campus", 0, "reused"),
        ("country", 1, "reused"),
        ("lost", 0, "missing"),
        ("région/β", 1, "built"),
    ]
    assert [table.count() for table in refreshed.gazetteer.load()] == [2, 2, 2]


@pytest.mark.parametrize("source", ["table", "folder"])
def test_splitting_large_archives_across_tasks_preserves_results(
    spark, tmp_path, source
):
    rng = random.Random(4)
    members = [
        (f"top/{'é' * (n % 3 * 70)}{n % 150}", rng.randbytes(rng.randrange(3000)).hex())
        for n in range(160)
    ]
    members.insert(80, ("top/spans several blocks", rng.randbytes(150_000).hex()))
    tar = make_tar_bytes(members)
    files = dict(members)
    compressed = bz2.compress(tar, 1)
    inner_tar = make_tar_bytes(members[:80] * 2).decode()
    valid = {
        "one stream": (compressed, files),
        "three streams": (
            bz2.compress(tar[:300_001], 1)
            + bz2.compress(b"")
            + bz2.compress(tar[300_001:], 1),
            files,
        ),
        "trailing bytes": (compressed + b"junk", files),
        "members after the end": (
            bz2.compress(make_tar_bytes(members[:3]) + tar, 1),
            dict(members[:3]),
        ),
        "nested": (
            bz2.compress(make_tar_bytes([("top/inner.tar", inner_tar)]), 1),
            {"top/inner.tar": inner_tar},
        ),
    }
    corrupt = {
        "cut off": compressed[:-20_000],
        "flipped bit": compressed[:200_000]
        + bytes([compressed[200_000] ^ 4])
        + compressed[200_001:],
        "wrong checksum": compressed[:-2]
        + bytes([compressed[-2] ^ 1])
        + compressed[-1:],
    }
    contents = {f"{name}.tar.bz2": content for name, (content, _) in valid.items()}
    contents |= {f"{name}.tar.bz2": content for name, content in corrupt.items()}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    archives = (
        make_archives_df(spark, contents)
        if source == "table"
        else read_archives(spark, str(tmp_path))
    )

    actual, errors = unpack(archives, str(tmp_path / "members"), split_bytes=70_000)
    expected = [
        (f"{name}.tar.bz2", path[4:], text)
        for name, (_, entries) in valid.items()
        for path, text in entries.items()
    ]
    assert sorted(
        collect_tuples(actual.select("file_name", "path", "content"))
    ) == sorted(expected)
    assert {name for name, _ in collect_tuples(errors)} == {
        f"{name}.tar.bz2" for name in corrupt
    }
    unsplit_members = spark.read.parquet(
        *(f"{tmp_path}/members/{name}" for name in ("whole", "irregular"))
    )
    assert unsplit_members.where("file_name LIKE '%stream%'").isEmpty()
    split_members = spark.read.parquet(f"{tmp_path}/members/split").where(
        "file_name LIKE 'one stream%'"
    )
    assert len(set(collect_tuples(split_members.select("_metadata.file_name")))) >= 3


def test_waves_are_sized_by_bytes_and_reused_bundles_are_not_reindexed(
    spark, tmp_path, inputs, monkeypatch
):
    index = inputs[0].where("line_no < 3")
    archives = inputs[1]
    wave_bytes = len(make_archive(BUNDLES["région/β"])) + len(
        make_archive(BUNDLES["country"])
    )
    settings = ReleaseSettings(min_waves=1, bytes_per_wave=wave_bytes)
    first = Release(spark, str(tmp_path), DATE, settings).run(index, archives)
    assert sorted(
        collect_tuples(first.bundles.read("finished").groupBy("version").count())
    ) == [(2, 2), (3, 1)]

    monkeypatch.setattr("gazetile.operators.shapes.lookup_entries", None)
    monkeypatch.setattr("gazetile.operators.relations.outline_entries", None)
    second = Release(spark, str(tmp_path), DATE + datetime.timedelta(days=1), settings)
    second.run(index, archives, last=f"{tmp_path}/{DATE}").publish(
        str(tmp_path / "public"), min_gazetteer_bytes=10
    )
    for name in ("cells", "outlines", "tile_cells"):
        before, after = (
            store.read(name)
            for store in (first.gazetteer, GazetteerStore(spark, f"{tmp_path}/public"))
        )
        expected = sorted(map(repr, collect_tuples(before)))
        assert (
            expected
            and sorted(map(repr, collect_tuples(after.select(*before.columns))))
            == expected
        )


def test_small_bundles_share_files_and_load_independently(spark, tmp_path):
    names = [f"wof-part{n}-latest-bundle.tar.bz2" for n in range(30)]
    index = spark.createDataFrame(enumerate(names), "line_no bigint, line string")
    contents = {
        name: make_archive([("a.geojson", feature_text(n + 1))])
        for n, name in enumerate(names)
    }
    release = Release(spark, str(tmp_path), DATE, ReleaseSettings(min_waves=1))
    assert not release.build_wave(index, make_archives_df(spark, contents))
    for name in ("places", "properties", "tiles"):
        stored = release.bundles.read(name)
        assert stored.count() == 30 and len(stored.inputFiles()) <= 8
    bundle = release.load_bundle("part7")
    assert collect_tuples(bundle.places.select("id")) == [(8,)] and [
        table.count() for table in bundle
    ] == [1, 1, 1]


def test_wave_size_grows_for_large_index_unless_configured(
    spark, tmp_path, monkeypatch
):
    index = spark.range(12_000).selectExpr(
        "id AS line_no", "concat('wof-', id, '-latest-bundle.tar.bz2') AS line"
    )
    wave_sizes = []

    def record_wave_size(
        release: Release, wave, archives, folder: str, is_last: bool
    ) -> None:
        wave_sizes.append(wave.count())
        with release.bundles.transaction(complete=is_last) as txn:
            txn.append("finished", wave.select("bundle"))

    monkeypatch.setattr(Release, "_build", record_wave_size)
    for name, settings in {
        "grown": ReleaseSettings(),
        "set": ReleaseSettings(bundles_per_wave=3_000),
    }.items():
        release = Release(spark, f"{tmp_path}/{name}", DATE, settings)
        while release.build_wave(index, make_archives_df(spark, {})):
            pass
    assert wave_sizes == [1_000, 1_000, 2_000, 4_000, 4_000] + [3_000] * 4


def test_wave_stages_its_archives_to_avoid_rescanning_source(
    spark, tmp_path, inputs, monkeypatch
):
    index, archives = inputs
    archives.write.parquet(f"{tmp_path}/downloads")
    input_files = []

    def record_input_files(
        release: Release, wave, archives, folder: str, is_last: bool
    ) -> None:
        input_files.extend(archives.inputFiles())
        assert sorted(
            collect_tuples(archives.selectExpr("split(file_name, '-')[1]"))
        ) == [("country",), ("région/β",)]

    monkeypatch.setattr(Release, "_build", record_input_files)
    assert Release(spark, str(tmp_path), DATE).build_wave(
        index, spark.read.parquet(f"{tmp_path}/downloads")
    )
    assert input_files and not any("downloads" in file for file in input_files)
