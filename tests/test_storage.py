from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gazetile import schemas
from gazetile.analytics.audits import summarize_places
from gazetile.operators.grid import box_join
from gazetile.operators.tiling import Tiling
from gazetile.plans import extracts, steps
from gazetile.session import materialize
from gazetile.sources.filesystem import working_folder
from gazetile.sources.gazetteer import (
    TABLE_SCHEMAS,
    ExtractStore,
    GazetteerStore,
    open_gazetteer,
)
from gazetile.sources.jsonl import read_jsonl
from gazetile.sources.store import TableStore
from tests.support.compare import collect_tuples
from tests.support.drawing import (
    BOW_TIE,
    DONUT,
    SQUARE,
    blob,
    make_places_df,
    point,
    make_points_df,
)


def make_properties_df(spark, blobs: dict):
    return spark.createDataFrame(blobs.items(), schemas.PROPERTIES)


def contents(store: GazetteerStore) -> list[list[str]]:
    return [
        sorted(map(repr, collect_tuples(table)))
        for table in open_gazetteer(store.spark, store.root)
    ]


def summarize_store(store: GazetteerStore) -> list[tuple]:
    return sorted(
        collect_tuples(
            summarize_places(store.load(), how="full").select(
                "id", "blob", "tiled_area"
            )
        )
    )


@pytest.fixture
def store(spark, tmp_path) -> GazetteerStore:
    """Return a store with three places (one without properties) and an orphaned properties row."""
    places = make_places_df(spark, [SQUARE, DONUT, point(1, 1)])
    properties = {0: "main 0", 2: None, 3: "leftover"}
    store = GazetteerStore(spark, str(tmp_path / "main [1] *"))
    return store.save(
        places, make_properties_df(spark, properties), Tiling(max_points=9)
    )


def test_empty_gazetteer_preserves_schemas(spark, tmp_path):
    GazetteerStore(spark, str(tmp_path)).create()
    for table, schema in zip(
        open_gazetteer(spark, str(tmp_path)), TABLE_SCHEMAS.values()
    ):
        assert table.isEmpty() and table.schema == schema


def test_opening_missing_gazetteer_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table places"):
        open_gazetteer(spark, str(tmp_path))


def test_failed_save_leaves_tables_unchanged(spark, store):
    before = contents(store)
    failing_properties = store.load().properties.withColumn(
        "blob", F.raise_error("stopped for the test").cast("string")
    )
    with pytest.raises(Exception, match="stopped for the test"):
        store.save(make_places_df(spark, [BOW_TIE]), failing_properties)
    assert contents(store) == before
    assert any("/places/" in path for path in store.unused_paths())
    assert not set(store.unused_paths()) & set(store.paths("places"))


def test_store_opens_latest_version_and_rejects_stale_writer(spark, tmp_path):
    stale_store = TableStore(spark, str(tmp_path))
    for version in range(10):
        current_store = TableStore(spark, str(tmp_path))
        assert (current_store.version, current_store.notes.get("count", 0)) == (
            version,
            version,
        )
        with current_store.transaction(count=version + 1):
            pass
    with pytest.raises(FileExistsError), stale_store.transaction():
        pass


def test_working_folder_is_under_checkpoint_dir_and_deleted_on_exit(spark):
    with working_folder(spark, "test") as folder:
        spark.range(1).write.parquet(folder)
        assert (
            folder.startswith(spark.conf.get("spark.checkpoint.dir"))
            and Path(folder).exists()
        )
    assert not Path(folder).exists()


@pytest.mark.parametrize(("complete", "sizes"), [(False, [2, 0, 0]), (True, [2, 1, 4])])
def test_extract_loads_only_its_own_partition(spark, store, tmp_path, complete, sizes):
    output = ExtractStore(spark, str(tmp_path / "extracts"))
    extracts.extract_regions(store.load(), spark.range(2), output, complete)
    extract = open_gazetteer(spark, f"{output.root}#1")
    assert [table.count() for table in extract] == sizes
    assert [table.columns for table in extract] == [
        schema.names for schema in TABLE_SCHEMAS.values()
    ]
    assert all("root_id=1" in file for table in extract for file in table.inputFiles())


def test_tiles_can_be_indexed_by_bounding_box(spark, store, tmp_path):
    index = steps.write_box_index(
        store.load().tiles, TableStore(spark, str(tmp_path / "index"))
    )
    assert sorted(
        collect_tuples(
            box_join(make_points_df(spark, [(4, 1)]), index).select("place_id", "quad")
        )
    ) == [(0, ""), (1, "0"), (1, "1")]


def test_export_replaces_previous_export_and_round_trips(spark, tmp_path):
    edge_case_rows = [
        (1, 'a "b"\r\n \U0001f600 %s', None, DONUT),
        (2, "", "", point(0.1 + 0.2, -1e-9)),
    ]
    output = TableStore(spark, str(tmp_path))
    steps.export_places(make_places_df(spark, [SQUARE] * 5), output)
    folder = steps.export_places(
        spark.createDataFrame(edge_case_rows, schemas.INPUT_SCHEMAS["places"]), output
    )
    text = "".join(
        gzip.decompress(file.read_bytes()).decode()
        for file in Path(folder).glob("*.gz")
    )
    assert (
        output.paths("export") == [folder]
        and len(text.splitlines()) == 2
        and '"wof:placetype":null' in text
    )
    assert (
        sorted(collect_tuples(read_jsonl(spark, folder).drop("line"))) == edge_case_rows
    )
    assert (
        spark.read.text(f"{tmp_path}/export").count() == 2
        and len(output.unused_paths()) == 1
    )


def test_partitioned_write_splits_hot_key_without_fragmenting_rare_keys(
    spark, tmp_path
):
    day = F.when(F.col("id") % 100 > 0, 0).otherwise(F.col("id") % 7 + 1)
    store = TableStore(spark, str(tmp_path))
    with store.transaction() as txn:
        txn.replace(
            "reports",
            materialize(spark.range(50_000, numPartitions=1).withColumn("day", day)),
            "day",
        )
    rows_per_file = collect_tuples(
        store.read("reports").groupBy("day", F.input_file_name()).count()
    )
    assert (
        max(n_rows for *_, n_rows in rows_per_file) < 30_000
        and sum(day > 0 for day, *_ in rows_per_file) <= 8
    )
