"""Check that multi-batch streams with late data, restarts and replays produce the same results as a single batch."""

from __future__ import annotations

import datetime
import random
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gazetile import schemas
from gazetile.analytics.audits import summarize_places
from gazetile.operators.tiling import Tiling
from gazetile.sources.dataset import read_stream
from gazetile.sources.gazetteer import GazetteerStore
from gazetile.sources.store import TableStore
from gazetile.streaming import points, service
from gazetile.streaming.features import apply_feature_stream
from tests.support.compare import collect_tuples
from tests.support.documents import feature_text
from tests.support.drawing import SQUARE, box, make_places_df

START = datetime.datetime(2024, 3, 4, tzinfo=datetime.UTC)


def at_hour(hours: float) -> datetime.datetime:
    return START + datetime.timedelta(hours=hours)


def reports() -> list[tuple]:
    """Return position reports in arrival order.

    About 20% arrive up to several days late, and some have a null device, timestamp or position.
    """
    rng = random.Random(14)
    return [
        (
            report_id,
            rng.choice([None, 1, 1, 1, 2, 3, 4 + report_id // 150]),
            (
                None
                if report_id % 41 == 0
                else at_hour(
                    rng.randint(0, report_id // 3)
                    if rng.random() < 0.2
                    else report_id // 3
                )
            ),
            None if report_id % 37 == 0 else float(rng.randint(0, 9)),
            float(rng.randint(0, 3)),
        )
        for report_id in range(300)
    ]


def requests() -> list[tuple]:
    """Return lookup requests in random order, each delivered twice."""
    rng = random.Random(15)
    unique_requests = [
        (n, n % 3, at_hour(n / 20), rng.choice(["1", "3.5", "oops", "200", None]), "1")
        for n in range(100)
    ]
    return rng.sample(unique_requests * 2, 200)


class FailAfterCommit(TableStore):
    """Store that forces a replay by failing after it commits a batch but before Spark checkpoints it as complete."""

    @contextmanager
    def transaction(self, **notes):
        with super().transaction(**notes) as txn:
            yield txn
        raise RuntimeError("stopped for the test")


def make_input_stream(spark, folder, kind: str, rows: list[tuple]):
    spark.createDataFrame(rows, schemas.INPUT_SCHEMAS[kind]).coalesce(1).write.parquet(
        str(folder), mode="append"
    )
    return read_stream(spark, str(folder), kind)


@pytest.mark.parametrize(
    ("job", "kind", "arriving", "result"),
    [
        (
            service.serve_lookups,
            "lookup_requests",
            requests(),
            lambda store: store.read("replies"),
        ),
        (
            service.watch_health,
            "lookup_requests",
            requests(),
            lambda store: store.read("health"),
        ),
        (
            points.geocode_points,
            "points",
            reports(),
            lambda store: store.read("points"),
        ),
        (
            points.count_hourly_by_country,
            "points",
            reports(),
            lambda store: store.read("counts"),
        ),
        (
            points.track_occupancy,
            "points",
            reports(),
            lambda store: store.read("occupancy"),
        ),
        (
            points.report_geofence_events,
            "points",
            reports(),
            points.read_geofence_events,
        ),
    ],
    ids=["replies", "health", "points", "counts", "occupancy", "events"],
)
def test_multiple_batches_with_restarts_match_single_batch(
    spark, tmp_path, job, kind, arriving, result
):
    geoms = [box(0, 0, 4, 4), box(2, 0, 6, 2), box(0, 0, 4, 4), box(4, 0, 8, 4)]
    places = make_places_df(
        spark, geoms, ["locality", "locality", "country", "country"]
    )
    single_batch_store = TableStore(spark, str(tmp_path / "at_once"))
    job(
        make_input_stream(spark, tmp_path / "all", kind, arriving),
        places,
        single_batch_store,
    ).awaitTermination()

    stored_index = (
        GazetteerStore(spark, str(tmp_path / "gazetteer"))
        .save(places, indexed=True)
        .cells()
    )

    def run_batch(store_type: type[TableStore], batch: list[tuple]) -> TableStore:
        store = store_type(spark, str(tmp_path / "in_parts"))
        job(
            make_input_stream(spark, tmp_path / "parts", kind, batch),
            stored_index,
            store,
        ).awaitTermination()
        return store

    run_batch(TableStore, [])
    run_batch(TableStore, arriving[:70])
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_batch(FailAfterCommit, arriving[70:160])
    multi_batch_store = run_batch(TableStore, arriving[160:])
    expected = sorted(map(repr, collect_tuples(result(single_batch_store))))
    assert (
        expected
        and sorted(map(repr, collect_tuples(result(multi_batch_store)))) == expected
    )


def test_late_stale_file_does_not_undo_deletes_or_updates(spark, tmp_path):
    # Synthetic feature files. The last one is intentionally invalid.
    batches = [
        [
            ("b.geojson", at_hour(5), feature_text(0, mz__is_current=0)),
            ("d.geojson", at_hour(5), feature_text(1, "tied", size=1)),
            ("e.geojson", at_hour(1), feature_text(3, "new", size=3)),
        ],
        [
            ("a.geojson", at_hour(4), feature_text(0, "too old")),
            ("c.geojson", at_hour(5), feature_text(1, "lower path", size=2)),
            ("f.geojson", at_hour(0), feature_text(3, mz__is_current=0)),
            ("g.geojson", at_hour(9), feature_text(2, None)),
        ],
    ]
    store = GazetteerStore(spark, str(tmp_path / "gazetteer")).save(
        make_places_df(spark, [SQUARE] * 3), tiles=Tiling()
    )
    for batch in batches + batches[:1]:
        apply_feature_stream(
            make_input_stream(spark, tmp_path / "files", "feature_files", batch), store
        ).awaitTermination()
    actual = summarize_places(store.load(), how="full").select(
        "id", "name", "path", "has_properties", "tiled_area"
    )
    assert sorted(collect_tuples(actual)) == [
        (1, "lower path", "c.geojson", True, 4),
        (2, "place 2", None, False, 64),
        (3, "new", "e.geojson", True, 9),
    ]
    assert store.load().tiles.count() == 3
    assert collect_tuples(store.read("stream_quarantine").select("path", "reason")) == [
        ("g.geojson", "no_name")
    ]


@pytest.mark.parametrize("job", [points.track_occupancy, points.report_geofence_events])
def test_state_is_written_only_for_devices_in_batch(spark, tmp_path, job):
    places = make_places_df(spark, [SQUARE])
    store = TableStore(spark, str(tmp_path / "output"))
    initial_reports = [(device, device, at_hour(0), 1.0, 1.0) for device in range(5000)]
    job(
        make_input_stream(spark, tmp_path / "points", "points", initial_reports),
        places,
        store,
    ).awaitTermination()
    files_before = set((tmp_path / "output").rglob("*.parquet"))

    exit_reports = [
        (5000 + device, device, at_hour(1), 9.0, 1.0) for device in range(0, 5000, 25)
    ]
    query = job(
        make_input_stream(spark, tmp_path / "points", "points", exit_reports),
        places,
        store,
    )
    query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    new_files = set((tmp_path / "output").rglob("*.parquet")) - files_before
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (5000, 200)
    assert 200 <= sum(pq.read_metadata(file).num_rows for file in new_files) <= 3 * 200


def test_uses_rocksdb_state_store(spark, tmp_path):
    request_stream = make_input_stream(
        spark, tmp_path / "requests", "lookup_requests", requests()
    )
    query = service.serve_lookups(
        request_stream,
        make_places_df(spark, [SQUARE]),
        TableStore(spark, str(tmp_path / "output")),
    )
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
