from __future__ import annotations

import json
from itertools import pairwise

from gazetile.queries import streams
from tests.support import documents
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.world import group_by_key, count_devices, layer_rank


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def test_serve_lookup_stream(spark, folder, world):
    actual = collect_tuples(streams.serve_lookup_stream(spark, folder))
    assert_rows_equal(
        [row[:-1] for row in actual],
        [
            (request_id, *xy, world.answers[request_id])
            for request_id, xy in world.asked.items()
        ],
    )
    for *_, ids, response in actual:
        expected = [
            {"id": pid, "name": name, "placetype": layer or ""}
            for pid, name, layer in map(world.named, ids)
        ]
        assert sorted(json.loads(response), key=lambda match: match["id"]) == expected


def test_stream_request_health(spark, folder, world):
    def get_request_metrics(request) -> tuple:
        lon, lat = world.asked[request.request_id]
        defaulted = None in map(documents.decimal, (request.lon_text, request.lat_text))
        return (
            1,
            defaulted,
            abs(lon) > 180 or abs(lat) > 90,
            not world.answers[request.request_id],
        )

    metrics_by_hour = group_by_key(
        (truncate_to_hour(request.requested_at), get_request_metrics(request))
        for request in world.table("lookup_requests").values()
    )
    assert_rows_equal(
        streams.stream_request_health(spark, folder),
        [(hour, *map(sum, zip(*metrics))) for hour, metrics in metrics_by_hour.items()],
    )


def test_stream_geocode_points(spark, folder, world):
    expected = []
    for point_id in world.points:
        ids = sorted(
            world.matches.covered[point_id],
            key=lambda place_id: -layer_rank(world.places[place_id].layer),
        )
        expected.append(
            (point_id, len(ids), *(world.named(ids[0]) if ids else [None] * 3))
        )
    assert_rows_equal(streams.stream_geocode_points(spark, folder), expected)


def test_stream_hourly_country_counts(spark, folder, world):
    groups = group_by_key(
        ((truncate_to_hour(point.ts), country), point)
        for point in map(world.points.get, world.positions)
        if point.ts
        for country in world.of_layer(world.matches.covered[point.point_id], "country")
        or [None]
    )
    expected = [
        (*key, len(points), count_devices(points)) for key, points in groups.items()
    ]
    assert_rows_equal(
        streams.stream_hourly_country_counts(spark, folder), expected, n_keys=2
    )


def test_stream_geofence_events(spark, folder, world):
    expected = []
    for track in world.tracks.values():
        localities = [
            set(world.of_layer(world.matches.covered[point.point_id], "locality"))
            for point in track
        ]
        for point, (previous, current) in zip(track, pairwise([set(), *localities])):
            expected += [
                (
                    point.point_id,
                    point.device_id,
                    point.ts,
                    place_id,
                    "enter" if place_id in current else "exit",
                )
                for place_id in previous ^ current
            ]
    assert_rows_equal(streams.stream_geofence_events(spark, folder), expected, n_keys=4)


def test_stream_place_occupancy(spark, folder, world):
    last_seen_by_place = group_by_key(
        (place_id, track[-1].ts)
        for track in world.tracks.values()
        for place_id in world.matches.covered[track[-1].point_id]
    )
    expected = [
        (place_id, world.places[place_id].layer, len(times), max(times))
        for place_id, times in last_seen_by_place.items()
    ]
    assert_rows_equal(streams.stream_place_occupancy(spark, folder), expected)


def test_stream_feature_upserts(spark, folder, world):
    expected = {
        place_id: (*world.named(place_id), None, area)
        for place_id, area in world.areas.items()
    }
    for f in sorted(
        reversed(world.features),
        key=lambda f: world.table("feature_files")[f.path].modified_at,
    ):
        if f.verdict == "accepted":
            expected[f.id] = (f.id, f.name, f.layer, f.path, world.area_of(f.geom))
        elif f.verdict == "retired":
            expected.pop(f.id, None)
    assert_rows_equal(streams.stream_feature_upserts(spark, folder), expected.values())
