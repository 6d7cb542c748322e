"""In-memory reference model of a full dataset, with brute-force expected results shared across tests."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import cache, cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from tests.support import brute_force, documents
from tests.support.drawing import box, multipolygon
from tests.support.jts import Jts, contains, within

# Deliberately duplicated so that tests catch mistakes in the library's list.
LAYER_ORDER = """planet ocean continent marinearea empire timezone country dependency disputed macroregion region
    macrocounty county localadmin locality postalcode borough macrohood neighbourhood microhood campus""".split()


def layer_rank(layer: str | None) -> int:
    return LAYER_ORDER.index(layer) if layer in LAYER_ORDER else -1


def find_connected_components(nodes, edges) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            smaller, larger = sorted(
                (component_by_node[src], component_by_node[dst]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def group_by_key(pairs) -> dict:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def count_devices(points) -> int:
    return len({point.device_id for point in points} - {None})


def find_positions_in_boxes(boxes: dict, positions: dict) -> dict:
    """Return the keys of the positions covered by each bounding box."""
    keys, (x, y) = list(positions), np.array(list(positions.values())).reshape(-1, 2).T
    return {
        box_id: [
            keys[k]
            for k in np.flatnonzero(
                (xmin <= x) & (x <= xmax) & (ymin <= y) & (y <= ymax)
            )
        ]
        for box_id, (xmin, ymin, xmax, ymax) in boxes.items()
    }


def look_up(geoms: dict[int, dict], positions: dict) -> SimpleNamespace:
    """Map each position key to the sorted place ids matching the `inside`, `covered` and `interior` predicates."""
    matches = SimpleNamespace(
        inside=defaultdict(list), covered=defaultdict(list), interior=defaultdict(list)
    )
    candidates = find_positions_in_boxes(
        {
            place_id: brute_force.bounds(geom)
            for place_id, geom in sorted(geoms.items())
        },
        positions,
    )
    for place_id, keys in candidates.items():
        flags = brute_force.classify_positions(
            geoms[place_id], [positions[key] for key in keys]
        )
        for key, (inside, on_boundary, on_line_or_point) in zip(keys, flags):
            matches.inside[key] += [place_id] * inside
            matches.covered[key] += [place_id] * (inside or on_boundary)
            matches.interior[key] += [place_id] * (inside or on_line_or_point)
    return matches


def jts_bounds(shape) -> tuple[float, float, float, float]:
    envelope = shape.getEnvelopeInternal()
    return (
        envelope.getMinX(),
        envelope.getMinY(),
        envelope.getMaxX(),
        envelope.getMaxY(),
    )


def jts_tiles(
    jts: Jts, shape, max_points: int, last_level: int = 50, quad: str = ""
) -> list[tuple]:
    """Return quadtree tiles (quad, level, complexity, area, xmin, ymin, xmax, ymax) using general polygon intersection."""
    xmin, ymin, xmax, ymax = jts_bounds(shape)
    if shape.getNumPoints() <= max_points or len(quad) > last_level:
        return [
            (
                quad,
                len(quad),
                shape.getNumPoints(),
                shape.getArea(),
                xmin,
                ymin,
                xmax,
                ymax,
            )
        ]
    x = xmin + (xmax - xmin) / 2
    y = ymin + (ymax - ymin) / 2
    quadrants = [
        (xmin, ymin, x, y),
        (x, ymin, xmax, y),
        (xmin, y, x, ymax),
        (x, y, xmax, ymax),
    ]
    clipped_shapes = [
        jts.intersection(shape, jts.read(box(*quadrant))) for quadrant in quadrants
    ]
    return [
        tile
        for digit, clipped in enumerate(clipped_shapes)
        if not clipped.isEmpty()
        for tile in jts_tiles(jts, clipped, max_points, last_level, f"{quad}{digit}")
    ]


class ReferenceModel:
    def __init__(self, folder: str, jts: Jts) -> None:
        self.folder, self.jts = folder, jts

    @cache
    def table(self, name: str) -> dict:
        """Load a table's rows, keyed by the first column."""
        records = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return {
            next(iter(record.values())): SimpleNamespace(**record) for record in records
        }

    @property
    def places(self) -> dict:
        return self.table("places")

    @property
    def staged(self) -> dict:
        return self.table("staged_places")

    @property
    def points(self) -> dict:
        return self.table("points")

    def named(self, place_id: int) -> tuple:
        return place_id, self.places[place_id].name, self.places[place_id].layer

    def of_layer(self, ids, layer: str) -> list[int]:
        return sorted(
            place_id for place_id in ids if self.places[place_id].layer == layer
        )

    def lowest(self, point_id: int, layer: str) -> int | None:
        return min(self.of_layer(self.matches.covered[point_id], layer), default=None)

    def blob(self, place_id: int, table: str = "place_properties") -> str | None:
        return getattr(self.table(table).get(place_id), "blob", None)

    @cache
    def members(self, place_id: int) -> dict:
        return documents.parse_json_object(self.blob(place_id)) or {}

    def positive(self, place_id: int, property_name: str) -> int | None:
        value = documents.typed_or_none(self.members(place_id).get(property_name), int)
        return value if value and value > 0 else None

    @cached_property
    def geoms(self) -> dict[int, dict]:
        return {place_id: place.geom for place_id, place in self.places.items()}

    @cached_property
    def boxes(self) -> dict[int, tuple]:
        return {
            place_id: brute_force.bounds(geom) for place_id, geom in self.geoms.items()
        }

    @cached_property
    def surfaces(self) -> dict:
        """JTS multipolygons keyed by place id, excluding places with no polygons."""
        return {
            pid: self.jts.read(multipolygon(*geom["polygons"]))
            for pid, geom in self.geoms.items()
            if geom["polygons"]
        }

    @cached_property
    def areas(self) -> dict[int, float]:
        return {
            pid: self.surfaces[pid].getArea() if pid in self.surfaces else 0.0
            for pid in self.places
        }

    def area_of(self, geom: dict) -> float:
        """Return the even-odd area of a geometry, which may be invalid."""
        shape = self.jts.read(multipolygon(*geom["polygons"]))
        return shape.getArea() if shape.isValid() else brute_force.even_odd_area(geom)

    @cache
    def tiles(self, max_points: int, last_level: int = 50) -> list[tuple]:
        return [
            (place_id, *tile)
            for place_id, shape in self.surfaces.items()
            for tile in jts_tiles(self.jts, shape, max_points, last_level)
        ]

    @cached_property
    def positions(self) -> dict[int, tuple[float, float]]:
        """The (lon, lat) of each point with non-null, finite coordinates, keyed by point id."""
        raw_positions = {
            point_id: (point.lon, point.lat) for point_id, point in self.points.items()
        }
        return {
            point_id: xy
            for point_id, xy in raw_positions.items()
            if all(v is not None and math.isfinite(v) for v in xy)
        }

    @cached_property
    def matches(self) -> SimpleNamespace:
        return look_up(self.geoms, self.positions)

    @cached_property
    def points_in(self) -> dict[int, list]:
        """The points that each place covers."""
        return group_by_key(
            (place_id, self.points[point_id])
            for point_id, ids in self.matches.covered.items()
            for place_id in ids
        )

    @cached_property
    def tracks(self) -> dict[int, list]:
        """Each device's points in timestamp order, excluding those without a position or timestamp."""
        located_points = (self.points[point_id] for point_id in self.positions)
        tracks = defaultdict(list)
        for point in sorted(
            (p for p in located_points if p.ts and p.device_id is not None),
            key=lambda p: (p.ts, p.point_id),
        ):
            tracks[point.device_id].append(point)
        return tracks

    @cached_property
    def asked(self) -> dict[int, tuple[float, float]]:
        """The (lon, lat) the service parses from each lookup request. Unparseable values default to 0.0."""
        requests = self.table("lookup_requests")
        return {
            request_id: (
                documents.decimal(r.lon_text) or 0.0,
                documents.decimal(r.lat_text) or 0.0,
            )
            for request_id, r in requests.items()
        }

    @cached_property
    def answers(self) -> dict[int, list[int]]:
        return look_up(self.geoms, self.asked).inside

    @cached_property
    def matrices(self) -> dict[tuple[int, int], str]:
        """The DE-9IM matrix of each pair of places whose bounding boxes intersect, keyed by (lower id, higher id)."""
        ids = sorted(self.places)
        shapes = {place_id: self.jts.read(self.geoms[place_id]) for place_id in ids}
        low, high = np.hsplit(np.array([self.boxes[place_id] for place_id in ids]), 2)
        return {
            (ids[i], ids[j]): self.jts.matrix(shapes[ids[i]], shapes[ids[j]])
            for i in range(len(ids))
            for j in np.flatnonzero(((low <= high[i]) & (low[i] <= high)).all(axis=1))
            if i < j
        }

    @cached_property
    def containment(self) -> set[tuple[int, int]]:
        """All (parent, child) id pairs where the parent contains the child."""
        forward = {pair for pair, matrix in self.matrices.items() if contains(matrix)}
        return forward | {
            (b, a) for (a, b), matrix in self.matrices.items() if within(matrix)
        }

    @cached_property
    def parents(self) -> dict[int, list[int]]:
        parents = defaultdict(list)
        for parent, child in self.containment:
            parents[child].append(parent)
        return parents

    def requested(self, command: str) -> set[int]:
        return {
            r.place_id
            for r in self.table("place_requests").values()
            if r.command == command
        } & self.places.keys()

    @cached_property
    def features(self) -> list[documents.Feature]:
        return documents.parse_features(
            {path: file.content for path, file in self.table("feature_files").items()}
        )

    @cached_property
    def archives(self) -> dict[str, dict[str, str] | None]:
        return {
            name: documents.unpack_archive(row.content)
            for name, row in self.table("bundle_archives").items()
        }

    @cached_property
    def bundle_lines(self) -> dict[str, list[int]]:
        """The bundle index line numbers that reference each release bundle, in index order."""
        lines_by_bundle = defaultdict(list)
        for line_number, row in sorted(self.table("bundle_index").items()):
            name = (
                (row.line or "")
                .partition("wof-")[2]
                .rpartition("-latest-bundle.tar.bz2")[0]
            )
            if name and not any(
                kind in name
                for kind in "address building venue constituency intersection".split()
            ):
                lines_by_bundle[name].append(line_number)
        return lines_by_bundle

    def bundle_places(self, bundle: str) -> dict[int, documents.Feature]:
        features = documents.parse_features(
            self.archives.get(f"wof-{bundle}-latest-bundle.tar.bz2") or {}
        )
        return documents.deduplicate_features(
            [feature for feature in features if not feature.zero_area]
        )
