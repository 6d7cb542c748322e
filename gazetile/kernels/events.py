"""Compute outline intersection events for pairs of index entries. `gazetile.operators.relations` aggregates them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gazetile.kernels.arrays import Edges, enumerate_counts, find_run_bounds
from gazetile.kernels.entries import BORDER, FIRST, LAST, LINE, OUTLINE_EDGE, swept_area
from gazetile.kernels.exact import crossing_points, odd_crossings, side

# States that an outline can enter (+1) or exit (-1) at an event, in order of precedence.
STEPS = ("along", "against", "inside", "on_line")

_EDGE_BYTES = OUTLINE_EDGE.itemsize
_BOX_TESTS_PER_BATCH = 500_000
# Unpacking an edge and locating its events takes about as much memory as this many bounding box tests.
_TESTS_PER_EDGE = 8

# The edges of one side's entries, and the batch row index of each edge.
_EdgeLists = tuple[np.ndarray, np.ndarray]
_Events = dict[str, np.ndarray]


class _EdgeIntersections(NamedTuple):
    """Intersecting edges `e` and `f`. `e_sides` holds the side of `f` each endpoint of `e` is on, and vice versa."""

    pair: np.ndarray
    e: np.ndarray
    f: np.ndarray
    e_sides: np.ndarray
    f_sides: np.ndarray
    position: np.ndarray


def _unpack_edges(packed: pa.Array) -> _EdgeLists:
    """Decode a binary column of packed edges without looping over its rows."""
    packed = pa.concat_arrays([packed.cast(pa.large_binary())])
    offsets = (
        np.frombuffer(packed.buffers()[1], np.int64, len(packed) + 1) // _EDGE_BYTES
    )
    return (
        np.frombuffer(packed.buffers()[2], OUTLINE_EDGE, offsets[-1]),
        enumerate_counts(np.diff(offsets))[0],
    )


def _bounds(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return edge bounding boxes as four rows: xmin, ymin, xmax and ymax."""
    return np.array(
        [
            extremum(coord(a), coord(b))
            for extremum in (np.minimum, np.maximum)
            for coord in (np.real, np.imag)
        ]
    )


def _boxes_overlap(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left[0] <= right[2])
        & (right[0] <= left[2])
        & (left[1] <= right[3])
        & (right[1] <= left[3])
    )


def _find_intersections(
    left: _EdgeLists, right: _EdgeLists, shared_box: np.ndarray
) -> _EdgeIntersections:
    """Find intersecting edges within each entry pair, testing only edges that overlap the shared bounding box."""
    (e, e_pair), (f, f_pair) = left, right
    e_box = _bounds(e["a"], e["b"])
    f_box = _bounds(f["a"], f["b"])
    i = np.flatnonzero(_boxes_overlap(e_box, shared_box[:, e_pair]))
    j = np.flatnonzero(_boxes_overlap(f_box, shared_box[:, f_pair]))
    n_candidates = np.bincount(f_pair[j], minlength=shared_box.shape[1])
    parent_idx, offset = enumerate_counts(n_candidates[e_pair[i]])
    i, j = (
        i[parent_idx],
        j[(np.cumsum(n_candidates) - n_candidates)[e_pair[i]][parent_idx] + offset],
    )
    for axis in (0, 1):
        overlaps = (e_box[axis][i] <= f_box[axis + 2][j]) & (
            f_box[axis][j] <= e_box[axis + 2][i]
        )
        i, j = i[overlaps], j[overlaps]
    a = e["a"][i]
    b = e["b"][i]
    c = f["a"][j]
    d = f["b"][j]
    sides = np.array([side(c, d, a), side(c, d, b), side(a, b, c), side(a, b, d)])
    intersects = (sides[0] * sides[1] <= 0) & (sides[2] * sides[3] <= 0)
    position = np.select(sides == 0, [a, b, c, d])
    crossing = intersects & sides.all(axis=0)
    position[crossing] = crossing_points(
        a[crossing], b[crossing], c[crossing], d[crossing]
    )
    return _EdgeIntersections(
        e_pair[i[intersects]],
        e.take(i[intersects]),
        f.take(j[intersects]),
        sides[:2, intersects],
        sides[2:, intersects],
        position[intersects],
    )


def _is_left(sides: np.ndarray, edge: np.ndarray, perturbation: int) -> np.ndarray:
    """Test whether points are left of an edge, breaking ties by symbolic perturbation.

    A `perturbation` of 1 shifts points infinitesimally east and even less north; -1 shifts them the opposite way.
    """
    direction = edge["b"] - edge["a"]
    return (
        np.where(
            sides == 0,
            perturbation
            * np.where(direction.imag == 0, direction.real, -direction.imag),
            sides,
        )
        > 0
    )


def _is_line_end(edge: np.ndarray, position: np.ndarray) -> np.ndarray:
    at_first = (edge["role"] & FIRST > 0) & (position == edge["a"])
    return (edge["role"] & LINE > 0) & (
        at_first | ((edge["role"] & LAST > 0) & (position == edge["b"]))
    )


def _contact_events(intersections: _EdgeIntersections) -> list[_Events]:
    """Emit one event per non-collinear intersection, and one at each end of a collinear overlap."""
    pair, e, f, e_sides, f_sides, position = intersections
    a, b, c, d = e["a"], e["b"], f["a"], f["b"]
    collinear, forward = ~f_sides.any(axis=0), a <= b
    low = np.maximum(np.minimum(a, b), np.minimum(c, d))
    high = np.minimum(np.maximum(a, b), np.maximum(c, d))
    first, last = np.where(
        collinear, np.where(forward, [low, high], [high, low]), position
    )
    on_border = f["role"] & BORDER > 0
    no_border = (e["role"] | f["role"]) & BORDER == 0
    e_left = _is_left(e_sides, f, 1).astype(int)
    f_left = _is_left(f_sides, e, -1)
    overlaps = {
        "along": collinear & on_border & (forward == (c <= d)),
        "against": collinear & on_border & (forward != (c <= d)),
        "on_line": collinear & no_border,
    }
    start_events = {
        "pair": pair,
        "edge": e,
        "position": first,
        "at_start": (e_sides[0] == 0) & (first == a),
        "at_end": (e_sides[1] == 0) & (first == b) & (a != b),
        "inside": (on_border & (f_left[0] != f_left[1])) * (e_left[1] - e_left[0]),
        "shared_length": (e["role"] & f["role"] & BORDER) * np.abs(last - first),
        "lines_meet": no_border
        & ((first != last) | ~(_is_line_end(e, first) | _is_line_end(f, first))),
        **overlaps,
    }
    end_events = {
        "pair": pair,
        "edge": e,
        "position": last,
        "at_start": last == a,
        "at_end": last == b,
    }
    end_events.update({name: -1 * delta for name, delta in overlaps.items()})
    return [
        start_events,
        {name: column[collinear] for name, column in end_events.items()},
    ]


def _path_end_events(subject: _EdgeLists, target: _EdgeLists) -> _Events:
    """Emit an enter event where a path starts inside the target geometry, and an exit event where one ends inside."""
    (e, e_pair), (f, f_pair) = subject, target
    at_end, edge = np.nonzero([e["role"] & FIRST, e["role"] & LAST])
    position = np.where(at_end, e["b"][edge], e["a"][edge])
    border = Edges(f["a"], f["b"], f_pair, f_pair).take(
        (f["role"] & BORDER > 0) & np.isin(f_pair, e_pair[edge])
    )
    inside, _ = odd_crossings(border, e_pair[edge], position, position)
    edge, at_end = edge[inside], at_end[inside] == 1
    location = {"position": position[inside], "at_start": ~at_end, "at_end": at_end}
    return {
        "pair": e_pair[edge],
        "edge": e.take(edge),
        **location,
        "inside": np.where(at_end, -1, 1),
    }


def _build_event_table(
    events: _Events, shared_box: np.ndarray, baseline: np.ndarray, of_left: bool
) -> pa.Table:
    """Locate events along their outline. An edge's end maps to the next edge's start so events there share a key.

    Two edges can intersect in several entry pairs. To avoid duplicates, only the pair whose bounding box contains an
    event's position reports it.
    """
    pair = events["pair"]
    edge = events["edge"]
    position = events["position"]
    direction = edge["b"] - edge["a"]
    is_x_major = np.abs(direction.real) >= np.abs(direction.imag)
    sort_key = np.where(
        is_x_major,
        position.real * np.sign(direction.real),
        position.imag * np.sign(direction.imag),
    )
    zeros = np.zeros(len(pair))
    columns = {
        "pair": pair,
        "of_left": np.full(len(pair), of_left),
        "border": edge["role"] & BORDER > 0,
        "number": edge["number"] + events["at_end"],
        "at": np.where(events["at_start"] | events["at_end"], -np.inf, sort_key),
        "x": position.real,
        "swept": edge["swept"] + swept_area(edge["a"], position, baseline[pair]),
        "shared_length": events.get("shared_length", zeros),
        **{
            name: events.get(name, zeros).astype(np.int64)
            for name in ("lines_meet", *STEPS)
        },
    }
    return pa.table(columns).filter(
        _boxes_overlap(_bounds(position, position), shared_box[:, pair])
    )


def _summed(events: pa.Table) -> pa.Table:
    keys = ["pair", "of_left", "border", "number", "at"]
    aggregations = [
        (name, "max" if name in ("x", "swept") else "sum")
        for name in events.column_names[len(keys) :]
    ]
    return (
        events.group_by(keys, use_threads=False)
        .aggregate(aggregations)
        .rename_columns(events.column_names)
    )


def bounded_slices(pairs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices of the batch small enough for their edges and bounding box tests to fit in memory."""
    n_left, n_right = (
        pc.binary_length(pairs[f"{name}_edges"]).to_numpy() / _EDGE_BYTES
        for name in ("left", "right")
    )
    cost = n_left * n_right + _TESTS_PER_EDGE * (n_left + n_right)
    for start, end in zip(*find_run_bounds(np.cumsum(cost) // _BOX_TESTS_PER_BATCH)):
        yield pairs.slice(start, end - start)


def outline_events(pairs: pa.RecordBatch) -> pa.Table:
    """Return the events of each entry pair, aggregated by position.

    Each input row holds two entries' edges and baselines, and their shared bounding box. Where events cancel out, as
    at every vertex of a shared border, one row per pair is kept to record that the geometries intersect.
    """
    shared_box = np.array(
        [pairs[name].to_numpy() for name in ("xmin", "ymin", "xmax", "ymax")]
    )
    left = _unpack_edges(pairs["left_edges"])
    right = _unpack_edges(pairs["right_edges"])
    intersections = _find_intersections(left, right, shared_box)
    swapped = intersections._replace(
        e=intersections.f,
        f=intersections.e,
        e_sides=intersections.f_sides,
        f_sides=intersections.e_sides,
    )
    events_by_side = {
        "left": [*_contact_events(intersections), _path_end_events(left, right)],
        "right": [*_contact_events(swapped), _path_end_events(right, left)],
    }
    table = _summed(
        pa.concat_tables(
            _build_event_table(
                events,
                shared_box,
                pairs[f"{name}_baseline"].to_numpy(),
                of_left=name == "left",
            )
            for name, groups in events_by_side.items()
            for events in groups
        )
    )
    columns = {name: table[name].to_numpy() for name in table.column_names}
    cancelled = ~np.any([columns[step] for step in STEPS], axis=0)
    columns.update(
        number=np.where(cancelled, -1, columns["number"]),
        at=np.where(cancelled, -np.inf, columns["at"]),
    )
    return _summed(pa.table(columns))
