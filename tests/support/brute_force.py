"""Brute-force reference geometry algorithms, using exact rational arithmetic where precision matters."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np


def rings(geom: dict) -> list[list[dict]]:
    return [ring for polygon in geom["polygons"] for ring in polygon]


def paths(geom: dict) -> list[list[dict]]:
    return rings(geom) + geom["lines"] + [[point, point] for point in geom["points"]]


def vertices(geom: dict) -> list[tuple[float, float]]:
    return [
        (v["x"], v["y"])
        for path in rings(geom) + geom["lines"] + [geom["points"]]
        for v in path
    ]


def bounds(geom: dict) -> tuple[float, float, float, float]:
    xs, ys = zip(*vertices(geom))
    return min(xs), min(ys), max(xs), max(ys)


def boxes_intersect(box_a: tuple, box_b: tuple) -> bool:
    return all(
        box_a[axis] <= box_b[axis + 2] and box_b[axis] <= box_a[axis + 2]
        for axis in (0, 1)
    )


def edges(polylines: list[list[dict]]) -> np.ndarray:
    return np.array(
        [
            (a["x"], a["y"], b["x"], b["y"])
            for path in polylines
            for a, b in pairwise(path)
        ]
    ).reshape(-1, 4)


def _cast_ray(segments: np.ndarray, x: float, y: float) -> tuple[bool, bool]:
    """Return whether (x, y) lies on a segment, and whether an eastward ray crosses an odd number of segments."""
    on_edge, odd_crossings = False, False
    for ax, ay, bx, by in segments[
        (segments[:, 1] - y) * (segments[:, 3] - y) <= 0
    ].tolist():
        east_of_position = x < min(ax, bx)
        if min(ax, bx) <= x <= max(ax, bx):
            fax, fay, fbx, fby, fx, fy = map(Fraction, (ax, ay, bx, by, x, y))
            orientation = (fbx - fax) * (fy - fay) - (fby - fay) * (fx - fax)
            on_edge |= orientation == 0
            east_of_position = (orientation > 0) == (by > ay)
        odd_crossings ^= (ay > y) != (by > y) and east_of_position
    return on_edge, odd_crossings


def classify_positions(
    geom: dict, positions: list[tuple[float, float]]
) -> list[tuple[bool, bool, bool]]:
    """Return (in polygon interior, on polygon boundary, on a point or line interior) flags for each position."""
    boundary, flags = edges(rings(geom)), []
    for x, y in positions:
        on_boundary, odd_crossings = _cast_ray(boundary, x, y)
        point = {"x": x, "y": y}
        on_line = any(
            point not in (line[0], line[-1]) and _cast_ray(edges([line]), x, y)[0]
            for line in geom["lines"]
        )
        flags.append(
            (
                odd_crossings and not on_boundary,
                on_boundary,
                on_line or point in geom["points"],
            )
        )
    return flags


def even_odd_area(geom: dict) -> float:
    """Compute the even-odd area of rings that may cross, summed over horizontal strips with no edge crossings."""
    ax, ay, bx, by = edges(rings(geom)).T
    non_horizontal = ay != by
    ax, ay, by, slope = (
        ax[non_horizontal],
        ay[non_horizontal],
        by[non_horizontal],
        (bx - ax)[non_horizontal] / (by - ay)[non_horizontal],
    )
    total = 0.0
    for low, high in pairwise(np.unique(np.append(ay, by))):
        spans_strip = (np.minimum(ay, by) <= low) & (high <= np.maximum(ay, by))
        x_bottom, x_top = (
            ax[spans_strip] + slope[spans_strip] * (y - ay[spans_strip])
            for y in (low, high)
        )
        dx_bottom = x_bottom[:, None] - x_bottom
        dx_top = x_top[:, None] - x_top
        crosses = dx_bottom * dx_top < 0
        for start, end in pairwise(
            np.unique([0, 1, *(dx_bottom[crosses] / (dx_bottom - dx_top)[crosses])])
        ):
            xs = np.sort(x_bottom + (x_top - x_bottom) * (start + end) / 2)
            total += (xs[1::2] - xs[::2]).sum() * (end - start) * (high - low)
    return float(total)


def distances(polylines: list[list[dict]], positions) -> np.ndarray:
    """Return the distance from each position to the nearest polyline."""
    ax, ay, bx, by = edges(polylines).T
    dx, dy = bx - ax, by - ay
    squared_length = np.where((dx == 0) & (dy == 0), 1, dx * dx + dy * dy)
    min_distances = []
    for x, y in positions:
        t = np.clip(((x - ax) * dx + (y - ay) * dy) / squared_length, 0, 1)
        min_distances.append(np.hypot(x - ax - t * dx, y - ay - t * dy).min())
    return np.array(min_distances)


def covered_length(
    boundary: np.ndarray, a: tuple[float, float], b: tuple[float, float]
) -> float:
    """Return the length of the segment from `a` to `b` that lies inside or on the `boundary` edges."""
    low = np.minimum(boundary[:, :2], boundary[:, 2:])
    high = np.maximum(boundary[:, :2], boundary[:, 2:])
    candidate_edges = boundary[
        ((low <= np.maximum(a, b)) & (np.minimum(a, b) <= high)).all(axis=1)
    ]
    (ax, ay), (bx, by), breakpoints, collinear_intervals = (
        map(Fraction, a),
        map(Fraction, b),
        {0, 1},
        [],
    )
    dx, dy = bx - ax, by - ay
    for px, py, qx, qy in (map(Fraction, edge) for edge in candidate_edges.tolist()):
        p_side, q_side = (
            dx * (y - ay) - dy * (x - ax) for x, y in ((px, py), (qx, qy))
        )
        t_p, t_q = (
            (dx * (x - ax) + dy * (y - ay)) / (dx * dx + dy * dy)
            for x, y in ((px, py), (qx, qy))
        )
        if p_side == q_side == 0:
            collinear_intervals.append(sorted((t_p, t_q)))
            breakpoints |= {t_p, t_q}
        elif p_side * q_side <= 0:
            breakpoints.add(t_p + (t_q - t_p) * p_side / (p_side - q_side))
    covered_fraction = 0
    for start, end in pairwise(sorted(t for t in breakpoints if 0 <= t <= 1)):
        t_mid = Fraction(start + end) / 2
        on_boundary = any(
            t_min <= t_mid <= t_max for t_min, t_max in collinear_intervals
        )
        covered_fraction += (end - start) * (
            on_boundary
            or any(_cast_ray(boundary, float(ax + t_mid * dx), float(ay + t_mid * dy)))
        )
    return float(covered_fraction) * float(np.hypot(float(dx), float(dy)))
