"""Geometric predicates that are robust to floating-point rounding errors."""

from __future__ import annotations

import numpy as np

from gazetile.kernels.arrays import Edges, enumerate_counts, find_run_bounds

# The sign of a floating-point cross product is reliable above this bound, relative to its two terms (Shewchuk, 1997).
_ORIENTATION_ERROR_BOUND = 4e-16
_RAY_TESTS_PER_BATCH = 200_000


def _as_integers(*positions: complex) -> tuple[int, ...]:
    """Return a common denominator, followed by the numerator of each x and y coordinate."""
    ratios = [
        value.as_integer_ratio()
        for position in positions
        for value in (position.real, position.imag)
    ]
    scale = max(denominator for _, denominator in ratios)
    return scale, *(
        numerator * (scale // denominator) for numerator, denominator in ratios
    )


def side(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Return the orientation of `p` relative to the line from `a` to `b`: 1 if left, -1 if right, 0 if collinear."""
    ab, ap = b - a, p - a
    det_left = ab.real * ap.imag
    det_right = ab.imag * ap.real
    sides = np.sign(det_left - det_right)
    needs_exact = (
        np.abs(det_left - det_right)
        < _ORIENTATION_ERROR_BOUND * (np.abs(det_left) + np.abs(det_right))
    ) & (p != b)
    for i in np.flatnonzero(needs_exact):
        _, ax, ay, bx, by, px, py = _as_integers(a[i], b[i], p[i])
        cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        sides[i] = (cross > 0) - (cross < 0)
    return sides


def crossing_points(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Intersect each edge `a`-`b` with the line through `c` and `d`, rounding to the nearest representable point."""
    points = []
    for endpoints in zip(a.tolist(), b.tolist(), c.tolist(), d.tolist()):
        scale, ax, ay, bx, by, cx, cy, dx, dy = _as_integers(*endpoints)
        cross_a = (dx - cx) * (ay - cy) - (dy - cy) * (ax - cx)
        cross_b = (dx - cx) * (by - cy) - (dy - cy) * (bx - cx)
        divisor = (cross_a - cross_b) * scale
        points.append(
            complex(
                (bx * cross_a - ax * cross_b) / divisor,
                (by * cross_a - ay * cross_b) / divisor,
            )
        )
    return np.array(points, complex)


def odd_crossings(
    edges: Edges,
    row: np.ndarray,
    origin: np.ndarray,
    toward: np.ndarray,
    by_path: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Cast rays eastward and return those that cross the edges of their row an odd number of times.

    With `by_path`, crossings are counted per path and the result is (ray, path) pairs. Each ray starts at an
    infinitesimal offset from `origin` in the direction of `toward`, which must not be below `origin`. On a jagged
    border every ray spans a large fraction of the edges, so edges are tested in batches.
    """

    def filter_odd_counts(keys: np.ndarray) -> np.ndarray:
        distinct, counts = np.unique(keys, return_counts=True)
        return distinct[counts % 2 == 1]

    sort_key = row + 1j * origin.imag
    order = np.argsort(sort_key)
    ray_bounds = [
        np.searchsorted(sort_key[order], edges.row + 1j * endpoint.imag)
        for endpoint in (edges.a, edges.b)
    ]
    lowest_ray = np.minimum(*ray_bounds)
    n_rays = np.abs(ray_bounds[0] - ray_bounds[1])
    batch_results = [np.empty(0, np.int64)]
    for start, end in zip(*find_run_bounds(np.cumsum(n_rays) // _RAY_TESTS_PER_BATCH)):
        edge, offset = enumerate_counts(n_rays[start:end])
        edge += start
        ray = order[lowest_ray[edge] + offset]
        a, b = edges.a[edge], edges.b[edge]
        sides = side(a, b, origin[ray])
        collinear = sides == 0
        sides[collinear] = side(a[collinear], b[collinear], toward[ray[collinear]])
        hit = sides == np.sign(b.imag - a.imag)
        batch_results.append(
            filter_odd_counts(ray[hit] + by_path * len(row) * edges.path[edge[hit]])
        )
    path, ray = np.divmod(
        filter_odd_counts(np.concatenate(batch_results)), max(len(row), 1)
    )
    return ray, path


def is_anticlockwise(edges: Edges) -> np.ndarray:
    """Return whether each edge's ring is anticlockwise. Edges must form simple rings and be in ring order."""
    starts, ends = find_run_bounds(edges.path)
    min_idx = np.lexsort((edges.a.imag, edges.a.real, edges.path))[starts]
    prev_idx = np.where(min_idx == starts, ends, min_idx) - 1
    return np.repeat(
        side(edges.a[prev_idx], edges.a[min_idx], edges.b[min_idx]) > 0, ends - starts
    )


def orient_edges(edges: Edges, forward: np.ndarray) -> Edges:
    """Reverse the edges for which `forward` is false."""
    return edges._replace(
        a=np.where(forward, edges.a, edges.b), b=np.where(forward, edges.b, edges.a)
    )


def split_edges(edges: Edges, edge_idx: np.ndarray, split_points: np.ndarray) -> Edges:
    """Split edge `edge_idx[i]` at `split_points[i]`, for every i."""
    all_idx = np.arange(len(edges.a))
    parent_idx = np.concatenate([all_idx, edge_idx, all_idx])
    vertices = np.concatenate([edges.a, split_points, edges.b])
    direction = (edges.b - edges.a)[parent_idx]
    order = np.lexsort(
        (
            vertices.imag * np.sign(direction.imag),
            vertices.real * np.sign(direction.real),
            parent_idx,
        )
    )
    parent_idx = parent_idx[order]
    vertices = vertices[order]
    starts = np.flatnonzero(
        (parent_idx[1:] == parent_idx[:-1]) & (vertices[1:] != vertices[:-1])
    )
    return Edges(
        vertices[starts],
        vertices[starts + 1],
        edges.path[parent_idx[starts]],
        edges.row[parent_idx[starts]],
    )
