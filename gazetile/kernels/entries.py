"""Builds shape index rows from geometries. See `gazetile.operators.shapes` for the index format."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gazetile.kernels.arrays import (
    Edges,
    edge_boxes,
    enumerate_counts,
    nest,
    path_edges,
    make_struct_array,
    find_run_bounds,
    unnest,
)
from gazetile.kernels.cells import Cells, subdivide
from gazetile.kernels.exact import (
    is_anticlockwise,
    orient_edges,
    odd_crossings,
    side,
    split_edges,
)

# Bit flags for an edge's role. An edge with neither BORDER nor LINE set has zero length and represents a point.
BORDER = 1
LINE = 2
FIRST = 4
LAST = 8

# Edge record of an outline entry. `number` is the edge's sequence number in its shape, with a gap of one between paths.
# `swept` is the cumulative signed area between the shape's baseline and the path up to the edge.
OUTLINE_EDGE = np.dtype(
    [("a", "<c16"), ("b", "<c16"), ("role", "<i4"), ("number", "<i4"), ("swept", "<f8")]
)

Entries = tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]


def orient_polygon_edges(polygons: pa.Array) -> Edges:
    """Return polygon edges in ring order. For valid polygons, shells are oriented anticlockwise and holes clockwise."""
    xy, ring_idx, polygon_idx, row_idx = unnest(polygons, 3)
    edges = path_edges(xy, ring_idx, row_idx[polygon_idx])
    is_shell = np.diff(polygon_idx, prepend=-1) != 0
    is_forward = is_anticlockwise(edges) == is_shell[edges.path]
    starts, ends = find_run_bounds(edges.path)
    edge_idx = np.arange(len(is_forward))
    reversed_idx = np.repeat(starts + ends - 1, ends - starts) - edge_idx
    return orient_edges(edges, is_forward).take(
        np.where(is_forward, edge_idx, reversed_idx)
    )


def _line_edges(lines: pa.Array) -> Edges:
    """Return the edges of each line. A degenerate line with identical vertices produces one zero-length edge."""
    xy, line_idx, row_idx = unnest(lines, 2)
    edges = path_edges(xy, line_idx, row_idx)
    degenerate_idx = np.setdiff1d(np.arange(len(row_idx)), edges.path)
    points = xy[np.searchsorted(line_idx, degenerate_idx)]
    return Edges(
        *map(
            np.concatenate,
            zip(edges, (points, points, degenerate_idx, row_idx[degenerate_idx])),
        )
    )


def _all_edges(geoms: pa.StructArray) -> tuple[Edges, np.ndarray]:
    """Convert every ring, line and point to a path, and return the edges grouped by row along with their roles."""
    points, point_rows = unnest(geoms.field("points"), 1)
    parts = [
        orient_polygon_edges(geoms.field("polygons")),
        _line_edges(geoms.field("lines")),
        Edges(points, points, np.arange(len(points)), point_rows),
    ]
    roles = []
    for part, kind in zip(parts, (BORDER, LINE, 0)):
        starts, ends = find_run_bounds(part.path)
        role = np.full(len(part.a), kind, np.int32)
        role[starts] |= FIRST
        role[ends - 1] |= LAST
        roles.append(role)
    edges = Edges(*map(np.concatenate, zip(*parts)))
    order = np.argsort(edges.row, kind="stable")
    role = np.concatenate(roles)[order]
    return edges.take(order)._replace(path=np.cumsum(role & FIRST > 0) - 1), role


def _build_proxy_edges(border: Edges, cells: Cells, cell_edges: Edges) -> Edges:
    """Build vertical proxy edges east of each cell that preserve the eastward ray-casting parity of its omitted edges.

    That parity can change only at the latitude of a `cell_edges` vertex east of the cell, so one test of the cell's
    corner against the full border determines the rest. In `cell_edges` and the result, `row` holds the cell index.
    """
    south = cells.low[:, 1] - np.abs(cells.low[:, 1]) - 1
    east, north = (cells.high + np.abs(cells.high) + 1).T
    is_east = [
        endpoints.real > cells.high[cell_edges.row, 0]
        for endpoints in (cell_edges.a, cell_edges.b)
    ]
    endpoints = np.append(cell_edges.a[is_east[0]], cell_edges.b[is_east[1]])
    cell_idx = np.append(cell_edges.row[is_east[0]], cell_edges.row[is_east[1]])
    corner = cells.low[:, 0] + 1j * cells.low[:, 1]
    all_cell_idx = np.arange(len(cells.row))
    crossings = (
        odd_crossings(border, cells.row, corner, corner)[0],
        odd_crossings(cell_edges, all_cell_idx, corner, corner)[0],
    )
    in_y_range = (cells.low[cell_idx, 1] < endpoints.imag) & (
        endpoints.imag <= cells.high[cell_idx, 1]
    )
    full_height_idx = np.flatnonzero(
        np.bincount(
            np.concatenate([*crossings, cell_idx[in_y_range]]),
            minlength=len(all_cell_idx),
        )
        % 2
    )
    cell_idx = np.append(cell_idx[in_y_range], full_height_idx)
    top = np.append(endpoints.imag[in_y_range], north[full_height_idx])
    return Edges(
        east[cell_idx] + 1j * south[cell_idx],
        east[cell_idx] + 1j * top,
        cell_idx,
        cell_idx,
    )


def _collect_cell_edges(
    edges: Edges,
    edge_table: np.ndarray,
    cells: Cells,
    edge_idx: np.ndarray,
    cell_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Group (edge, cell) pairs by cell and return each cell's edge count and edges: `edge_table` rows, then proxies."""
    is_border = edge_table["role"] & BORDER > 0
    border = edges if is_border.all() else edges.take(is_border)
    is_border_pair = is_border[edge_idx]
    proxy_edges = _build_proxy_edges(
        border,
        cells,
        edges.take(edge_idx[is_border_pair])._replace(row=cell_idx[is_border_pair]),
    )
    cell_idx = np.append(cell_idx, proxy_edges.row)
    cell_edges = np.concatenate(
        [edge_table.take(edge_idx), _build_edge_table(proxy_edges, BORDER)]
    ).take(np.argsort(cell_idx, kind="stable"))
    return np.bincount(cell_idx, minlength=len(cells.row)), cell_edges


def _entries(
    edges: Edges, edge_table: np.ndarray
) -> tuple[Cells, np.ndarray, np.ndarray]:
    """Return the cells that the shapes intersect, the edge count per cell, and the edges grouped by cell."""
    cells, edge_idx, cell_idx = subdivide(edges)
    counts, cell_edges = _collect_cell_edges(
        edges, edge_table, cells, edge_idx, cell_idx
    )
    return cells.take(counts > 0), counts[counts > 0], cell_edges


def _build_edge_table(edges: Edges, role: np.ndarray | int) -> np.ndarray:
    edge_table = np.zeros(len(edges.a), OUTLINE_EDGE)
    edge_table["a"], edge_table["b"], edge_table["role"] = edges.a, edges.b, role
    return edge_table


def _cell_columns(cells: Cells) -> dict[str, np.ndarray]:
    (xmin, ymin), (xmax, ymax) = cells.low.T, cells.high.T
    return {
        "grid_level": cells.level,
        "xmin": xmin,
        "ymin": ymin,
        "xmax": xmax,
        "ymax": ymax,
    }


def edge_lists(edge_table: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Convert consecutive runs of an edge table, sized by `counts`, to Spark-compatible lists of structs."""
    a, b = edge_table["a"], edge_table["b"]
    return nest(
        make_struct_array(
            ax=a.real, ay=a.imag, bx=b.real, by=b.imag, role=edge_table["role"]
        ),
        counts,
    )


def edges_near_boxes(
    a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edge count and edges each box needs for point-in-polygon tests against border edges `a` to `b`.

    The border may itself be an edge list built by this function for a box enclosing all the given boxes.
    """
    border = Edges(a, b, *np.zeros((2, len(a)), np.int64))
    edge_low, edge_high = edge_boxes(border)
    candidates = [
        np.flatnonzero(((edge_low <= box_high) & (box_low <= edge_high)).all(axis=1))
        for box_low, box_high in zip(low, high)
    ]
    cell_idx, _ = enumerate_counts(np.array(list(map(len, candidates))))
    boxes = Cells(*np.zeros((2, len(low)), np.int64), low, high)
    return _collect_cell_edges(
        border,
        _build_edge_table(border, BORDER),
        boxes,
        np.concatenate(candidates),
        cell_idx,
    )


def _mark_line_endpoints(edges: Edges, role: np.ndarray) -> tuple[Edges, np.ndarray]:
    """Set FIRST on edges that start at either endpoint of their line, and LAST on edges that end at one.

    Edges that pass through an endpoint are split there. The endpoint lies exactly on the edge, so no rounding occurs.
    """
    starts, ends = find_run_bounds(edges.path)
    kind = role[starts] & (BORDER | LINE)
    endpoints = np.array([edges.a[starts], edges.b[ends - 1]])
    edge_idx = np.tile(np.flatnonzero(role & LINE), 2)
    a = edges.a[edge_idx]
    b = edges.b[edge_idx]
    endpoint = endpoints[:, edges.path[role & LINE > 0]].ravel()
    is_interior = (
        (side(a, b, endpoint) == 0)
        & (np.minimum(a, b) < endpoint)
        & (endpoint < np.maximum(a, b))
    )
    if is_interior.any():
        parts = split_edges(
            edges, edge_idx[is_interior], endpoint[is_interior]
        ), edges.take(edges.a == edges.b)
        edges = Edges(*map(np.concatenate, zip(*parts)))
        edges = edges.take(np.argsort(edges.path, kind="stable"))
    is_endpoint = [
        (vertex == endpoints[:, edges.path]).any(axis=0)
        for vertex in (edges.a, edges.b)
    ]
    return edges, kind[edges.path] | FIRST * is_endpoint[0] | LAST * is_endpoint[1]


def lookup_entries(geoms: pa.StructArray) -> Entries:
    """Return the batch row index and columns for each cell a geometry intersects, with edges as SQL-readable structs."""
    edges, role = _mark_line_endpoints(*_all_edges(geoms))
    cells, counts, cell_edges = _entries(edges, _build_edge_table(edges, role))
    return cells.row, {**_cell_columns(cells), "edges": edge_lists(cell_edges, counts)}


def outline_entries(geoms: pa.StructArray) -> Entries:
    """Build entries like `lookup_entries`, but with binary-packed edges that include their position along the outline."""
    edges, role = _all_edges(geoms)
    starts, ends = find_run_bounds(edges.row)
    baseline = edges.a.imag[starts]
    edge_areas = swept_area(edges.a, edges.b, baseline[edges.row])
    # Subtract each path's total at its last edge to reset the cumulative sum and limit floating-point error.
    edge_areas[role & LAST > 0] -= np.bincount(edges.path, edge_areas)
    edge_numbers = np.arange(len(role)) + edges.path
    edge_table = _build_edge_table(edges, role)
    edge_table["number"], edge_table["swept"] = (
        edge_numbers - edge_numbers[starts][edges.row],
        np.cumsum(edge_areas) - edge_areas,
    )

    cells, counts, cell_edges = _entries(edges, edge_table)
    offsets = np.append(0, np.cumsum(counts))
    buffers = [
        None,
        pa.py_buffer((offsets * cell_edges.itemsize).astype(np.int32)),
        pa.py_buffer(cell_edges.tobytes()),
    ]
    return cells.row, {
        **_cell_columns(cells),
        "edges": pa.Array.from_buffers(pa.binary(), len(counts), buffers),
        "has_outline": np.minimum(cell_edges["a"].real, cell_edges["b"].real)[
            offsets[:-1]
        ]
        <= cells.high[:, 0],
        "has_path_end": np.bitwise_or.reduceat(cell_edges["role"], offsets[:-1])
        & (FIRST | LAST)
        > 0,
        "n_edges": (ends - starts)[cells.row].astype(np.int32),
        "baseline": baseline[cells.row],
    }


def swept_area(a: np.ndarray, b: np.ndarray, baseline: np.ndarray) -> np.ndarray:
    """Return the signed area between each edge and the baseline latitude. An anticlockwise ring sums to its area."""
    return (a.real - b.real) * ((a.imag - baseline) + (b.imag - baseline)) / 2
