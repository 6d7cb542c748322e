"""Polygon splitting and clipping along lines of longitude and latitude."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gazetile.kernels.arrays import (
    Edges,
    coordinates,
    edge_boxes,
    in_slices,
    nest,
    polygons_array,
    make_struct_array,
    find_run_bounds,
)
from gazetile.kernels.entries import (
    OUTLINE_EDGE,
    edge_lists,
    edges_near_boxes,
    orient_polygon_edges,
)
from gazetile.kernels.exact import crossing_points, odd_crossings, side, split_edges
from gazetile.kernels.rings import (
    assemble_polygons,
    build_closed_rings,
    find_contacts,
    even_odd_borders,
)

# Rounding cut vertices can shift a tile's border by a few ULPs, so tile bounds are padded by this margin when
# collecting edges.
TILE_MARGIN = 1e-9

_BOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")


def _make_unnumbered_edges(a: np.ndarray, b: np.ndarray) -> Edges:
    zero_indices = np.zeros(len(a), np.int64)
    return Edges(a, b, zero_indices, zero_indices)


def _split_in_half(
    border: Edges, centre: complex, normal: complex
) -> tuple[Edges, Edges]:
    """Split a border along the line through `centre` perpendicular to `normal`, returning the negative side first.

    No edge may cross the line. Each half is closed along it wherever incoming and outgoing edges are unbalanced.
    """
    a = (border.a - centre) / normal
    b = (border.b - centre) / normal
    distance_sum = a.real + b.real
    is_lower = (distance_sum < 0) | (
        (distance_sum == 0) & (((border.b - border.a) / normal).imag > 0)
    )
    cut_vertices = np.unique(np.append(border.a[a.real == 0], centre))
    in_degree = np.bincount(
        np.searchsorted(cut_vertices, border.b[is_lower & (b.real == 0)]),
        minlength=len(cut_vertices),
    )
    out_degree = np.bincount(
        np.searchsorted(cut_vertices, border.a[is_lower & (a.real == 0)]),
        minlength=len(cut_vertices),
    )
    net_flow = np.cumsum(in_degree - out_degree)
    gap_idx = np.flatnonzero(net_flow)
    start = cut_vertices[gap_idx + (net_flow[gap_idx] < 0)]
    end = cut_vertices[gap_idx + (net_flow[gap_idx] > 0)]
    return (
        _make_unnumbered_edges(
            np.append(border.a[is_lower], start), np.append(border.b[is_lower], end)
        ),
        _make_unnumbered_edges(
            np.append(border.a[~is_lower], end), np.append(border.b[~is_lower], start)
        ),
    )


def _count_vertices_near_edges(a: complex, b: complex, vertices: np.ndarray) -> int:
    """Count the vertices within rounding error of the edge from `a` to `b`. `vertices` must be sorted."""
    tolerance = 8 * math.ulp(abs(a) + abs(b))
    first, last = np.searchsorted(
        vertices, [min(a.real, b.real) - tolerance, max(a.real, b.real) + tolerance]
    )
    local_xy = (vertices[first:last] - a) / (b - a)
    margin = tolerance / abs(b - a)
    return np.count_nonzero(
        (np.abs(local_xy.imag) <= margin)
        & (np.abs(local_xy.real - 0.5) <= 0.5 + margin)
    )


def _insert_cut_vertices(border: Edges, centre: complex) -> Edges:
    """Insert a vertex wherever the border crosses the horizontal or vertical line through `centre`.

    Rounding a new vertex slightly shifts a sloped edge. If another vertex is within that error, the border is rebuilt.
    """
    edge_idx, axis = np.nonzero(
        np.sign(coordinates(border.a - centre))
        * np.sign(coordinates(border.b - centre))
        < 0
    )
    a, b = border.a[edge_idx], border.b[edge_idx]
    cut_origin = np.where(axis == 0, centre.real, centre.imag * 1j)
    cut_vertices = crossing_points(
        a, b, cut_origin, cut_origin + np.where(axis == 0, 1j, 1)
    )
    vertices = np.sort(np.append(border.a, cut_vertices))
    n_expected = 2 + np.bincount(edge_idx)[edge_idx]
    border = split_edges(border, edge_idx, cut_vertices)
    if any(
        _count_vertices_near_edges(a[k], b[k], vertices) > n_expected[k]
        for k in np.flatnonzero((a.real != b.real) & (a.imag != b.imag))
    ):
        rebuilt_borders, _ = even_odd_borders(
            _make_unnumbered_edges(border.a, border.b)
        )
        return _insert_cut_vertices(
            rebuilt_borders.get(0, border.take(slice(0))), centre
        )
    return border


def _split_into_quadrants(
    border: Edges, centre: complex
) -> tuple[Edges, Edges, Edges, Edges]:
    """Split a border at `centre` into its south-west, south-east, north-west and north-east quadrants."""
    west, east = _split_in_half(_insert_cut_vertices(border, centre), centre, 1)
    (south_west, north_west), (south_east, north_east) = _split_in_half(
        west, centre, 1j
    ), _split_in_half(east, centre, 1j)
    return south_west, south_east, north_west, north_east


class _QuadtreeLeaf(NamedTuple):
    quad: str
    shape: list
    reach: np.ndarray


def _build_quadtree_leaves(
    border: Edges, quad: str, max_points: int, depth: int, reach: np.ndarray
) -> list[_QuadtreeLeaf]:
    """Split a shape into quadrants, recursing on pieces over `max_points` for at most `depth` levels in total.

    The leaves partition the box `reach`. A cut line belongs to its east or north side. An empty quadrant or half is
    assigned to its neighbour, because the shape's border may run along the cut line.
    """
    centre = [
        axis.min() + (axis.max() - axis.min()) / 2
        for axis in (border.a.real, border.a.imag)
    ]
    quadrant_leaves = []
    for digit, quadrant in enumerate(_split_into_quadrants(border, complex(*centre))):
        n_edges = len(quadrant.a)
        polygons = (
            assemble_polygons(quadrant) if n_edges <= max_points or depth == 1 else []
        )
        if depth > 1 and n_edges + sum(map(len, polygons)) > max_points:
            quadrant_leaves.append(
                _build_quadtree_leaves(
                    quadrant, f"{quad}{digit}", max_points, depth - 1, reach
                )
            )
        else:
            quadrant_leaves.append(
                [
                    _QuadtreeLeaf(
                        f"{quad}{digit}",
                        build_closed_rings(quadrant, polygons),
                        reach.copy(),
                    )
                ]
                if polygons
                else []
            )
    south_west, south_east, north_west, north_east = quadrant_leaves
    west = south_west + north_west
    east = south_east + north_east
    for lower_leaves, upper_leaves, axis in (
        (west, east, 0),
        (south_west, north_west, 1),
        (south_east, north_east, 1),
    ):
        if lower_leaves and upper_leaves:
            for leaf in lower_leaves:
                leaf.reach[2 + axis] = min(
                    leaf.reach[2 + axis], math.nextafter(centre[axis], -math.inf)
                )
            for leaf in upper_leaves:
                leaf.reach[axis] = max(leaf.reach[axis], centre[axis])
    return sum(quadrant_leaves, [])


def _borders(polygons: pa.Array) -> Iterator[tuple[int, Edges]]:
    """Yield (row index, border) for each row with valid polygons, inserting a vertex wherever two rings touch."""
    border = orient_polygon_edges(polygons)
    n_rings = np.bincount(
        border.row[find_run_bounds(border.path)[0]], minlength=len(polygons)
    )
    candidate_idx = np.flatnonzero(n_rings[border.row] > 1)
    contacts = find_contacts(border.take(candidate_idx))
    border = split_edges(
        border, candidate_idx[contacts.touched_edge], contacts.touching_vertex
    )
    for start, end in zip(*find_run_bounds(border.row)):
        yield border.row[start], border.take(slice(start, end))


def _get_original_edges(
    border: Edges, inherited_edges: pa.Scalar
) -> tuple[np.ndarray, np.ndarray]:
    """Return the place's original edge endpoints, from `inherited_edges` if already split or else from `border`."""
    if not inherited_edges.is_valid:
        return border.a, border.b
    ax, ay, bx, by, _ = (field.to_numpy() for field in inherited_edges.values.flatten())
    return ax + 1j * ay, bx + 1j * by


def _build_piece_lists(
    n_pieces: np.ndarray, shapes: list, edges: list, reaches: list, **keys: pa.Array
) -> pa.Array:
    """Build a list of (keys, polygons, edges, reach) structs for each row, one per piece."""
    edge_array = edge_lists(
        np.concatenate([np.empty(0, OUTLINE_EDGE), *edges]),
        [len(piece_edges) for piece_edges in edges],
    )
    reach = make_struct_array(**dict(zip(_BOX_FIELDS, np.reshape(reaches, (-1, 4)).T)))
    return nest(
        make_struct_array(
            **keys, polygons=polygons_array(shapes), edges=edge_array, reach=reach
        ),
        n_pieces,
    )


@in_slices
def cut(
    polygons: pa.Array,
    edges: pa.Array,
    reaches: pa.Array,
    max_points: pa.Array,
    depth: pa.Array,
) -> pa.Array:
    """Split each row by bounding box quadrant into (quad, polygons, edges, reach) pieces. Null rows produce none."""
    leaves, original_edges, n_pieces = [], [], np.zeros(len(polygons), np.int64)
    for row, border in _borders(polygons):
        reach = np.array([*reaches[row].as_py().values()])
        if row_leaves := _build_quadtree_leaves(
            border, "", max_points[row].as_py(), depth[row].as_py(), reach
        ):
            low, high = np.hsplit(np.array([leaf.reach for leaf in row_leaves]), 2)
            counts, leaf_edges = edges_near_boxes(
                *_get_original_edges(border, edges[row]),
                low - TILE_MARGIN,
                high + TILE_MARGIN,
            )
            n_pieces[row] = len(row_leaves)
            leaves += row_leaves
            original_edges += np.split(leaf_edges, np.cumsum(counts)[:-1])
    quads = pa.array([leaf.quad for leaf in leaves], pa.string())
    return _build_piece_lists(
        n_pieces,
        [leaf.shape for leaf in leaves],
        original_edges,
        [leaf.reach for leaf in leaves],
        quad=quads,
    )


def _intersects_box(border: Edges, low: np.ndarray, high: np.ndarray) -> bool:
    """Check whether a shape intersects a closed box: an edge meets the box, or a box corner is inside the shape."""
    corners = np.array(
        [complex(x, y) for x in (low[0], high[0]) for y in (low[1], high[1])]
    )
    edge_low, edge_high = edge_boxes(border)
    a, b, *_ = border.take(((edge_low <= high) & (low <= edge_high)).all(axis=1))
    if (
        np.abs(sum(side(a, b, np.full(len(a), corner)) for corner in corners))
        < len(corners)
    ).any():
        return True
    return (
        len(odd_crossings(border, np.zeros(1, np.int64), corners[:1], corners[:1])[0])
        > 0
    )


def _iter_intersecting_blocks(
    border: Edges,
    own: Edges,
    first: np.ndarray,
    last: np.ndarray,
    size: float,
    width: int,
) -> Iterator[tuple]:
    """Bisect grid cells `first` to `last` down to `width` cells per side, yielding blocks that intersect the shape."""
    low, high = first * size, (last + 1) * size
    _, block_edges = edges_near_boxes(
        own.a, own.b, low[None] - TILE_MARGIN, high[None] + TILE_MARGIN
    )
    own = _make_unnumbered_edges(block_edges["a"], block_edges["b"])
    if not _intersects_box(own, low, high):
        return
    if (last - first < width).all():
        yield (*first, *last), build_closed_rings(
            border, assemble_polygons(border)
        ), block_edges, (*low, *np.nextafter(high, -np.inf))
        return
    middle = (first + last + 1) // 2
    for quadrant, is_upper in zip(
        _split_into_quadrants(border, complex(*middle * size)),
        ((0, 0), (1, 0), (0, 1), (1, 1)),
    ):
        start = np.where(is_upper, middle, first)
        end = np.where(is_upper, last, middle - 1)
        if (start <= end).all():
            yield from _iter_intersecting_blocks(quadrant, own, start, end, size, width)


@in_slices
def cut_along_grid(
    polygons: pa.Array, edges: pa.Array, spans: pa.Array, size: float, width: int
) -> pa.Array:
    """Split each row into (span, polygons, edges, reach) pieces covering at most `width` grid cells per side.

    A span holds the first and last cell indices on each axis. Rows with a null span produce no pieces.
    """
    borders = dict(_borders(polygons))
    empty_border = _make_unnumbered_edges(*np.empty((2, 0), complex))
    pieces, n_pieces = [], np.zeros(len(polygons), np.int64)
    for row in np.flatnonzero(spans.is_valid()):
        border, (first, last) = borders.get(row, empty_border), np.reshape(
            [*spans[row].as_py().values()], (2, 2)
        )
        row_pieces = list(
            _iter_intersecting_blocks(
                border,
                _make_unnumbered_edges(*_get_original_edges(border, edges[row])),
                first,
                last,
                size,
                width,
            )
        )
        n_pieces[row] = len(row_pieces)
        pieces += row_pieces
    piece_spans, shapes, original_edges, reaches = (
        [piece[field_idx] for piece in pieces] for field_idx in range(4)
    )
    span = make_struct_array(
        **dict(zip(_BOX_FIELDS, np.array(piece_spans, np.int64).reshape(-1, 4).T))
    )
    return _build_piece_lists(n_pieces, shapes, original_edges, reaches, span=span)


@in_slices
def clip(polygons: pa.Array, boxes: pa.Array) -> pa.Array:
    """Clip each row's polygons to the corresponding box."""
    shapes = [[] for _ in polygons]
    for row, border in _borders(polygons):
        xmin, ymin, xmax, ymax = boxes[row].as_py().values()
        border = _split_into_quadrants(
            _split_into_quadrants(border, complex(xmin, ymin))[-1], complex(xmax, ymax)
        )[0]
        shapes[row] = build_closed_rings(border, assemble_polygons(border))
    return polygons_array(shapes)
