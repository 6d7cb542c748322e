"""Find a geometry's self-intersections and assemble unordered border edges into valid polygons."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cmp_to_key
from itertools import count
from typing import NamedTuple

import numpy as np

from gazetile.kernels.arrays import Edges, find_run_bounds
from gazetile.kernels.cells import find_candidate_edge_pairs
from gazetile.kernels.exact import (
    is_anticlockwise,
    crossing_points,
    orient_edges,
    odd_crossings,
    side,
    split_edges,
)

# Rounding an intersection point can introduce new crossings. A geometry that still has crossings after this many
# passes is rounded to progressively lower precision, which guarantees termination.
_EXACT_PASSES = 6
_MAX_DECIMALS = 13


class Contacts(NamedTuple):
    """Intersecting edge pairs `i < j`, and the vertices that lie in the interior of an edge."""

    i: np.ndarray
    j: np.ndarray
    crossing: np.ndarray
    overlapping: np.ndarray
    position: np.ndarray
    touched_edge: np.ndarray
    touching_vertex: np.ndarray


def find_contacts(edges: Edges) -> Contacts:
    """Find all edge intersections within each row. `position` is a point shared by both edges."""
    i, j = find_candidate_edge_pairs(edges)
    edge = np.stack([i, i, j, j])
    vertex = np.stack([edges.a[j], edges.b[j], edges.a[i], edges.b[i]])
    a, b = edges.a[edge], edges.b[edge]
    sides = side(a.ravel(), b.ravel(), vertex.ravel()).reshape(edge.shape)
    low, high = np.minimum(a, b), np.maximum(a, b)
    on_edge = (sides == 0) & (low <= vertex) & (vertex <= high)
    in_interior = on_edge & (vertex != a) & (vertex != b)
    crossing = (sides[0] * sides[1] < 0) & (sides[2] * sides[3] < 0)
    overlapping = ~sides.any(axis=0) & (low.max(axis=0) < high.min(axis=0))
    position = vertex[on_edge.argmax(axis=0), np.arange(len(i))]
    position[crossing] = crossing_points(*vertex[:, crossing])
    intersects = crossing | on_edge.any(axis=0)
    return Contacts(
        i[intersects],
        j[intersects],
        crossing[intersects],
        overlapping[intersects],
        position[intersects],
        edge[in_interior],
        vertex[in_interior],
    )


def orient_upward(edges: Edges) -> Edges:
    """Orient edges to point north, or east if they are horizontal."""
    direction = edges.b - edges.a
    return orient_edges(
        edges, (direction.imag > 0) | ((direction.imag == 0) & (direction.real > 0))
    )


def _cancel_duplicate_edges(edges: Edges) -> Edges:
    """Keep one copy of each edge that occurs an odd number of times in its row, and drop the rest."""
    edges = orient_upward(edges)
    edges = edges.take(np.lexsort((edges.b, edges.a, edges.row)))
    changed = (
        (np.diff(edges.a) != 0) | (np.diff(edges.b) != 0) | (np.diff(edges.row) != 0)
    )
    starts, ends = find_run_bounds(np.cumsum(np.append(0, changed))[: len(edges.a)])
    return edges.take(starts[(ends - starts) % 2 == 1])


def _node_edges(edges: Edges) -> tuple[Edges, np.ndarray]:
    """Split edges until they intersect only at endpoints, preserving the interiors they bound.

    Return the upward-oriented edges grouped by row, and the rows that were rounded. A row leaves the iteration as soon
    as it converges, so its result does not depend on other rows.
    """
    noded, rounded_rows = [], np.empty(0, np.int64)
    for n_passes in count():
        if n_passes >= _EXACT_PASSES:
            decimals = _MAX_DECIMALS - (n_passes - _EXACT_PASSES)
            edges = edges._replace(
                a=np.round(edges.a, decimals), b=np.round(edges.b, decimals)
            )
            rounded_rows = np.union1d(rounded_rows, edges.row)
        contacts = find_contacts(edges)
        split_idx = np.concatenate(
            [
                contacts.touched_edge,
                contacts.i[contacts.crossing],
                contacts.j[contacts.crossing],
            ]
        )
        split_points = np.append(
            contacts.touching_vertex, np.tile(contacts.position[contacts.crossing], 2)
        )
        split_rows = edges.row[split_idx]
        edges = _cancel_duplicate_edges(split_edges(edges, split_idx, split_points))
        pending = np.isin(edges.row, split_rows)
        noded.append(edges.take(~pending))
        if not pending.any():
            break
        edges = edges.take(pending)
    edges = Edges(*map(np.concatenate, zip(*noded)))
    return edges.take(np.argsort(edges.row, kind="stable")), rounded_rows


def _surface_is_left(edges: Edges) -> np.ndarray:
    """Return whether each noded edge has the interior on its left.

    The interior stays on the same side along an unbranched chain of edges, so one ray per chain is enough. Edge i has
    forward half-edge i and backward half-edge i + n. Pointer doubling selects one half-edge for each chain.
    """
    n = len(edges.a)
    origin = np.append(edges.a, edges.b)
    row = np.tile(edges.row, 2)
    order = np.lexsort((origin, row))
    changed = (np.diff(origin[order]) != 0) | (np.diff(row[order]) != 0)
    starts, ends = find_run_bounds(np.cumsum(np.append(0, changed))[: 2 * n])
    first_out = order[starts[ends - starts == 2]]
    second_out = order[starts[ends - starts == 2] + 1]
    successor = np.arange(2 * n)
    min_idx = np.arange(2 * n)
    successor[first_out - n], successor[second_out - n] = second_out, first_out
    for _ in range(n.bit_length()):
        min_idx = np.minimum(min_idx, min_idx[successor])
        successor = successor[successor]
    backward, probe_idx = np.divmod(min_idx[successor[:n]], max(n, 1))

    probe_idx, inverse = np.unique(probe_idx, return_inverse=True)
    probes = edges.take(probe_idx)
    is_odd = np.isin(
        np.arange(len(probe_idx)),
        odd_crossings(edges, probes.row, probes.a, probes.b)[0],
    )
    return (is_odd == (probes.a.imag == probes.b.imag))[inverse] != backward


def even_odd_borders(edges: Edges) -> tuple[dict[int, Edges], np.ndarray]:
    """Return noded border edges, with the interior on their left, for each row with a non-empty even-odd interior.

    Also return the rows whose vertices had to be rounded during noding.
    """
    edges, rounded_rows = _node_edges(edges)
    edges = orient_edges(edges, _surface_is_left(edges))
    return {
        edges.row[start]: edges.take(slice(start, end))
        for start, end in zip(*find_run_bounds(edges.row))
    }, rounded_rows


def _find_next_edges(a: list[complex], b: list[complex]) -> list[int]:
    """Return the index of each edge's successor around the face on its left."""
    outgoing = {start: edge_idx for edge_idx, start in enumerate(a)}
    successor = [outgoing[end] for end in b]
    junctions = {
        start for edge_idx, start in enumerate(a) if outgoing[start] != edge_idx
    }
    adjacency = defaultdict(list)
    for edge_idx, endpoints in enumerate(zip(a, b) if junctions else ()):
        for vertex, neighbour in (endpoints, endpoints[::-1]):
            if vertex in junctions:
                adjacency[vertex].append((neighbour, edge_idx))
    for vertex, incident_edges in adjacency.items():
        angle_key = cmp_to_key(lambda p, q: -side(*np.array([[vertex], [p], [q]]))[0])
        incident_edges.sort(
            key=lambda edge: (
                (edge[0].imag, edge[0].real) < (vertex.imag, vertex.real),
                angle_key(edge[0]),
            )
        )
        for k, (_, edge_idx) in enumerate(incident_edges):
            if b[edge_idx] == vertex:
                successor[edge_idx] = incident_edges[k - 1][1]
    return successor


def _trace_simple_rings(a: list[complex], b: list[complex]) -> Iterator[list[int]]:
    """Traverse the edges of each face, yielding a ring whenever a vertex is revisited."""
    successor = _find_next_edges(a, b)
    visited = [False] * len(a)
    for edge_idx in range(len(a)):
        stack, vertex_offsets = [], {}
        while not visited[edge_idx]:
            visited[edge_idx] = True
            vertex_offsets[a[edge_idx]] = len(stack)
            stack.append(edge_idx)
            if b[edge_idx] in vertex_offsets:
                start = vertex_offsets[b[edge_idx]]
                ring, stack = stack[start:], stack[:start]
                for edge in ring:
                    del vertex_offsets[a[edge]]
                yield ring
            edge_idx = successor[edge_idx]


def assemble_polygons(border: Edges) -> list[list[np.ndarray]]:
    """Assemble one geometry's border edges into valid polygons, each a list of rings of edge indices.

    The edges must have the interior on their left and intersect only at their endpoints.
    """
    rings = [
        np.array(ring)
        for ring in _trace_simple_rings(border.a.tolist(), border.b.tolist())
    ]
    if len(rings) < 2:
        return [[ring] for ring in rings]
    path = np.repeat(np.arange(len(rings)), [len(ring) for ring in rings])
    edges = border.take(np.concatenate(rings))._replace(path=path)
    starts, _ = find_run_bounds(path)
    is_shell_edge = is_anticlockwise(edges)
    polygons = {
        shell: [rings[shell]] for shell in np.flatnonzero(is_shell_edge[starts])
    }
    holes = np.flatnonzero(~is_shell_edge[starts])
    if len(holes):
        shells = edges.take(is_shell_edge)
        probes = orient_upward(edges.take(starts[holes]))
        ray, enclosing_shells = odd_crossings(
            shells, probes.row, probes.a, probes.b, by_path=True
        )
        area = np.bincount(
            path, (np.conj(edges.a - edges.a[starts][path]) * (edges.b - edges.a)).imag
        )
        pairs_by_area_desc = sorted(
            zip(holes[ray].tolist(), enclosing_shells.tolist()),
            key=lambda pair: -area[pair[1]],
        )
        for hole, shell in dict(pairs_by_area_desc).items():
            polygons[shell].append(rings[hole])
    return list(polygons.values())


def build_closed_rings(
    border: Edges, polygons: list[list[np.ndarray]]
) -> list[list[np.ndarray]]:
    """Convert the edge indices returned by `assemble_polygons` to closed rings of vertices."""
    return [
        [border.a[np.append(ring, ring[0])] for ring in polygon] for polygon in polygons
    ]
