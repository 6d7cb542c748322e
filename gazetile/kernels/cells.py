"""Adaptive grid subdivision that covers each shape in a batch with cells containing few vertices."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gazetile.kernels.arrays import (
    Edges,
    coordinates,
    edge_boxes,
    enumerate_counts,
    find_run_bounds,
)

# A cell at level L is FANOUT ** -L degrees wide, so its corners are exact in floating point. Level 5 is about 3 metres.
FANOUT = 8
FINEST_LEVEL = 5
VERTICES_PER_CELL = 48

_EDGES_AT_ONCE = 50_000


class Cells(NamedTuple):
    """Closed boxes, each the intersection of a shape's bounding box with one grid cell at the given level."""

    row: np.ndarray
    level: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, index: np.ndarray) -> Cells:
        return Cells(*(column[index] for column in self))


def _grid_range(
    low: np.ndarray, high: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first = np.floor(low / size)
    return first, (np.floor(high / size) - first + 1).astype(np.int64)


def _grid_cells(first: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    range_idx, offset = enumerate_counts(span.prod(axis=1))
    return range_idx, first[range_idx] + np.column_stack(
        np.divmod(offset, span[range_idx, 1])
    )


def _filter_cells(
    cell_mask: np.ndarray, edge: np.ndarray, cell: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter (edge, cell) pairs to the cells selected by `cell_mask`, and reindex those cells from 0."""
    pair_mask = cell_mask[cell]
    return edge[pair_mask], (np.cumsum(cell_mask) - 1)[cell[pair_mask]]


def _assign_edges_to_children(
    edges: Edges,
    edge: np.ndarray,
    cell: np.ndarray,
    parents: Cells,
    children: Cells,
    parent_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand (edge, parent cell) pairs into (edge, child cell) pairs, flagging edges that start in the child."""
    pair_edges, (_, level, low, high) = edges.take(edge), parents.take(cell)
    origin = coordinates(pair_edges.a)
    direction = coordinates(pair_edges.b - pair_edges.a)
    size = (float(FANOUT) ** -(level + 1))[:, None]
    first, span = _grid_range(low, high, size)
    pair, corner = _grid_cells(
        *_grid_range(
            *(np.clip(bound, low, high) for bound in edge_boxes(pair_edges)), size
        )
    )
    to_centre = (corner + 0.5) * size[pair] - origin[pair]
    abs_cross_product = np.abs(
        direction[pair, 0] * to_centre[:, 1] - direction[pair, 1] * to_centre[:, 0]
    )
    may_intersect = abs_cross_product <= 0.51 * size[pair, 0] * np.abs(
        direction[pair]
    ).sum(axis=1)
    pair, offset = pair[may_intersect], (corner - first[pair])[may_intersect].astype(
        np.int64
    )
    child_idx = (
        np.searchsorted(parent_idx, cell[pair])
        + offset[:, 0] * span[pair, 1]
        + offset[:, 1]
    )
    contains_origin = (children.low[child_idx] <= origin[pair]) & (
        origin[pair] <= children.high[child_idx]
    )
    return edge[pair], child_idx, contains_origin.all(axis=1)


def subdivide(edges: Edges) -> tuple[Cells, np.ndarray, np.ndarray]:
    """Return disjoint cells covering each row's bounding box, and all (edge, cell) pairs that may intersect.

    Edges must be grouped by row. Cells split on vertex count alone, so the output size is linear in the input size.
    Edges are processed in slices, even within a single shape.
    """
    starts, ends = find_run_bounds(edges.row)
    low, high = (
        ufunc.reduceat(bound, starts)
        for ufunc, bound in zip((np.minimum, np.maximum), edge_boxes(edges))
    )
    extent = np.maximum((high - low).max(axis=1) / 2, float(FANOUT) ** -FINEST_LEVEL)
    parents = Cells(
        edges.row[starts],
        np.floor(-np.log2(extent) / np.log2(FANOUT)).astype(np.int32) - 1,
        low,
        high,
    )
    edge, cell = np.arange(len(edges.a)), enumerate_counts(ends - starts)[0]

    leaf_batches, n_leaves = [], 0
    while len(parents.row) or not leaf_batches:
        size = (float(FANOUT) ** -(parents.level + 1))[:, None]
        first, span = _grid_range(parents.low, parents.high, size)
        parent_idx, corner = _grid_cells(first, span)
        low = np.maximum(corner * size[parent_idx], parents.low[parent_idx])
        high = np.clip(
            np.nextafter((corner + 1) * size[parent_idx], -np.inf),
            low,
            parents.high[parent_idx],
        )
        children = Cells(
            parents.row[parent_idx], parents.level[parent_idx] + 1, low, high
        )

        slices = (
            slice(start, start + _EDGES_AT_ONCE)
            for start in range(0, max(len(edge), 1), _EDGES_AT_ONCE)
        )
        assignments = (
            _assign_edges_to_children(
                edges, edge[chunk], cell[chunk], parents, children, parent_idx
            )
            for chunk in slices
        )
        edge, cell, contains_origin = map(np.concatenate, zip(*assignments))

        n_vertices = np.bincount(cell[contains_origin], minlength=len(parent_idx))
        should_split = (n_vertices > VERTICES_PER_CELL) & (
            children.level < FINEST_LEVEL
        )
        leaf_edge, leaf_cell = _filter_cells(~should_split, edge, cell)
        leaf_batches.append(
            (*children.take(~should_split), leaf_edge, leaf_cell + n_leaves)
        )
        n_leaves += np.count_nonzero(~should_split)
        parents, (edge, cell) = children.take(should_split), _filter_cells(
            should_split, edge, cell
        )

    *cell_columns, edge, cell = (
        np.concatenate(column) for column in zip(*leaf_batches)
    )
    return Cells(*cell_columns), edge, cell


def find_candidate_edge_pairs(edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    """Find edge pairs i < j in the same row that may intersect, using a west-to-east sweep within each cell."""
    low, high = edge_boxes(edges)
    _, edge, cell = subdivide(edges)
    order = np.lexsort((low[edge, 0], cell))
    edge = np.append(edge[order], 0)
    cell = np.append(cell[order], -1)
    pair_keys = [np.empty(0, np.int64)]
    active, offset = np.arange(len(order)), 0
    while len(active):
        offset += 1
        active = active[
            (cell[active] == cell[active + offset])
            & (low[edge[active + offset], 0] <= high[edge[active], 0])
        ]
        i, j = edge[active], edge[active + offset]
        overlaps_y = (low[i, 1] <= high[j, 1]) & (low[j, 1] <= high[i, 1])
        pair_keys.append((np.minimum(i, j) * len(low) + np.maximum(i, j))[overlaps_y])
    return np.divmod(np.unique(np.concatenate(pair_keys)), max(len(low), 1))
