"""Conversions between nested Arrow geometry columns and flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Limits memory use: kernels need up to a few hundred bytes per vertex, many times the size of the input batch.
VERTICES_PER_SLICE = 20_000


class Edges(NamedTuple):
    """Directed edges from `a` to `b`, each with its path index and batch row index."""

    a: np.ndarray
    b: np.ndarray
    path: np.ndarray
    row: np.ndarray

    def take(self, index: np.ndarray | slice) -> Edges:
        return Edges(*(column[index] for column in self))


def unnest(lists: pa.Array, depth: int) -> tuple[np.ndarray, ...]:
    """Flatten `depth` list levels and return the positions, then each level's parent indices, innermost first."""
    parent_indices = []
    for _ in range(depth):
        parent_indices.append(
            np.repeat(
                np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
            )
        )
        lists = lists.flatten()
    xy = np.empty(len(lists), complex)
    xy.real, xy.imag = (
        lists.field(axis).to_numpy(zero_copy_only=False) for axis in "xy"
    )
    return xy, *reversed(parent_indices)


def nest(values: pa.Array, *lengths) -> pa.Array:
    """Wrap `values` in one list level per sequence of lengths, innermost first."""
    for level_lengths in lengths:
        offsets = np.concatenate([[0], np.cumsum(level_lengths)]).astype(np.int32)
        values = pa.ListArray.from_arrays(offsets, values)
    return values


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def polygons_array(shapes: list[list[list[np.ndarray]]]) -> pa.Array:
    """Convert shapes to an Arrow array. Each shape is a list of polygons, and each polygon a list of closed rings."""
    polygons = [polygon for shape in shapes for polygon in shape]
    rings = [ring for polygon in polygons for ring in polygon]
    xy = np.concatenate(rings) if rings else np.empty(0, complex)
    return nest(
        make_struct_array(x=xy.real, y=xy.imag),
        *([len(item) for item in level] for level in (rings, polygons, shapes)),
    )


def path_edges(xy: np.ndarray, path_idx: np.ndarray, path_rows: np.ndarray) -> Edges:
    """Build edges between consecutive vertices of each path, skipping zero-length edges."""
    starts = np.flatnonzero((path_idx[1:] == path_idx[:-1]) & (xy[1:] != xy[:-1]))
    return Edges(
        xy[starts], xy[starts + 1], path_idx[starts], path_rows[path_idx[starts]]
    )


def enumerate_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, k) with 0 <= k < counts[i] as two parallel arrays."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def find_run_bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of equal keys."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return starts, np.append(starts, len(keys))[1:]


def _vertex_counts(values: pa.Array) -> np.ndarray:
    """Count the vertices in each geometry or arbitrarily nested list of positions."""
    if pa.types.is_struct(values.type):
        list_fields = [
            field
            for field in values.flatten()
            if isinstance(field, (pa.ListArray, pa.LargeListArray))
        ]
        return (
            sum(map(_vertex_counts, list_fields))
            if list_fields
            else np.ones(len(values), np.int64)
        )
    lengths = values.value_lengths().fill_null(0).to_numpy()
    items = values.flatten()
    if pa.types.is_struct(items.type):
        return lengths
    return np.diff(
        np.append(0, np.cumsum(_vertex_counts(items)))[np.append(0, np.cumsum(lengths))]
    )


def slice_by_vertex_count(shapes: pa.Array) -> list[slice]:
    """Split a geometry or polygon batch into slices of about `VERTICES_PER_SLICE` vertices, keeping shapes intact."""
    counts = _vertex_counts(shapes).astype(np.int64)
    return [
        slice(*bounds)
        for bounds in zip(
            *find_run_bounds((np.cumsum(counts) - counts) // VERTICES_PER_SLICE)
        )
    ]


def in_slices(kernel: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Decorate a kernel that returns one value per shape so that it processes any batch one slice at a time.

    The first argument must contain the shapes. Other positional Arrow arrays are sliced at the same offsets.
    """

    @wraps(kernel)
    def wrapper(*args, **kwargs):
        if len(slices := slice_by_vertex_count(args[0])) <= 1:
            return kernel(*args, **kwargs)
        args_per_slice = (
            [arg[row_slice] if isinstance(arg, pa.Array) else arg for arg in args]
            for row_slice in slices
        )
        return pa.concat_arrays(
            [kernel(*slice_args, **kwargs) for slice_args in args_per_slice]
        )

    return wrapper


def coordinates(xy: np.ndarray) -> np.ndarray:
    """Convert complex positions to an (n, 2) coordinate array."""
    return np.column_stack([xy.real, xy.imag])


def edge_boxes(edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    a, b = coordinates(edges.a), coordinates(edges.b)
    return np.minimum(a, b), np.maximum(a, b)
