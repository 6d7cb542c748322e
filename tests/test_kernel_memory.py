"""Tests that the working memory of the geometry kernels does not grow with batch size."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_type

from gazetile import schemas
from gazetile.kernels import arrays, cells, cutting
from gazetile.kernels.cutting import cut
from gazetile.kernels.entries import lookup_entries, outline_entries
from gazetile.kernels.events import bounded_slices, outline_events
from gazetile.kernels.mending import first_fault, mend
from gazetile.operators.shapes import cell_entries
from tests.support.drawing import (
    BOW_TIE,
    DONUT,
    blob,
    box,
    line,
    make_places_df,
    point,
    polygon,
)

EDGE_CASE_SHAPES = [
    BOW_TIE,
    None,
    point(1, 2),
    polygon(blob(0, 0, 1, 300)),
    line(0, 0, 1, 1, 2, 0),
    DONUT,
    None,
    None,
] * 3
HUGE_VERTEX_COUNT = 1_200_000


def make_geometry_array(geoms: list[dict | None]) -> pa.Array:
    return pa.array(geoms, to_arrow_type(schemas.GEOM))


def measure_peak_bytes(kernel, *args) -> int:
    tracemalloc.start()
    try:
        kernel(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def measure_max_chunk_size(spark, kernel, entry_schema) -> int:
    """Return the largest chunk size passed to an index kernel for a batch of 60 polygons of 1,000 vertices each."""

    def instrumented_kernel(geoms: pa.StructArray):
        row_indices, columns = kernel(geoms)
        return row_indices, columns | {
            "grid_level": pa.array([len(geoms)] * len(row_indices), pa.int32())
        }

    places = make_places_df(spark, [polygon(blob(0, 0, 1, 1000))] * 60).coalesce(1)
    return (
        cell_entries(places, instrumented_kernel, entry_schema)
        .agg({"grid_level": "max"})
        .first()[0]
    )


@pytest.mark.parametrize("kernel", [first_fault, mend])
def test_validation_and_repair_memory_does_not_scale_with_batch_size(kernel):
    small_batch, large_batch = (
        make_geometry_array([polygon(blob(0, 0, 1, 1000))] * n).field("polygons")
        for n in (30, 300)
    )
    assert measure_peak_bytes(kernel, large_batch) < 2 * measure_peak_bytes(
        kernel, small_batch
    )


def test_lookup_index_is_built_in_bounded_chunks(spark):
    assert measure_max_chunk_size(spark, lookup_entries, schemas.CELL_ENTRY) <= 21


def test_tiling_processes_polygons_in_bounded_chunks(monkeypatch):
    chunk_sizes, n = [], 60
    monkeypatch.setattr(
        cutting, "_borders", lambda polygons: chunk_sizes.append(len(polygons)) or ()
    )
    polygons = make_geometry_array([polygon(blob(0, 0, 1, 1000))] * n).field("polygons")
    assert (
        len(cut(polygons, *[pa.nulls(n)] * 4)) == sum(chunk_sizes) == n
        and max(chunk_sizes) <= 21
    )


def test_outline_index_is_built_in_bounded_chunks(spark):
    assert measure_max_chunk_size(spark, outline_entries, schemas.OUTLINE_ENTRY) <= 21


def make_huge_circle(n_vertices: int) -> pa.StructArray:
    ring = 20 * np.exp(
        2j * np.pi * (np.arange(n_vertices + 1) % n_vertices) / n_vertices
    )
    kind, _, lines, points = make_geometry_array([BOW_TIE]).flatten()
    return arrays.make_struct_array(
        kind=kind,
        polygons=arrays.polygons_array([[[ring]]]),
        lines=lines,
        points=points,
    )


def test_chunked_cell_subdivision_bounds_memory_without_changing_results(monkeypatch):
    edges = cutting.orient_polygon_edges(
        make_huge_circle(HUGE_VERTEX_COUNT).field("polygons")
    )
    assert measure_peak_bytes(cells.subdivide, edges) < 150 * HUGE_VERTEX_COUNT

    def build_entries() -> dict:
        row_indices, columns = lookup_entries(
            make_geometry_array([geom for geom in EDGE_CASE_SHAPES if geom])
        )
        return pa.table({"row": row_indices, **columns}).to_pydict()

    expected = build_entries()
    monkeypatch.setattr(cells, "_EDGES_AT_ONCE", 7)
    assert build_entries() == expected


@pytest.mark.parametrize("kernel", [lookup_entries, outline_entries])
def test_indexing_huge_polygon_uses_bounded_memory_per_vertex(kernel):
    assert (
        measure_peak_bytes(kernel, make_huge_circle(HUGE_VERTEX_COUNT))
        < 350 * HUGE_VERTEX_COUNT
    )


def test_outline_comparison_memory_does_not_scale_with_batch_size():
    _, left = outline_entries(make_geometry_array([box(0.501, 0.501, 0.624, 0.624)]))
    _, right = outline_entries(
        make_geometry_array([polygon(blob(0.5625, 0.5625, 0.06, 45))])
    )
    sides = {"left": left, "right": right}
    columns = {
        f"{side}_{name}": entry[name]
        for side, entry in sides.items()
        for name in ("edges", "baseline")
    }
    pair = pa.record_batch(
        columns | {name: right[name] for name in schemas.BBOX_FIELDS}
    )

    def count_events(pairs: pa.RecordBatch) -> int:
        return sum(len(outline_events(chunk)) for chunk in bounded_slices(pairs))

    small_batch, large_batch = (pair.take([0] * n) for n in (1_000, 10_000))
    assert count_events(large_batch) == 10_000 * count_events(pair) > 0
    assert measure_peak_bytes(count_events, large_batch) < 2 * measure_peak_bytes(
        count_events, small_batch
    )
