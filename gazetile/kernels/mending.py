"""Validate polygons and repair invalid ones using the even-odd fill rule."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gazetile.kernels.arrays import (
    Edges,
    in_slices,
    path_edges,
    polygons_array,
    make_struct_array,
    find_run_bounds,
    unnest,
)
from gazetile.kernels.exact import odd_crossings
from gazetile.kernels.rings import (
    assemble_polygons,
    build_closed_rings,
    find_contacts,
    even_odd_borders,
    orient_upward,
)


class ValidityViolation(NamedTuple):
    row: int
    reason: str
    position: complex


def _find_nesting_violations(
    edges: Edges, polygon: np.ndarray
) -> list[ValidityViolation]:
    """Check non-crossing rings: a shell must have even nesting depth, and a hole must lie directly in its shell."""
    probes = orient_upward(edges.take(find_run_bounds(edges.path)[0]))
    ray, outer = odd_crossings(edges, probes.row, probes.a, probes.b, by_path=True)
    inner = probes.path[ray]
    depth = np.bincount(inner[inner != outer], minlength=len(polygon))
    shell = np.searchsorted(polygon, polygon)
    ring = probes.path
    in_own_shell = np.isin(ring, inner[outer == shell[inner]]) & (
        depth[ring] == depth[shell[ring]] + 1
    )
    is_shell = ring == shell[ring]
    return [
        ValidityViolation(
            probes.row[k],
            "nested polygons" if is_shell[k] else "hole outside its polygon",
            probes.a[k],
        )
        for k in np.flatnonzero(np.where(is_shell, depth[ring] % 2 == 1, ~in_own_shell))
    ]


def _find_junction_violations(edges: Edges) -> list[ValidityViolation]:
    """Check touching rings: tracing the border of the interior must reproduce the original rings."""
    violations = []
    for row, border in even_odd_borders(edges)[0].items():
        for ring in (ring for polygon in assemble_polygons(border) for ring in polygon):
            transition_edges = ring[border.path[ring] != border.path[np.roll(ring, 1)]]
            violations += [
                ValidityViolation(
                    row, "rings cross or split the interior", border.a[edge]
                )
                for edge in transition_edges
            ]
    return violations


def find_validity_violations(
    xy: np.ndarray, ring: np.ndarray, polygon: np.ndarray, row: np.ndarray
) -> list[ValidityViolation]:
    """At least one fault for every row of unnested polygons that is not valid, and none for the others."""
    ring_row = row[polygon]
    edges = path_edges(xy, ring, ring_row)
    n_edges = np.bincount(edges.path, minlength=len(polygon))
    violations = [
        ValidityViolation(ring_row[k], "collapsed ring", xy[np.searchsorted(ring, k)])
        for k in np.flatnonzero(n_edges < 3)
    ]

    contacts = find_contacts(edges)
    same_ring = edges.path[contacts.i] == edges.path[contacts.j]
    adjacent = (contacts.j - contacts.i == 1) | (
        contacts.j - contacts.i == n_edges[edges.path[contacts.i]] - 1
    )
    for reason, mask in (
        ("ring crosses itself", contacts.crossing & same_ring),
        ("rings cross", contacts.crossing & ~same_ring),
        ("spike or retraced edge", contacts.overlapping & same_ring),
        ("rings share an edge", contacts.overlapping & ~same_ring),
        (
            "ring touches itself",
            same_ring & ~adjacent & ~contacts.crossing & ~contacts.overlapping,
        ),
    ):
        violations += [
            ValidityViolation(edges.row[contacts.i[k]], reason, contacts.position[k])
            for k in np.flatnonzero(mask)
        ]

    passed_checks = ~np.isin(edges.row, [violation.row for violation in violations])
    violations += _find_junction_violations(
        edges.take(
            passed_checks & np.isin(edges.row, edges.row[contacts.i[~same_ring]])
        )
    )
    return violations + _find_nesting_violations(
        edges.take(passed_checks & (np.bincount(ring_row)[edges.row] > 1)), polygon
    )


@in_slices
def first_fault(polygons: pa.Array) -> pa.Array:
    """Return the reason, x and y of the first violation found in each row. All three are null for valid rows."""
    first_violations = {
        violation.row: violation
        for violation in reversed(find_validity_violations(*unnest(polygons, 3)))
    }
    row_violations = [first_violations.get(row) for row in range(len(polygons))]
    return make_struct_array(
        reason=pa.array(
            [violation and violation.reason for violation in row_violations],
            pa.string(),
        ),
        x=pa.array(
            [violation and violation.position.real for violation in row_violations],
            pa.float64(),
        ),
        y=pa.array(
            [violation and violation.position.imag for violation in row_violations],
            pa.float64(),
        ),
    )


@in_slices
def mend(polygons: pa.Array) -> pa.Array:
    """Repair invalid polygons, preserving their even-odd interior.

    For each row, return whether it was valid and, if not, the repaired polygons and whether they were rounded.
    """
    xy, ring, polygon, row = unnest(polygons, 3)
    all_rows = np.arange(len(polygons))
    valid = ~np.isin(
        all_rows,
        [
            violation.row
            for violation in find_validity_violations(xy, ring, polygon, row)
        ],
    )
    edges = path_edges(xy, ring, row[polygon])
    repaired = [[] for _ in valid]
    borders, rounded_rows = even_odd_borders(edges.take(~valid[edges.row]))
    for row_idx, border in borders.items():
        repaired[row_idx] = build_closed_rings(border, assemble_polygons(border))
    return make_struct_array(
        valid=valid,
        polygons=polygons_array(repaired),
        rounded=np.isin(all_rows, rounded_rows),
    )
