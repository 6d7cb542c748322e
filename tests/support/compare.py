from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tests.support import brute_force
from tests.support.jts import Jts


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _is_close(one, other) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-13)
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple], n_keys: int = 1
) -> None:
    """Assert rows match in any order, keyed on the first `n_keys` columns. Non-key floats are compared with a tolerance."""
    actual_rows = (
        collect_tuples(actual) if isinstance(actual, DataFrame) else list(actual)
    )
    expected_rows = list(expected)
    actual_by_key, expected_by_key = (
        {row[:n_keys]: row for row in rows} for rows in (actual_rows, expected_rows)
    )
    assert len(actual_by_key) == len(actual_rows), "a key is repeated"
    missing = list(expected_by_key.keys() - actual_by_key.keys())
    unexpected = list(actual_by_key.keys() - expected_by_key.keys())
    assert (
        not missing and not unexpected
    ), f"{len(missing)} missing {missing[:5]}, {len(unexpected)} surplus {unexpected[:5]}"
    pairs = ((actual_by_key[key], row) for key, row in expected_by_key.items())
    mismatches = [
        (got, row)
        for got, row in pairs
        if len(got) != len(row) or not all(map(_is_close, got, row))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ (found, expected): {mismatches[:3]}"


def assert_simplified(
    jts: Jts, original: dict, simplified: dict, tolerance: float
) -> None:
    """Assert `simplified` is valid and preserves every path of `original`, dropping only vertices within `tolerance`."""
    assert [len(polygon) for polygon in simplified["polygons"]] == [
        len(polygon) for polygon in original["polygons"]
    ]
    assert all(len(ring) >= 4 for ring in brute_force.rings(simplified))
    assert simplified["kind"] == original["kind"] and jts.is_valid(simplified)
    for old, new in zip(
        brute_force.paths(original), brute_force.paths(simplified), strict=True
    ):
        remaining = iter(old)
        assert (new[0], new[-1]) == (old[0], old[-1]) and all(
            vertex in remaining for vertex in new
        )
        assert (
            brute_force.distances([new], [(v["x"], v["y"]) for v in old]).max()
            <= tolerance + 1e-12
        )
