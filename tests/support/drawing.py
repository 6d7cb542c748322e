"""Builders for geometry dicts, test DataFrames and random geometries with many touching edges."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession

from gazetile import schemas


def path(*coords: float) -> list[dict]:
    return [{"x": float(x), "y": float(y)} for x, y in zip(coords[::2], coords[1::2])]


def ring(*coords: float) -> list[dict]:
    return path(*coords, *coords[:2])


def box_ring(xmin: float, ymin: float, xmax: float, ymax: float) -> list[dict]:
    return ring(xmin, ymin, xmax, ymin, xmax, ymax, xmin, ymax)


def geometry(kind: str, polygons=(), lines=(), points=()) -> dict:
    return {
        "kind": kind,
        "polygons": list(polygons),
        "lines": list(lines),
        "points": list(points),
    }


def polygon(*rings: list[dict]) -> dict:
    return geometry("Polygon", [list(rings)])


def multipolygon(*polygons: list[list[dict]]) -> dict:
    return geometry("MultiPolygon", polygons)


def box(*bounds: float) -> dict:
    return polygon(box_ring(*bounds))


def line(*coords: float) -> dict:
    return geometry("LineString", lines=[path(*coords)])


def point(x: float, y: float) -> dict:
    return geometry("Point", points=path(x, y))


def blob(
    x: float, y: float, radius: float, n_vertices: int, seed: int = 0
) -> list[dict]:
    """Generate an irregular ring with no self-intersections."""
    rng, coords = random.Random(seed), []
    for k in range(n_vertices):
        angle = 2 * math.pi * k / n_vertices
        vertex_radius = radius * (
            0.8 + 0.15 * math.sin(7 * angle + seed) + 0.05 * rng.random()
        )
        coords += [
            round(x + vertex_radius * math.cos(angle), 6),
            round(y + vertex_radius * math.sin(angle), 6),
        ]
    return ring(*coords)


SQUARE = box(0, 0, 8, 8)
DONUT = polygon(box_ring(0, 0, 8, 8), box_ring(2, 2, 6, 6))
U_SHAPE = polygon(ring(0, 0, 8, 0, 8, 8, 6, 8, 6, 2, 2, 2, 2, 8, 0, 8))
BOW_TIE = polygon(ring(0, 0, 4, 4, 4, 0, 0, 4))


def scale_and_translate(geom: dict, scale: float, dx: float, dy: float) -> dict:
    """Scale and translate to decimal coordinates, where rounding leaves collinear vertices only nearly collinear."""

    def transform(item):
        if isinstance(item, list):
            return [transform(part) for part in item]
        return {
            "x": round(item["x"] * scale + dx, 6),
            "y": round(item["y"] * scale + dy, 6),
        }

    return geometry(
        geom["kind"],
        transform(geom["polygons"]),
        transform(geom["lines"]),
        transform(geom["points"]),
    )


def random_polygons(rng: random.Random, size: int = 6) -> dict:
    """Generate a random, usually invalid, multipolygon on a small integer grid."""

    def random_ring() -> list[dict]:
        if rng.random() < 0.4:
            (xmin, xmax), (ymin, ymax) = (
                sorted(rng.sample(range(size + 1), 2)) for _ in "xy"
            )
            return box_ring(
                *rng.choice([(xmin, ymin, xmax, ymax), (0, 0, size, size)])
            )[:: rng.choice([1, -1])]
        return ring(
            *(rng.randint(0, size) for _ in range(2 * rng.choice([3, 3, 3, 4, 5, 7])))
        )

    return multipolygon(
        *(
            [random_ring() for _ in range(rng.choice([1, 1, 2, 3]))]
            for _ in range(rng.choice([1, 1, 2]))
        )
    )


def random_lines(rng: random.Random, size: int = 6) -> dict:
    """Generate random walks along grid lines and diagonals, which often overlap polygon boundaries."""
    lines = []
    for _ in range(rng.choice([1, 1, 2])):
        coords = [rng.randint(0, size), rng.randint(0, size)]
        for _ in range(rng.randint(1, 3)):
            dx, dy = rng.choice([(1, 0), (0, 1), (1, 1), (1, -1), (2, 0), (0, 3)])
            coords += [coords[-2] + dx, coords[-1] + dy]
        lines.append(path(*coords)[:: rng.choice([1, -1])])
    return geometry("MultiLineString", lines=lines)


def make_places_df(
    spark: SparkSession, geoms: list[dict], layers: list[str | None] | None = None
) -> DataFrame:
    """Build a places DataFrame, using each geometry's index in `geoms` as its id."""
    layers = layers or ["locality"] * len(geoms)
    rows = [
        (place_id, f"place {place_id}", layer, geom)
        for place_id, (layer, geom) in enumerate(zip(layers, geoms))
    ]
    return spark.createDataFrame(rows, schemas.INPUT_SCHEMAS["places"])


def make_points_df(spark: SparkSession, positions: list[tuple]) -> DataFrame:
    """Build a points DataFrame, using each point's index in `positions` as its id."""
    rows = [
        (point_id, *(value if value is None else float(value) for value in xy))
        for point_id, xy in enumerate(positions)
    ]
    return spark.createDataFrame(rows, "point_id bigint, lon double, lat double")
