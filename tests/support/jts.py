"""Independent test oracle for geometry, backed by the JTS library that ships with Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _to_wkt_coordinates(item: dict | list) -> str:
    return (
        f"{item['x']!r} {item['y']!r}"
        if isinstance(item, dict)
        else f"({', '.join(map(_to_wkt_coordinates, item))})"
    )


class Jts:
    def __init__(self, spark: SparkSession) -> None:
        jts = spark._jvm.org.locationtech.jts
        self._reader = jts.io.WKTReader()
        self._relate_collections = jts.operation.relateng.RelateNG.relate
        self._overlay = jts.operation.overlayng.OverlayNGRobust.overlay
        self._polygons_of = jts.geom.util.PolygonExtracter.getPolygons
        self._douglas_peucker = jts.simplify.DouglasPeuckerSimplifier.simplify

    def read(self, geom: dict):
        wkt_fields = (
            ("MULTIPOLYGON", "polygons"),
            ("MULTILINESTRING", "lines"),
            ("MULTIPOINT", "points"),
        )
        parts = [
            f"{kind} {_to_wkt_coordinates(geom[field])}"
            for kind, field in wkt_fields
            if geom[field]
        ] or ["POLYGON EMPTY"]
        return self._reader.read(
            parts[0] if len(parts) == 1 else f"GEOMETRYCOLLECTION ({', '.join(parts)})"
        )

    def is_valid(self, geom: dict) -> bool:
        return self.read(geom).isValid()

    def matrix(self, left, right) -> str:
        """Return the DE-9IM intersection matrix of two JTS geometries.

        Only RelateNG supports geometry collections, but it gives wrong results for holes that touch the middle of an edge.
        """
        if "GeometryCollection" in (left.getGeometryType(), right.getGeometryType()):
            return self._relate_collections(left, right).toString()
        return left.relate(right).toString()

    def intersection(self, left, right):
        """Return the polygonal part of the intersection of two JTS geometries."""
        return left.getFactory().buildGeometry(
            self._polygons_of(self._overlay(left, right, 1))
        )

    def union(self, left, right):
        return self._overlay(left, right, 2)

    def plainly_simplified_size(self, path: list[dict], tolerance: float) -> int:
        return self._douglas_peucker(
            self._reader.read(f"LINESTRING {_to_wkt_coordinates(path)}"), tolerance
        ).getNumPoints()


def contains(matrix: str) -> bool:
    return matrix[0] != "F" and matrix[6:8] == "FF"


def within(matrix: str) -> bool:
    return matrix[0] != "F" and matrix[2] + matrix[5] == "FF"


def intersects(matrix: str) -> bool:
    return matrix[:2] + matrix[3:5] != "FFFF"
