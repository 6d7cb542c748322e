"""Convert GeoJSON geometries (RFC 7946) to and from the geometry struct."""

from __future__ import annotations

import math
from functools import cache, partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from gazetile.schemas import GEOM

# Nesting depth of the coordinates array for each geometry type.
COORDINATE_DEPTHS = {
    "Point": 1,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 3,
    "Polygon": 3,
    "MultiPolygon": 4,
}
COLLECTION = "GeometryCollection"


def _members(root: Column) -> Column:
    """Flatten an arbitrarily nested GeometryCollection into its non-collection members."""

    def expand_collection(member: Column) -> Column:
        children = F.try_variant_get(member, "$.geometries", "array<variant>")
        return F.when(
            F.try_variant_get(member, "$.type", "string") == COLLECTION, children
        ).otherwise(F.array(member))

    passes = F.sequence(F.lit(1), F.regexp_count(F.to_json(root), F.lit(COLLECTION)))
    return F.aggregate(
        passes,
        F.array(root),
        lambda members, _: F.flatten(F.transform(members, expand_collection)),
    )


def _parse_part(member: Column) -> Column:
    """Parse a non-collection geometry into its `kind` and coordinates (`numbers`), nested to MultiPolygon depth."""
    kind = F.try_variant_get(member, "$.type", "string")
    value_types = F.schema_of_variant(
        F.try_variant_get(member, "$.coordinates", "variant")
    )
    normalized = F.when(value_types.rlike("STRING|BOOLEAN|VARIANT"), None)
    for name, depth in COORDINATE_DEPTHS.items():
        coordinates = F.try_variant_get(
            member, "$.coordinates", "array<" * depth + "double" + ">" * depth
        )
        for _ in range(COORDINATE_DEPTHS["MultiPolygon"] - depth):
            coordinates = F.array(coordinates)
        normalized = normalized.when(kind == name, coordinates)
    return F.struct(kind.alias("kind"), normalized.alias("numbers"))


def _with_positions(part: Column) -> Column:
    """Return a part's `kind` and its coordinates as `nested` (x, y) structs, null where incomplete or not finite."""

    def to_position(xyz: Column) -> Column:
        is_finite = (F.size(xyz) >= 2) & F.forall(
            xyz, lambda value: F.abs(value) < math.inf
        )
        return F.when(is_finite, F.struct(xyz[0].alias("x"), xyz[1].alias("y")))

    nested = F.transform(
        part.numbers,
        lambda paths: F.transform(paths, lambda path: F.transform(path, to_position)),
    )
    return F.struct(part.kind.alias("kind"), nested.alias("nested"))


def _are_valid_parts(parts: Column) -> Column:
    def is_valid_path(kind: Column, path: Column) -> Column:
        is_complete = (
            F.when(
                kind.endswith("Polygon"),
                (F.size(path) >= 4) & (path[0] == F.element_at(path, -1)),
            )
            .when(kind.endswith("LineString"), F.size(path) >= 2)
            .otherwise(True)
        )
        return F.forall(path, lambda xy: xy.isNotNull()) & is_complete

    has_vertex = F.exists(
        parts,
        lambda part: F.exists(F.flatten(part.nested), lambda path: F.size(path) > 0),
    )
    return (
        F.forall(
            parts,
            lambda part: F.forall(
                F.flatten(part.nested), partial(is_valid_path, part.kind)
            ),
        )
        & has_vertex
    )


@cache
def from_geojson(variant: str, decoded: str | None = None) -> Column:
    """Parse a GeoJSON variant column into a geometry struct, dropping Z coordinates. Return null if it is malformed.

    A well-formed geometry is one of the seven types, with at least one vertex, only finite coordinates, closed rings of
    four or more vertices and lines of two or more. It may still be topologically invalid. Where the struct column
    `decoded` is not null, its `kind` and `parts` take precedence over the variant's.
    """

    def build_geometry(kind: Column, parts: Column) -> Column:
        def get_coordinates(suffix: str) -> Column:
            return F.flatten(
                F.filter(parts, lambda part: part.kind.endswith(suffix)).nested
            )

        polygons = F.filter(get_coordinates("Polygon"), lambda rings: F.size(rings) > 0)
        lines = F.flatten(get_coordinates("LineString"))
        points = F.flatten(F.flatten(get_coordinates("Point")))
        return F.struct(kind, polygons, lines, points).cast(GEOM)

    def parse_geometry(root: Column) -> Column:
        kind = F.try_variant_get(root, "$.type", "string")
        parts = F.transform(
            F.when(kind == COLLECTION, _members(root)).otherwise(F.array(root)),
            _parse_part,
        )
        if decoded is not None:
            kind = F.coalesce(f"{decoded}.kind", kind)
            parts = F.coalesce(f"{decoded}.parts", parts)
        well_formed = F.filter(
            F.array(F.transform(parts, _with_positions)), _are_valid_parts
        )
        return F.get(F.transform(well_formed, partial(build_geometry, kind)), 0)

    # Transforming a single-element array makes Spark evaluate the element once, however often it is referenced.
    return F.transform(F.array(variant), parse_geometry)[0]


@cache
def to_geojson(geom: str = "geom") -> Column:
    """Serialize to GeoJSON with coordinates that round-trip exactly. Collections list polygons, lines, then points."""

    def to_coordinates(path: Column) -> Column:
        return F.transform(path, lambda xy: F.array(xy.x, xy.y))

    def serialize(kind: str, coordinates: Column) -> Column:
        return F.to_json(
            F.struct(F.lit(kind).alias("type"), coordinates.alias("coordinates"))
        )

    shape = F.col(geom)
    coords_by_kind = {
        "Polygon": F.transform(
            shape.polygons, lambda rings: F.transform(rings, to_coordinates)
        ),
        "LineString": F.transform(shape.lines, to_coordinates),
        "Point": to_coordinates(shape.points),
    }
    json_parts = F.concat(
        *(
            F.transform(coords, partial(serialize, kind))
            for kind, coords in coords_by_kind.items()
        )
    )
    joined = F.array_join(json_parts, ",")
    text = F.when(
        shape.kind == COLLECTION,
        F.format_string('{"type":"GeometryCollection","geometries":[%s]}', joined),
    )
    for kind, coords in coords_by_kind.items():
        text = text.when(
            shape.kind == f"Multi{kind}", serialize(f"Multi{kind}", coords)
        )
    return text.otherwise(joined)
