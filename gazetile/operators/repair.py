"""Polygon validation and repair. Rows are processed independently, so no shuffle is required."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetile.functions import evaluate_once
from gazetile.functions.geojson import COLLECTION
from gazetile.kernels.mending import first_fault, mend
from gazetile.operators.skew import repartition_if_small
from gazetile.schemas import BOOLEAN, DOUBLE, GEOM, POLYGONS, STRING, nullable_struct

VALIDITY_ERROR_SCHEMA = nullable_struct(reason=STRING, x=DOUBLE, y=DOUBLE)
REPAIR_RESULT_SCHEMA = nullable_struct(
    valid=BOOLEAN, polygons=POLYGONS, rounded=BOOLEAN
)


@cache
def _repaired_geometry() -> Column:
    """Rebuild `geom` with its repaired polygons and the matching geometry type.

    Polygons that enclose no area are preserved as the lines and points their rings collapse to.
    """
    geom = F.col("geom")
    polygons = F.col("_mended.polygons")
    collapsed_rings = F.when(F.size(polygons) == 0, F.flatten(geom.polygons)).otherwise(
        F.array()
    )
    paths = F.transform(
        collapsed_rings,
        lambda ring: F.filter(
            ring, lambda vertex, i: (i == 0) | (vertex != ring[i - 1])
        ),
    )
    lines = F.concat(geom.lines, F.filter(paths, lambda path: F.size(path) > 1))
    points = F.concat(
        geom.points, F.flatten(F.filter(paths, lambda path: F.size(path) == 1))
    )

    n_polygons = F.size(polygons)
    n_lines = F.size(lines)
    n_points = F.size(points)
    is_collection = (geom.kind == COLLECTION) | (
        F.sign(n_polygons) + F.sign(n_lines) + F.sign(n_points) > 1
    )
    is_multipart = geom.kind.startswith("Multi") | (n_polygons + n_lines + n_points > 1)
    base_kind = (
        F.when(n_polygons > 0, "Polygon")
        .when(n_lines > 0, "LineString")
        .otherwise("Point")
    )
    kind = (
        F.when(is_collection, COLLECTION)
        .when(is_multipart, F.concat(F.lit("Multi"), base_kind))
        .otherwise(base_kind)
    )
    return F.struct(kind, polygons, lines, points).cast(GEOM)


def find_invalid(shapes: DataFrame) -> DataFrame:
    """Return the rows whose `geom` is not OGC-valid, with the `reason` and location (x, y) of one validity error."""
    validated = repartition_if_small(shapes).withColumn(
        "_fault",
        evaluate_once(F.arrow_udf(first_fault, VALIDITY_ERROR_SCHEMA)("geom.polygons")),
    )
    return validated.where(F.col("_fault.reason").isNotNull()).select(
        *shapes.columns, "_fault.*"
    )


def repair(shapes: DataFrame) -> DataFrame:
    """Make every `geom` valid, preserving its surface under the even-odd rule, and add `was_valid` and `was_rounded`.

    Valid input keeps its exact vertices. A bow tie becomes two triangles, areas covered twice are removed, a hole
    outside its shell becomes a polygon, and spikes are dropped. A shape's original vertices are rounded only if
    rounding its intersections keeps creating new ones. They are then rounded to 13 decimal places, or fewer if needed,
    and `was_rounded` is set.
    """
    repair_results = repartition_if_small(shapes).withColumn(
        "_mended",
        evaluate_once(F.arrow_udf(mend, REPAIR_RESULT_SCHEMA)("geom.polygons")),
    )
    repaired_geom = evaluate_once(
        F.when(F.col("_mended.valid"), F.col("geom")).otherwise(_repaired_geometry())
    )
    flags = {
        "was_valid": F.col("_mended.valid"),
        "was_rounded": F.col("_mended.rounded"),
    }
    return repair_results.withColumns({"geom": repaired_geom, **flags}).drop("_mended")
