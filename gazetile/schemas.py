"""Explicit schemas for all data the library reads or writes. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def nullable_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Coordinates are planar degrees: x is longitude, y is latitude. A polygon lists its shell, then its holes.
XY = nullable_struct(x=DOUBLE, y=DOUBLE)
POINTS = ArrayType(XY)
LINES = ArrayType(POINTS)
POLYGONS = ArrayType(LINES)
GEOM = nullable_struct(kind=STRING, polygons=POLYGONS, lines=LINES, points=POINTS)
BBOX_FIELDS = {"xmin": DOUBLE, "ymin": DOUBLE, "xmax": DOUBLE, "ymax": DOUBLE}

# A geometry's unclipped edges near a bounding box, plus proxy edges for the rest. Enough to test any point in the box.
EDGES = ArrayType(nullable_struct(ax=DOUBLE, ay=DOUBLE, bx=DOUBLE, by=DOUBLE, role=INT))
# Bounding box of the point lookups that a clipped tile handles.
REACH_BBOX = nullable_struct(**BBOX_FIELDS)

# The three tables of a stored gazetteer. `bundle` and `path` identify a place's source file.
PLACES = nullable_struct(
    id=LONG,
    name=STRING,
    layer=STRING,
    geom=GEOM,
    n_vertices=INT,
    **BBOX_FIELDS,
    bundle=STRING,
    path=STRING
)
PROPERTIES = nullable_struct(place_id=LONG, blob=STRING)
TILES = nullable_struct(
    place_id=LONG,
    quad=STRING,
    level=INT,
    complexity=INT,
    geom=GEOM,
    **BBOX_FIELDS,
    edges=EDGES,
    reach=REACH_BBOX
)

# Index entries for each grid cell a geometry intersects, used for point lookups and spatial relations respectively.
CELL_ENTRY = nullable_struct(grid_level=INT, **BBOX_FIELDS, edges=EDGES)
OUTLINE_ENTRY = nullable_struct(
    grid_level=INT,
    **BBOX_FIELDS,
    edges=BINARY,
    has_outline=BOOLEAN,
    has_path_end=BOOLEAN,
    n_edges=INT,
    baseline=DOUBLE
)
# Bounding box of the full geometry, stored on each outline entry alongside the entry's own bounding box.
SHAPE_BBOX_FIELDS = {"west": DOUBLE, "south": DOUBLE, "east": DOUBLE, "north": DOUBLE}

_INPUT_PLACES = nullable_struct(id=LONG, name=STRING, layer=STRING, geom=GEOM)

# The columns of a points table that a basic lookup reads.
POSITIONS = nullable_struct(point_id=LONG, lon=DOUBLE, lat=DOUBLE)

# Input tables in a dataset directory, each stored as <name>.parquet. The first column is the primary key.
INPUT_SCHEMAS = {
    "places": _INPUT_PLACES,
    "staged_places": _INPUT_PLACES,
    "place_properties": PROPERTIES,
    "staged_properties": PROPERTIES,
    "feature_files": nullable_struct(
        path=STRING, modified_at=TIMESTAMP, content=STRING
    ),
    "bundle_index": nullable_struct(line_no=LONG, line=STRING),
    "bundle_archives": nullable_struct(file_name=STRING, content=BINARY),
    "points": nullable_struct(
        point_id=LONG, device_id=LONG, ts=TIMESTAMP, lon=DOUBLE, lat=DOUBLE
    ),
    "lookup_requests": nullable_struct(
        request_id=LONG,
        client_id=LONG,
        requested_at=TIMESTAMP,
        lon_text=STRING,
        lat_text=STRING,
    ),
    "place_requests": nullable_struct(request_id=LONG, command=STRING, place_id=LONG),
}
