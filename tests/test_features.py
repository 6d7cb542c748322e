"""Tests for reading and parsing feature files. All file contents, valid or malformed, are synthetic."""

from __future__ import annotations

import json
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gazetile.analytics.audits import find_integrity_problems, profile_properties
from gazetile.kernels import documents
from gazetile.operators import features
from gazetile.operators.features import (
    extract_json,
    flag_zero_area,
    mark_duplicates,
    parse_features,
)
from gazetile.queries.files import EXTRACTED_FIELDS
from gazetile.session import materialize
from gazetile.sources.feature_files import _list_folders, read_feature_files
from tests.support.compare import collect_dicts, collect_tuples
from tests.support.documents import feature_text, read_geometry

RING = [[0, 0], [1, 0], [1, 1], [0, 0]]
POINT = {"type": "Point", "coordinates": [1.1, -2e-7, 300]}

PARSEABLE_GEOMETRIES = [
    POINT,
    {
        "type": "MultiPoint",
        "coordinates": [[0.1 + 0.2, 1e22], [-41.123456789012345, 5e-324]],
    },
    {"type": "LineString", "coordinates": RING[:2], "bbox": ["ignored"]},
    {"type": "MultiLineString", "coordinates": [RING, RING[:3]]},
    {
        "type": "Polygon",
        "coordinates": [[[0, 0, 1], [1, 0, 2], [1, 1, 3], [0.0, 0.0, 4]], RING],
    },
    {"type": "MultiPolygon", "coordinates": [[RING], [RING, RING]]},
    {
        "type": "GeometryCollection",
        "geometries": [POINT, {"type": "Polygon", "coordinates": [RING]}],
    },
    {
        "type": "GeometryCollection",
        "geometries": [{"type": "GeometryCollection", "geometries": [POINT]}, POINT],
    },
]

MALFORMED_GEOMETRIES = [
    None,
    "Point",
    {"type": "point", "coordinates": [1, 2]},
    {"type": "Circle", "coordinates": [1, 2]},
    {"type": "Point"},
    *(
        {"type": "Point", "coordinates": c}
        for c in ([], [1], ["1", "2"], [1, "2"], [1, None], [True, 1], [[1, 2]], 5)
    ),
    {"type": "MultiPoint", "coordinates": []},
    {"type": "LineString", "coordinates": RING[:1]},
    *(
        {"type": "Polygon", "coordinates": c}
        for c in ([], [[]], RING, [RING[:3]], [[*RING, [5, 5]]], [RING, None])
    ),
    {"type": "MultiPolygon", "coordinates": [[RING], None]},
    *(
        {"type": "GeometryCollection", "geometries": g}
        for g in ([], None, [POINT, None], [POINT, {"type": "Point"}])
    ),
]


def make_files_df(spark, contents):
    rows = [(f"{i:04d}.geojson", content) for i, content in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, content string")


def collect_column(df, name: str) -> list:
    return [
        row[name]
        for row in sorted(
            collect_dicts(df.select("path", name)), key=lambda row: row["path"]
        )
    ]


@pytest.fixture(params=["first read", "second read"])
def either_read(request, monkeypatch) -> None:
    """Run with each JSON parser. "second read" makes Spark reject every document to force the Python fallback."""
    if request.param == "second read":
        monkeypatch.setattr(
            features,
            "parse_object",
            lambda text: F.try_parse_json(F.concat(F.lit("?"), text)),
        )


def test_assigns_validation_verdicts(spark, either_read):
    valid_json = feature_text(1)
    cases = {
        "bad_json": [
            "",
            "null",
            "[]",
            valid_json[:-1],
            valid_json + "x",
            valid_json + valid_json,
            valid_json + ",1",
            valid_json + "]",
            valid_json.replace("[8, 0]", "[NaN, 0]"),
            valid_json.replace('"', "'"),
        ],
        "retired": [
            feature_text(None, mz__is_current=flag) for flag in (0, "0", False)
        ],
        "no_id": [
            "{}",
            json.dumps({"properties": valid_json}),
            *map(feature_text, (None, "1", 1.0, 2**63, True, [1])),
        ],
        "no_name": [feature_text(1, name) for name in (None, 5, ["a"])],
        "bad_geometry": [
            feature_text(1, shape={"type": "Point"}),
            valid_json.replace("[8, 0]", "[1e999, 0]"),
        ],
        "accepted": [
            f"\n {valid_json}\n",
            feature_text(-(2**63), ""),
            *(
                feature_text(1, mz__is_current=flag)
                for flag in (1, -1, True, None, 0.0, "false", [0])
            ),
        ],
    }
    parsed = parse_features(
        make_files_df(
            spark, [content for contents in cases.values() for content in contents]
        )
    )
    assert collect_column(parsed, "verdict") == [
        verdict for verdict, contents in cases.items() for _ in contents
    ]


def test_duplicate_json_keys_use_last_value(spark):
    content = feature_text(1, src__x="?").replace(
        '"?"', '{"k":1,"k":2},"wof:name":"Last"'
    )
    assert collect_tuples(
        parse_features(make_files_df(spark, [content])).select("verdict", "name")
    ) == [("accepted", "Last")]


def test_parses_oversized_and_deeply_nested_json(spark):
    deeply_nested = feature_text(4).replace('"Polygon"', "[" * 1100 + "]" * 1100)
    cases = [
        (feature_text(1, "?"), 21_000_000, ("accepted", 21_000_000, 21)),
        (feature_text(2, src__x="?"), 135_000_000, ("accepted", 9, 135)),
        (feature_text(3, src__x="?")[:-1], 21_000_000, ("bad_json", None, None)),
        (deeply_nested, 0, ("bad_geometry", 9, 0)),
    ]
    rows = [(f"{k}.geojson", *case[:2]) for k, case in enumerate(cases)]
    files = spark.createDataFrame(rows, "path string, content string, n int")
    parts = F.split("content", "[?]")
    files = files.withColumn(
        "content", F.concat_ws("", parts[0], F.repeat(F.lit("x"), "n"), F.get(parts, 1))
    )
    size_cols = F.length("name"), F.floor(F.length("blob") / 1e6)
    assert [
        row[1:]
        for row in sorted(
            collect_tuples(parse_features(files).select("path", "verdict", *size_cols))
        )
    ] == [case[2] for case in cases]


def test_reads_feature_files_recursively_regardless_of_name_or_size(spark, tmp_path):
    contents = {
        "1.geojson": "{}",
        "_alt/2.geojson": "é",
        "a/_3.geojson": "3",
        ".h/.4.geojson": "4",
        "a/5.geojson": "",
    }
    contents |= {f"wide/{k}/x.geojson/[{k}] %:.geojson": str(k) for k in range(1100)}
    for path, content in {**contents, "a/other.GEOJSON": "{}"}.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(content)
    assert sorted(
        collect_tuples(
            read_feature_files(spark, str(tmp_path)).select("path", "content")
        )
    ) == sorted(contents.items())


def test_stored_properties_preserve_numeric_types(spark, either_read):
    (blob,) = collect_column(
        parse_features(
            make_files_df(spark, [feature_text(1, wof__parent_id=5.0, note=None)])
        ),
        "blob",
    )
    assert '"wof:parent_id":5.0' in blob and '"note":null' in blob


def test_flags_zero_area_only_for_explicit_zero(spark, either_read):
    zero_values = [0, 0.0, -0.0, "0", "0.000", "-0e5"]
    other_values = [1e-300, "0.0001", None, "", " 0", "zero", False, [0]]
    files = make_files_df(
        spark,
        [
            *(feature_text(1, geom__area=area) for area in zero_values + other_values),
            '{"geom:area":0,',
        ],
    )
    assert collect_column(flag_zero_area(files), "zero_area") == [True] * len(
        zero_values
    ) + [False] * (len(other_values) + 1)


def test_deduplication_keeps_first_loadable_path_in_byte_order(spark, either_join):
    files = [
        ("a.geojson", feature_text(1, mz__is_current=0)),
        ("b.GEOJSON", feature_text(1)),
        ("z.geojson", feature_text(2)),
    ]
    files += [
        ("\U0001f600.geojson", feature_text(1)),
        *((f"Ａ{k:03d}.geojson", feature_text(1)) for k in range(300)),
    ]
    result = mark_duplicates(
        materialize(
            parse_features(spark.createDataFrame(files, "path string, content string"))
        )
    )
    assert sorted(collect_tuples(result.groupBy("verdict", "winner_path").count())) == [
        ("accepted", None, 2),
        ("duplicate_id", "Ａ000.geojson", 300),
        ("retired", None, 1),
    ]


def test_json_paths_support_colon_keys_in_quoted_and_bracket_notation(
    spark, either_read
):
    fields = {
        "quoted": ('$.properties."wof:id"', "integer"),
        "bracketed": ("$.properties['wof:name']", "text"),
        "wrong_type": ("$.properties['wof:id']", "text"),
        "subtree": ("$.geometry.coordinates[0][1]", "json"),
    }
    extracted = extract_json(
        make_files_df(spark, [feature_text(7, 'A "b"\né')]), fields
    ).drop("path")
    assert collect_tuples(extracted) == [(7, 'A "b"\né', None, "[8,0]")]


# Object members that are valid JSON but exceed the limits of Spark's parser.
OVERSIZED_JSON_MEMBERS = [
    f'"{"n" * 50_001}":1.50',
    f'"digits":{"7" * 1100}',
    f'"deep":{"[" * 30_000}{"]" * 30_000}',
]


def insert_json_member(content: str, member: str) -> str:
    return content.replace('"wof:id"', f'{member},"wof:id"')


def test_fallback_parser_validates_geometries_like_spark_parser(spark):
    contents = [
        json.dumps({"properties": {"wof:id": 1}, "geometry": geom})
        for geom in PARSEABLE_GEOMETRIES + MALFORMED_GEOMETRIES
    ]
    parsed = parse_features(
        make_files_df(
            spark,
            [
                insert_json_member(content, OVERSIZED_JSON_MEMBERS[1])
                for content in contents
            ],
        )
    )
    assert collect_column(parsed, "geom") == list(
        map(read_geometry, PARSEABLE_GEOMETRIES)
    ) + [None] * len(MALFORMED_GEOMETRIES)


def test_only_rejected_json_uses_python_fallback_and_session_conf_is_unchanged(
    spark, monkeypatch
):
    monkeypatch.setattr(documents, "read_object", None)
    conf_before = spark.conf.getAll
    assert collect_column(
        parse_features(make_files_df(spark, [feature_text(1)])), "verdict"
    ) == ["accepted"]
    assert spark.conf.getAll == conf_before
    with pytest.raises(Exception, match="not callable"):
        parse_features(make_files_df(spark, ["{"])).collect()


def test_extracts_json_paths_from_document_exceeding_variant_size_limit(spark):
    prefix, suffix = feature_text(7, name__qaa_x_preferred=["Näh"], src__x="?").split(
        "?"
    )
    content = F.concat(
        F.lit(prefix),
        F.repeat(F.lit("x"), F.col("id").cast("int") + 135_000_000),
        F.lit(suffix),
    )
    files = spark.range(1).select(
        F.lit("a.geojson").alias("path"), content.alias("content")
    )
    extracted = extract_json(
        files, {**EXTRACTED_FIELDS, "note": ('$.properties."src:x"', "text")}
    )
    ((*values, geometry, n_chars),) = collect_tuples(
        extracted.withColumn("note", F.length("note")).drop("path")
    )
    assert values == [7, "Squareton", "Näh", "Polygon"] and n_chars == 135_000_000
    assert json.loads(geometry) == json.loads(prefix + suffix)["geometry"]


def test_flat_directory_listing_is_paginated(tmp_path, monkeypatch):
    monkeypatch.setattr("gazetile.sources.feature_files._PAGE_NAMES", 100)
    for i in range(5000):
        (tmp_path / f"{i:0200d}.geojson").touch()
    pages = _list_folders(f"file:{tmp_path}", [pa.record_batch({"path": [""]})])
    page_sizes = [len(next(pages))]
    tracemalloc.start()
    page_sizes += map(len, pages)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        sum(page_sizes) == 5000
        and max(page_sizes) == 100
        and peak_bytes < 5000 * 200 / 4
    )
