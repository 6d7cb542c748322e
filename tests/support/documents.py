"""Standard-library parsers for feature files, request text and archives, plus builders for synthetic test inputs."""

from __future__ import annotations

import bz2
import io
import json
import math
import re
import tarfile
from dataclasses import dataclass

from tests.support.drawing import geometry


def parse_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return typed_or_none(value, dict)


def typed_or_none(value, *types: type):
    in_range = type(value) is not int or types != (int,) or -(2**63) <= value < 2**63
    return value if type(value) in types and in_range else None


def first(values, expected_type: type):
    return (
        typed_or_none(values[0], expected_type) if typed_or_none(values, list) else None
    )


def decimal(text: str | None) -> float | None:
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text or ""
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def get_reported_area(properties: dict) -> float | None:
    area = properties.get("geom:area")
    return decimal(area) if isinstance(area, str) else typed_or_none(area, int, float)


def read_geometry(value) -> dict | None:
    def parse_position(coords: list) -> dict:
        assert len(coords) >= 2 and all(
            type(n) in (int, float) and math.isfinite(n) for n in coords
        )
        return {"x": float(coords[0]), "y": float(coords[1])}

    def parse_path(positions: list, closed: bool) -> list[dict]:
        vertices = [parse_position(coords) for coords in positions]
        assert (
            len(vertices) >= 4 and vertices[0] == vertices[-1]
            if closed
            else len(vertices) >= 2
        )
        return vertices

    def add_geometry(member: dict) -> None:
        if member["type"] == "GeometryCollection":
            for child in member["geometries"]:
                add_geometry(child)
            return
        name, parse_part = {
            "Point": ("points", parse_position),
            "LineString": ("lines", lambda part: parse_path(part, False)),
            "Polygon": (
                "polygons",
                lambda part: [parse_path(ring, True) for ring in part],
            ),
        }[member["type"].removeprefix("Multi")]
        parts = (
            member["coordinates"]
            if member["type"].startswith("Multi")
            else [member["coordinates"]]
        )
        geom[name] += filter(None, map(parse_part, parts))

    try:
        geom = geometry(value["type"])
        add_geometry(value)
    except (AssertionError, AttributeError, KeyError, TypeError):
        return None
    return geom if geom["polygons"] or geom["lines"] or geom["points"] else None


@dataclass
class Feature:
    path: str
    content: str

    def __post_init__(self) -> None:
        self.document = parse_json_object(self.content)
        self.properties = (
            typed_or_none((self.document or {}).get("properties"), dict) or {}
        )
        self.id = typed_or_none(self.properties.get("wof:id"), int)
        self.name = typed_or_none(self.properties.get("wof:name"), str)
        self.layer = typed_or_none(self.properties.get("wof:placetype"), str)
        self.retired = json.dumps(self.properties.get("mz:is_current")) in (
            "0",
            '"0"',
            "false",
        )
        self.zero_area = get_reported_area(self.properties) == 0
        self.large = len(self.content.encode()) > 20480
        self.geom = read_geometry((self.document or {}).get("geometry"))
        rejection_reasons = {
            "bad_json": self.document is None,
            "retired": self.retired,
            "no_id": self.id is None,
            "no_name": self.name is None,
            "bad_geometry": self.geom is None,
        }
        self.verdict = next(
            (name for name, applies in rejection_reasons.items() if applies), "accepted"
        )


def parse_features(files: dict[str, str]) -> list[Feature]:
    """Parse the GeoJSON files in a {path: content} mapping, sorted by path in byte order."""
    return [
        Feature(path, files[path])
        for path in sorted(files, key=str.encode)
        if path.endswith(".geojson")
    ]


def deduplicate_features(features: list[Feature]) -> dict[int, Feature]:
    """Return the first accepted feature for each id."""
    return {
        feature.id: feature
        for feature in reversed(features)
        if feature.verdict == "accepted"
    }


def unpack_archive(archive: bytes) -> dict[str, str] | None:
    """Return the archive's file contents keyed by path, or None if it is corrupt."""
    try:
        with tarfile.open(fileobj=io.BytesIO(bz2.decompress(archive))) as tar:
            files = {
                m.name.partition("/")[2]: tar.extractfile(m).read().decode()
                for m in tar
                if m.isfile()
            }
    except (ValueError, OSError, tarfile.TarError):
        return None
    return {
        path: text
        for path, text in files.items()
        if path and path.split("/")[-1] != "README.txt"
    }


def feature_text(
    place_id, name="Squareton", size: float = 8, shape: dict | None = None, **members
) -> str:
    """Build a synthetic GeoJSON feature. Double underscores in `members` keys are replaced with colons."""
    square = {
        "type": "Polygon",
        "coordinates": [[[0, 0], [size, 0], [size, size], [0, size], [0, 0]]],
    }
    properties = {"wof:id": place_id, "wof:name": name, "wof:placetype": "locality"}
    properties.update({key.replace("__", ":"): value for key, value in members.items()})
    return json.dumps(
        {"type": "Feature", "properties": properties, "geometry": shape or square}
    )


def make_tar_bytes(members: list[tuple[str, str]]) -> bytes:
    """Build an uncompressed tar archive from (name, text) pairs."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as tar:
        for name, text in members:
            header = tarfile.TarInfo(name)
            header.size = len(text.encode())
            tar.addfile(header, io.BytesIO(text.encode()))
    return buffer.getvalue()
