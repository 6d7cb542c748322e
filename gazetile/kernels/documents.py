"""Fallback JSON parsing for the few documents that Spark's parser rejects.

Spark rejects duplicate keys, keys over 50,000 characters and numbers over 1,000 digits, and limits documents to 1,000
nesting levels and 128 MiB. Python's parser has none of these limits. Numbers are preserved as their original bytes.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Collection, Sequence
from json.scanner import py_make_scanner
from typing import Any

from gazetile.functions.geojson import COLLECTION, COORDINATE_DEPTHS

_MAX_NUMBER_LENGTH = 900
_EMPTY_JSON_BY_TYPE = {str: '""', list: "[]", dict: "{}"}


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


def _decode(text: str) -> Any:
    decoder = json.JSONDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=_reject_constant
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        # The C scanner is limited by the native stack. Retry with the Python scanner, which is limited only by memory.
        decoder.scan_once, original_limit = (
            py_make_scanner(decoder),
            sys.getrecursionlimit(),
        )
        sys.setrecursionlimit(1 << 30)
        try:
            return decoder.decode(text)
        finally:
            sys.setrecursionlimit(original_limit)


def read_object(content: bytes) -> dict | None:
    """Parse `content` as exactly one JSON object, or return None. Duplicate keys keep their last value."""
    try:
        value = _decode(content.decode(errors="replace"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def value_at(value: Any, *path: str | int) -> Any:
    """Return the value at a path of member names and array indices, or None if it does not exist."""
    for segment in path:
        if isinstance(segment, int):
            value = (
                value[segment]
                if isinstance(value, list) and segment < len(value)
                else None
            )
        else:
            value = value.get(segment) if isinstance(value, dict) else None
    return value


def _encode_json(value: Any) -> bytes | None:
    """Serialize a value of any nesting depth to compact JSON. A top-level null returns None."""
    buffer, stack = bytearray(), [value]
    while stack:
        item = stack.pop()
        if isinstance(item, list):
            reversed_tokens = [
                token for element in reversed(item) for token in (element, b",")
            ]
            stack += [b"]", *reversed_tokens[:-1], b"["]
        elif isinstance(item, dict):
            reversed_tokens = [
                token
                for name in reversed(item)
                for token in (item[name], b":", name, b",")
            ]
            stack += [b"}", *reversed_tokens[:-1], b"{"]
        elif isinstance(item, bytes):
            buffer += item
        else:
            buffer += json.dumps(item, ensure_ascii=False).encode(
                errors="backslashreplace"
            )
    return None if value is None else bytes(buffer)


def _encode_string(value: Any) -> bytes | None:
    return value.encode(errors="replace") if isinstance(value, str) else None


def _summarize_value(value: Any) -> dict:
    """Summarize a value as `stand_in`, a short JSON placeholder that Spark parses to the same type and numeric value.

    String contents are returned separately in `text`.
    """
    if not isinstance(value, bytes):
        return {
            "stand_in": _EMPTY_JSON_BY_TYPE.get(type(value)) or json.dumps(value),
            "text": _encode_string(value),
        }
    return {
        "stand_in": (
            value
            if len(value) <= _MAX_NUMBER_LENGTH
            else f"{float(value):.17e}".replace("inf", "1e999")
        )
    }


def chosen_values(
    paths: Sequence[tuple[Sequence[str | int], bool]], document: dict
) -> list[dict]:
    """For each (path, as_json) pair, return the value's summary, or its full JSON in `text` if `as_json` is set."""
    values = ((value_at(document, *path), as_json) for path, as_json in paths)
    return [
        {"text": _encode_json(value)} if as_json else _summarize_value(value)
        for value, as_json in values
    ]


def members(properties: Any, names: Collection[str] | None = None) -> dict:
    """Summarize each object member's value (`own`) and first element (`first`), optionally filtered to `names`."""
    items = properties.items() if isinstance(properties, dict) else ()
    selected_items = (
        (_encode_string(name), value)
        for name, value in items
        if names is None or name in names
    )
    summaries = {
        name: {
            "own": _summarize_value(value),
            "first": _summarize_value(value_at(value, 0)),
        }
        for name, value in selected_items
    }
    return {"members": list(summaries.items())}


def _extract_coordinates(value: Any, depth: int) -> Any:
    if depth == 0:
        return float(value) if isinstance(value, bytes) else None
    return (
        [_extract_coordinates(element, depth - 1) for element in value]
        if isinstance(value, list)
        else None
    )


def _extract_geometry(root: Any) -> dict | None:
    """Return a geometry's `kind` and flattened `parts`, nested to MultiPolygon depth. Validation is left to Spark."""
    parts, stack = [], [root]
    while stack:
        kind, geometries, coordinates = (
            value_at(stack[-1], name) for name in ("type", "geometries", "coordinates")
        )
        stack.pop()
        if kind == COLLECTION and isinstance(geometries, list):
            stack += reversed(geometries)
        elif isinstance(kind, str) and kind in COORDINATE_DEPTHS:
            for _ in range(COORDINATE_DEPTHS["MultiPolygon"] - COORDINATE_DEPTHS[kind]):
                coordinates = [coordinates]
            parts.append(
                {
                    "kind": kind,
                    "numbers": _extract_coordinates(
                        coordinates, COORDINATE_DEPTHS["MultiPolygon"]
                    ),
                }
            )
        else:
            return None
    return {"kind": root["type"], "parts": parts}


def feature(names: Collection[str], document: dict) -> dict:
    """Extract a feature's `geometry`, the requested property `members`, and all properties as a JSON `blob`."""
    properties = document.get("properties")
    geometry = document.get("geometry")
    return {
        **members(properties, names),
        "blob": _encode_json(properties),
        "geometry": _extract_geometry(geometry),
    }
