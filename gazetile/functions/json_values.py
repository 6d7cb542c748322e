"""Strict, typed JSON accessors. Values of a different type return null instead of being coerced."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gazetile.functions.coordinates import is_finite

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
}

# Characters that are valid unescaped in JSON but that some readers treat as line terminators.
_UNICODE_LINE_BREAKS = "\u0085\u2028\u2029"


def escape_line_breaks(compact_json: Column) -> Column:
    """Escape Unicode line breaks in compact JSON so that every reader sees a single line."""
    for character in _UNICODE_LINE_BREAKS:
        compact_json = F.replace(
            compact_json, F.lit(character), F.lit(f"\\u{ord(character):04x}")
        )
    return compact_json


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap text that starts like a JSON object in an array, followed by a sentinel object containing its hash.

    Spark's parser stops after the first value. The text has no trailing content only if the sentinel is parsed next.
    """
    sentinel = F.concat(
        F.lit(',{"end of text":'), F.xxhash64(text).cast("string"), F.lit("}]")
    )
    return F.when(text.rlike(r"\A\s*\{"), F.concat(F.lit("["), text, sentinel))


def parse_object(text: Column) -> Column:
    """Parse text into a variant, returning null unless it is exactly one JSON object.

    Also returns null for objects that exceed Spark's parser limits, which are listed in `gazetile.kernels.documents`.
    """

    def unwrap_if_sentinel_matches(elements: Column) -> Column:
        return F.when(
            F.try_variant_get(F.get(elements, 1), "$['end of text']", "long")
            == F.xxhash64(text),
            elements[0],
        )

    return F.transform(
        F.array(
            F.from_json(
                _wrap_with_sentinel(text), "array<variant>", _STRICT_JSON_OPTIONS
            )
        ),
        unwrap_if_sentinel_matches,
    )[0]


def get_member_json(text: Column, name: str) -> Column:
    """Extract an object-valued member as JSON text. Avoids variants, which would normalize a nested 5.0 to 5."""
    return F.from_json(text, f"`{name}` string", _STRICT_JSON_OPTIONS)[name]


def parse_json_path(path: str) -> list[str | int]:
    """Split a JSON path into member names and array indices, using the same syntax as `at_path`."""
    matches = re.finditer(
        r"""\[(\d+)\]|\['([^']*)'\]|\["([^"]*)"\]|\."([^"]*)"|\.([^.\[]+)""", path
    )
    return [int(match[1]) if match[1] else match[match.lastindex] for match in matches]


def at_path(value: Column | str, path: str) -> Column:
    """Return the variant at a JSON path. Keys with punctuation may be written as `['a:b']` or `."a:b"`."""
    return F.try_variant_get(value, re.sub(r'\.("[^"]*")', r"[\1]", path), "variant")


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    schema = F.schema_of_variant(value)
    type_name = F.lower(
        F.regexp_extract(schema, "^(STRING|BOOLEAN|ARRAY|OBJECT|VOID)?", 1)
    )
    return (
        F.when(type_name == "void", "null")
        .when(type_name == "", "number")
        .otherwise(type_name)
    )


def _cast_if_type_matches(
    value: Column, schema_pattern: str, spark_type: str
) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike(schema_pattern), value.try_cast(spark_type)
    )


def as_integer(value: Column) -> Column:
    """Read a JSON number that fits in 64 bits and has no fraction or exponent, otherwise return null."""
    return _cast_if_type_matches(value, "^BIGINT", "bigint")


def as_number(value: Column) -> Column:
    """Read a JSON number as a double if the result is finite, otherwise return null."""
    return F.when(
        is_finite(value.try_cast("double")),
        _cast_if_type_matches(value, "^(BIGINT|DECIMAL|DOUBLE)", "double"),
    )


def as_text(value: Column) -> Column:
    return _cast_if_type_matches(value, "^STRING", "string")


def as_boolean(value: Column) -> Column:
    return _cast_if_type_matches(value, "^BOOLEAN", "boolean")


def as_json(value: Column) -> Column:
    """Serialize a variant to JSON text. JSON null becomes SQL null."""
    return F.when(~F.is_variant_null(value), F.to_json(value))


READERS = {
    "integer": as_integer,
    "number": as_number,
    "text": as_text,
    "boolean": as_boolean,
    "json": as_json,
}
