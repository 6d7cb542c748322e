"""Column expressions that extract place attributes from feature properties.

Each function reads the columns added by `gazetile.operators.features`: the `properties` variant, falling back to
`reread.members` for documents that Spark's parser rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gazetile.functions.coordinates import parse_decimal
from gazetile.functions.json_values import (
    as_boolean,
    as_integer,
    as_number,
    as_text,
    at_path,
    json_type,
)

# Property names in the source format.
ID = "wof:id"
NAME = "wof:name"
PLACETYPE = "wof:placetype"
PARENT_ID = "wof:parent_id"
POPULATION = "wof:population"
SUPERSEDED_BY = "wof:superseded_by"
IS_CURRENT = "mz:is_current"
AREA = "geom:area"
LABEL_LONGITUDE = "lbl:longitude"
LABEL_LATITUDE = "lbl:latitude"
PREFERRED_NAMES = "name:{language}_x_preferred"

# Properties that determine whether and how a feature is imported.
CORE_PROPERTIES = (ID, NAME, PLACETYPE, SUPERSEDED_BY, IS_CURRENT, AREA)


def _get_parsed_member(name: str, first: bool) -> Column:
    return at_path("properties", f"$['{name}'][0]" if first else f"$['{name}']")


def _get_fallback_member(name: str, first: bool) -> Column:
    return F.try_element_at("reread.members", F.lit(name))["first" if first else "own"]


def _get_member(name: str, first: bool = False) -> Column:
    """Return a member, or its first element if `first` is set, as a variant. Use `_get_text` for strings."""
    return F.coalesce(
        _get_parsed_member(name, first),
        F.parse_json(_get_fallback_member(name, first)["stand_in"]),
    )


def _get_text(name: str, first: bool = False) -> Column:
    return F.coalesce(
        as_text(_get_parsed_member(name, first)),
        _get_fallback_member(name, first)["text"],
    )


def is_readable() -> Column:
    return F.isnotnull("properties") | F.isnotnull("reread")


def member_types() -> Column:
    """Return a map from each member name to its JSON type."""
    fallback_members = F.transform_values(
        "reread.members", lambda _, member: F.parse_json(member["own"]["stand_in"])
    )
    members = F.coalesce(
        F.col("properties").cast("map<string, variant>"), fallback_members
    )
    return F.transform_values(members, lambda _, value: json_type(value))


def _get_positive_integer(name: str) -> Column:
    value = as_integer(_get_member(name))
    return F.when(value > 0, value)


def place_id() -> Column:
    return as_integer(_get_member(ID))


def place_name() -> Column:
    return _get_text(NAME)


def place_layer() -> Column:
    return _get_text(PLACETYPE)


def is_retired() -> Column:
    """Return true only if `mz:is_current` is the integer 0, the string "0" or false. Never returns null."""
    current_flag = _get_member(IS_CURRENT)
    return F.coalesce(
        as_integer(current_flag) == 0,
        _get_text(IS_CURRENT) == "0",
        ~as_boolean(current_flag),
        F.lit(False),
    )


def reported_area() -> Column:
    """Return the area reported by the source, read from either a number or a decimal string."""
    return F.coalesce(as_number(_get_member(AREA)), parse_decimal(_get_text(AREA)))


def declared_parent() -> Column:
    return _get_positive_integer(PARENT_ID)


def population() -> Column:
    """Return the population if positive, otherwise null. The source uses 0 or -1 for unknown."""
    return _get_positive_integer(POPULATION)


def successor() -> Column:
    """Return the first ID that supersedes this place."""
    return as_integer(_get_member(SUPERSEDED_BY, first=True))


def label_longitude() -> Column:
    return as_number(_get_member(LABEL_LONGITUDE))


def label_latitude() -> Column:
    return as_number(_get_member(LABEL_LATITUDE))


def preferred_name(language: str) -> Column:
    """Return the first preferred name for a language, or null if it is empty."""
    name = _get_text(PREFERRED_NAMES.format(language=language), first=True)
    return F.when(name != "", name)
