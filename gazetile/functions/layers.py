"""Hierarchical ordering of place types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known place types, from coarsest to finest.
LAYERS = (
    "planet",
    "ocean",
    "continent",
    "marinearea",
    "empire",
    "timezone",
    "country",
    "dependency",
    "disputed",
    "macroregion",
    "region",
    "macrocounty",
    "county",
    "localadmin",
    "locality",
    "postalcode",
    "borough",
    "macrohood",
    "neighbourhood",
    "microhood",
    "campus",
)


def layer_rank(layer_col: str = "layer") -> Column:
    """Return the layer's zero-based index in `LAYERS`, or -1 if it is unknown or null."""
    return (
        F.zeroifnull(F.array_position(F.lit(list(LAYERS)), F.col(layer_col))).cast(
            "int"
        )
        - 1
    )
