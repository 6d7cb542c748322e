"""DataFrame and storage representations of a gazetteer's three tables and its lookup index."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gazetile import schemas
from gazetile.functions.geometry import vertex_count, with_bounding_box, z_order
from gazetile.operators.copies import shape_key
from gazetile.operators.patches import PATCH, level_for_size, patch_level, with_patch
from gazetile.operators.relations import outline_rows
from gazetile.operators.shapes import ShapeIndex
from gazetile.operators.tiling import tile_entries
from gazetile.session import run_concurrently
from gazetile.sources.store import TableStore, Transaction, empty_table

TABLE_SCHEMAS = {
    "places": schemas.PLACES,
    "properties": schemas.PROPERTIES,
    "tiles": schemas.TILES,
}
PLACE_KEYS = {"places": "id", "properties": "place_id", "tiles": "place_id"}

# Maps each lookup index table to its source table. A store with `indexed` set in its notes indexes new rows
# incrementally on every write to a source table, so the index is never stale.
INDEX_SOURCE_TABLES = {"cells": "places", "outlines": "places", "tile_cells": "tiles"}

# Tiles may be given as a function of the places, such as a `Tiling`. It is applied to the newly written places.
TileSource = DataFrame | Callable[[DataFrame], DataFrame]

# Rows in the same grid cell of 361 / 2 ** 10 degrees go to the same file, unless the partition is too large.
_FILE_BITS = 10

# Maximum number of extracts that get their own partition directory. Enough for one pack per country.
MAX_EXTRACT_FOLDERS = 256


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of `schema`, filling missing ones with nulls."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (
                f.name
                if f.name in existing_columns
                else F.lit(None).cast(f.dataType).alias(f.name)
            )
            for f in schema
        )
    )


def to_stored_places(places: DataFrame) -> DataFrame:
    """Conform (id, name, layer, geom) rows to the places schema, recomputing the bounding box and vertex count."""
    return _conform_to_schema(
        with_bounding_box(places.withColumn("n_vertices", vertex_count())),
        schemas.PLACES,
    )


class Gazetteer(NamedTuple):
    """Places, their properties as JSON strings, and the tiles that their surfaces are split into."""

    places: DataFrame
    properties: DataFrame
    tiles: DataFrame

    @classmethod
    def of(
        cls,
        places: DataFrame,
        properties: DataFrame | None = None,
        tiles: DataFrame | None = None,
    ) -> Gazetteer:
        """Build a gazetteer with the standard columns. Omitted tables are empty."""
        spark = places.sparkSession
        return cls(
            to_stored_places(places),
            (
                empty_table(spark, schemas.PROPERTIES)
                if properties is None
                else properties
            ),
            (
                empty_table(spark, schemas.TILES)
                if tiles is None
                else _conform_to_schema(tiles, schemas.TILES)
            ),
        )

    def joined(self, ids: DataFrame, how: str) -> Gazetteer:
        """Join each table's place key to the `id` column of `ids`. A semi join keeps matches; an anti join drops them."""
        tables = zip(self, PLACE_KEYS.values())
        return Gazetteer(
            *(
                table.join(ids.withColumnRenamed("id", key), key, how)
                for table, key in tables
            )
        )


def cluster_spatially(df: DataFrame) -> DataFrame:
    """Rebalance rows for writing and Z-order any bounding boxes, so that spatial filters skip most row groups."""
    if "xmin" not in df.columns:
        return df.hint("rebalance")
    if patch_level(df.schema) is not None:
        return df.hint("rebalance", PATCH).sortWithinPartitions(PATCH, z_order())
    rebalanced = df.withColumn("_square", z_order(_FILE_BITS)).hint(
        "rebalance", "_square"
    )
    return rebalanced.sortWithinPartitions(z_order()).drop("_square")


def build_index_entries(places: DataFrame, *extra_columns: str) -> dict[str, DataFrame]:
    """Build the lookup index entries for `places`, keyed by index table name."""
    keyed_places = places.select(
        "id", "name", "layer", *extra_columns, shape_key().alias("shape_key"), "geom"
    )
    return {
        "cells": ShapeIndex.entries_of(keyed_places),
        "outlines": outline_rows(keyed_places),
    }


def _write(
    changes: Transaction,
    write_fn: Callable[[str, DataFrame], None],
    tables: dict[str, TileSource | None],
) -> None:
    """Write tables concurrently, using `write_fn` for gazetteer tables and replacing any others.

    Derived tables are computed from the newly written places and tiles, unless `tables` has precomputed entries.
    """

    def write_tables(dfs: dict[str, DataFrame]) -> None:
        run_concurrently(
            changes.spark, *(partial(write_table, name, df) for name, df in dfs.items())
        )

    def write_table(name: str, df: DataFrame) -> None:
        is_indexed = changes.notes.get("indexed")
        if name == "places":
            write_fn(name, cluster_spatially(to_stored_places(df)))
            places = changes.written("places")
            index_tables = (
                {
                    n: tables.get(n, entries)
                    for n, entries in build_index_entries(places).items()
                }
                if is_indexed
                else {}
            )
            write_tables(
                index_tables
                | (
                    {"tiles": tables["tiles"](places)}
                    if callable(tables.get("tiles"))
                    else {}
                )
            )
        elif name in TABLE_SCHEMAS:
            write_fn(
                name, cluster_spatially(_conform_to_schema(df, TABLE_SCHEMAS[name]))
            )
            if name == "tiles" and (
                "tile_cells" in changes.tables
                or is_indexed
                and changes.is_rewritten(name)
            ):
                write_table("tile_cells", tile_entries(changes.written(name)))
        elif name in INDEX_SOURCE_TABLES:
            if changes.is_rewritten(INDEX_SOURCE_TABLES[name]):
                level = level_for_size(
                    changes.spark, changes.written_bytes(INDEX_SOURCE_TABLES[name])
                )
            else:
                level = patch_level(StructType.fromJson(changes.tables[name]["schema"]))
            write_fn(name, cluster_spatially(with_patch(df, level)))
        else:
            changes.replace(name, df)

    for name in TABLE_SCHEMAS.keys() - changes.tables.keys():
        changes.clear(name, TABLE_SCHEMAS[name])
    write_tables(
        {
            name: df
            for name, df in tables.items()
            if isinstance(df, DataFrame) and name not in INDEX_SOURCE_TABLES
        }
    )


def add_to_gazetteer(
    changes: Transaction,
    places: DataFrame,
    properties: DataFrame | None,
    tiles: TileSource | None,
    **reports: DataFrame,
) -> None:
    """Append places as part of a transaction. Their ids must be new, or be tombstoned in the same transaction."""
    _write(
        changes,
        changes.append,
        {"places": places, "properties": properties, "tiles": tiles, **reports},
    )


def replace_gazetteer(
    changes: Transaction,
    places: DataFrame,
    properties: DataFrame | None,
    tiles: TileSource | None,
    **reports: DataFrame,
) -> None:
    """Replace all three tables as part of a transaction."""
    for name, schema in TABLE_SCHEMAS.items():
        changes.clear(name, schema)
    for name in INDEX_SOURCE_TABLES:
        changes.tables.pop(name, None)
    changes.forget_withdrawn()
    add_to_gazetteer(changes, places, properties, tiles, **reports)


class GazetteerStore(TableStore):
    """A stored gazetteer. Reports on its last update, such as rejected files, are stored as additional tables."""

    def create(self) -> GazetteerStore:
        """Create the three empty tables if they do not exist."""
        if not self.has("places"):
            self.update()
        return self

    def places(self) -> DataFrame:
        return self.read("places", key="id")

    def tiles(self) -> DataFrame:
        return _conform_to_schema(self.read("tiles", key="place_id"), schemas.TILES)

    def cells(self) -> DataFrame:
        """Return the stored index for point lookups, falling back to the places table."""
        return self.read("cells", key="id") if self.has("cells") else self.places()

    def outlines(self) -> DataFrame:
        """Return the stored index for containment queries, falling back to the places table."""
        return (
            self.read("outlines", key="id") if self.has("outlines") else self.places()
        )

    def tile_cells(self) -> DataFrame:
        """Return the stored index for tile lookups, falling back to the tiles table."""
        return (
            self.read("tile_cells", key="id")
            if self.has("tile_cells")
            else self.tiles()
        )

    def in_patches(self, name: str, entries: DataFrame) -> DataFrame:
        """Assign all entries of an index table to patches, at a level based on the gazetteer's current size."""
        return with_patch(
            entries, level_for_size(self.spark, self.size(INDEX_SOURCE_TABLES[name]))
        )

    def _store_index(
        self, entries: dict[str, DataFrame], **notes: bool
    ) -> GazetteerStore:
        with self.transaction(**notes) as changes:
            changes.replace_all(
                **{
                    name: cluster_spatially(self.in_patches(name, df))
                    for name, df in entries.items()
                }
            )
        return self

    def index(self) -> GazetteerStore:
        """Build and store the lookup index. Subsequent writes keep it up to date."""
        entries = build_index_entries(self.places()) | {
            "tile_cells": tile_entries(self.tiles())
        }
        return self._store_index(entries, indexed=True)

    def index_tiles(self) -> GazetteerStore:
        """Build and store only the tile index. It is kept up to date until the whole gazetteer is replaced."""
        return self._store_index({"tile_cells": tile_entries(self.tiles())})

    def load(self) -> Gazetteer:
        return Gazetteer(
            self.places(), self.read("properties", key="place_id"), self.tiles()
        )

    def update(self, **tables: TileSource) -> GazetteerStore:
        """Replace the named tables and leave the others unchanged."""
        with self.transaction() as changes:
            _write(changes, changes.replace, tables)
        return self

    def save(
        self,
        places: DataFrame,
        properties: DataFrame | None = None,
        tiles: TileSource | None = None,
        indexed: bool = False,
        **reports: DataFrame,
    ) -> GazetteerStore:
        """Replace the whole gazetteer. Omitted tables are truncated. Once enabled, `indexed` persists across saves."""
        with self.transaction(
            indexed=indexed or self.notes.get("indexed", False)
        ) as changes:
            replace_gazetteer(changes, places, properties, tiles, **reports)
        return self


class ExtractStore(TableStore):
    """A collection of gazetteer extracts. The `roots` table lists the requested root ids.

    With few extracts, every table is partitioned into `root_id=ID` directories. With many, extracts share files sorted
    by `root_id`, so that the file count scales with data size rather than the number of extracts.
    """

    def _copy(self, changes: Transaction, extracts: Gazetteer) -> None:
        def append_table(name: str) -> None:
            df = getattr(extracts, name)
            if changes.notes.get("shared_files"):
                changes.append(
                    name,
                    df.hint("rebalance", "root_id").sortWithinPartitions("root_id"),
                )
            else:
                changes.append(name, df, "root_id")

        table_names = TABLE_SCHEMAS if changes.notes["complete"] else ["places"]
        run_concurrently(
            self.spark, *(partial(append_table, name) for name in table_names)
        )

    def save(
        self, source: Gazetteer, roots: DataFrame, members: DataFrame, complete: bool
    ) -> ExtractStore:
        """Copy the places listed in `members` (root_id, id), including their properties and tiles if `complete`."""
        extracts = source.joined(members, "inner")
        with self.transaction(complete=complete) as changes:
            changes.forget_withdrawn()
            for name, df in extracts._asdict().items():
                changes.clear(name, df.schema)
            changes.replace("roots", roots)
            changes.notes["shared_files"] = (
                changes.written("roots").count() > MAX_EXTRACT_FOLDERS
            )
            self._copy(changes, extracts)
        return self

    def rewrite(
        self,
        source: Gazetteer,
        root_ids: DataFrame,
        members: DataFrame,
        **reports: DataFrame,
    ) -> ExtractStore:
        """Replace the extracts in `root_ids` with new `members` (root_id, id), without rewriting other extracts."""
        with self.transaction() as changes:
            run_concurrently(
                self.spark,
                partial(self._copy, changes, source.joined(members, "inner")),
                partial(changes.withdraw, root_ids),
                partial(changes.replace_all, **reports),
            )
        return self

    def load(self, root_id: int) -> Gazetteer:
        """Load one extract, scanning only its partition directory or, in shared files, the pages that may contain it."""
        if self.notes.get("shared_files"):
            tables = (
                table.where(F.col("root_id") == root_id) for table in self.load_all()
            )
        else:
            tables = (
                self.read(name, "root_id", ("root_id", root_id))
                for name in TABLE_SCHEMAS
            )
        return Gazetteer(*(table.drop("root_id") for table in tables))

    def places(self) -> DataFrame:
        """Return the places of all extracts, with their `root_id`."""
        return self.read("places", "root_id")

    def load_all(self) -> Gazetteer:
        """Load all extracts as one gazetteer, with a `root_id` column in every table."""
        return Gazetteer(*(self.read(name, "root_id") for name in TABLE_SCHEMAS))


def open_index(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the index table `name`, falling back to its source table. See `open_gazetteer` for the `location` format."""
    store = GazetteerStore(spark, location)
    return (
        store.read(name, key="id")
        if store.has(name)
        else getattr(open_gazetteer(spark, location), INDEX_SOURCE_TABLES[name])
    )


def open_gazetteer(spark: SparkSession, location: str) -> Gazetteer:
    """Load a gazetteer from a directory, or a single extract if `location` has the form `FOLDER#ID`."""
    path, _, root_id = location.rpartition("#")
    if path and root_id.lstrip("-").isdigit():
        return ExtractStore(spark, path).load(int(root_id))
    return GazetteerStore(spark, location).load()
