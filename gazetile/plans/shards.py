"""A gazetteer partitioned into square map shards that can be copied and queried independently.

    ROOT/tiles/segment=.../shard=X_Y/         the shard's tiles, with place name and layer
    ROOT/tile_cells/segment=.../shard=X_Y/    the lookup index for those tiles
    ROOT/directory/                           the mapping of places to shards

A shard never spans multiple segments. A refresh rewrites only the affected shards.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gazetile.functions.coordinates import has_finite_coordinates
from gazetile.functions.geometry import area
from gazetile.operators.lookup import PLACE_COLUMNS, TileIndex
from gazetile.operators.repair import repair
from gazetile.operators.shards import shard_number, shard_tiles
from gazetile.operators.skew import skew_aware_join, salted_join
from gazetile.operators.tiling import Tiling, tile_entries
from gazetile.session import run_concurrently, materialize, materialize_with_metrics
from gazetile.sources.store import TableStore, Transaction
from gazetile.streaming.sink import start_sink

SHARD_DEGREES = 8.0

# Above this many shards, skip broadcasting the shard list for pruning and scan all shards.
_MAX_LISTED_SHARDS = 1_000_000
# Tables partitioned by shard, mapped to their place id column.
_PLACE_KEYS = {"tiles": "place_id", "tile_cells": "id"}
# Numeric key used to mark a shard's old files as deleted.
_SHARD_KEY = "shard_key"


def _shard_partition_column() -> Column:
    return F.concat_ws("_", "shard_x", "shard_y").alias("shard")


def _build_shard_tables(
    places: DataFrame, shard_degrees: float, tiling: Tiling
) -> dict[str, DataFrame]:
    """Build the shard tables, keyed by table name, from places with valid geometry."""
    tiles = materialize(
        shard_tiles(places, shard_degrees, tiling).select(
            "*", _shard_partition_column()
        )
    )
    tables = {
        "tiles": tiles,
        "tile_cells": tile_entries(tiles, "name", "layer", "shard").drop("loose_quad"),
        "directory": tiles.select(
            "shard", "shard_x", "shard_y", F.col("place_id").alias("id")
        ).distinct(),
    }
    return {
        name: df.withColumn(_SHARD_KEY, F.xxhash64("shard"))
        for name, df in tables.items()
    }


def _write_tables(
    changes: Transaction, write: Callable[..., None], tables: dict[str, DataFrame]
) -> None:
    writes = (
        partial(write, name, df, "shard" if name in _PLACE_KEYS else None)
        for name, df in tables.items()
    )
    run_concurrently(changes.spark, *writes)


def _prune_to_shards(df: DataFrame, shard_counts: DataFrame) -> DataFrame:
    """Prune to the partitions in `shard_counts`, which has at most `_MAX_LISTED_SHARDS` (shard, count) rows."""
    # Dynamic partition pruning only applies when the other side of the join has a filter.
    return df.join(F.broadcast(shard_counts.where(F.col("count") > 0)), "shard", "semi")


class ShardStore(TableStore):
    """Table store for a sharded gazetteer."""

    def save(
        self,
        places: DataFrame,
        shard_degrees: float = SHARD_DEGREES,
        tiling: Tiling = Tiling(),
    ) -> ShardStore:
        """Overwrite all shards from places with valid geometry. Places with no area are excluded."""
        tables = _build_shard_tables(places, shard_degrees, tiling)
        with self.transaction(
            side=float(shard_degrees), tiling=[tiling.max_points, tiling.last_level]
        ) as txn:
            txn.forget_withdrawn()
            _write_tables(txn, txn.replace, tables)
        return ShardStore(self.spark, self.root)

    def refresh(
        self, places: DataFrame, deleted_ids: DataFrame | None = None
    ) -> ShardStore:
        """Upsert places by id, and delete any other places whose `id` is in `deleted_ids`.

        The result matches a full rebuild with the stored shard size and tiling. Only the given places are repaired,
        tiled and indexed, and only the shards containing them before or after the update are read and rewritten. The
        `changes` table records (shard_x, shard_y, id, outcome), where outcome is added, removed or replaced.
        An interrupted refresh commits nothing and is safe to retry.
        """
        new_tables = _build_shard_tables(
            repair(places), self.notes["side"], Tiling(*self.notes["tiling"])
        )
        ids = (
            places.select("id")
            if deleted_ids is None
            else places.select("id").union(deleted_ids.select("id"))
        )
        ids, join_keys = materialize(ids.distinct()), ["shard_x", "shard_y", "id"]
        old_entries = skew_aware_join(
            self.read("directory", _SHARD_KEY), ids, "id", "semi"
        )
        outcome = (
            F.when(F.isnull("was"), "added")
            .when(F.isnull("is"), "removed")
            .otherwise("replaced")
        )
        change_log = materialize(
            old_entries.select(*join_keys, F.lit(True).alias("was"))
            .join(
                new_tables["directory"].select(*join_keys, F.lit(True).alias("is")),
                join_keys,
                "full",
            )
            .select(*join_keys, outcome.alias("outcome"))
        )
        affected_shards, metrics = materialize_with_metrics(
            change_log.groupBy(_shard_partition_column()).count(), n=F.count("*")
        )

        def merge_updates(name: str) -> DataFrame:
            stored = self.read(name, _SHARD_KEY)
            id_col = _PLACE_KEYS.get(name, "id")
            can_broadcast = metrics["n"] <= _MAX_LISTED_SHARDS
            shard_rows = (
                _prune_to_shards(stored, affected_shards)
                if can_broadcast
                else salted_join(stored, affected_shards, "shard", "semi")
            )
            return new_tables[name].unionByName(
                skew_aware_join(shard_rows, ids.toDF(id_col), id_col, "anti")
            )

        with self.transaction() as txn:
            run_concurrently(
                self.spark,
                partial(
                    _write_tables,
                    txn,
                    txn.append,
                    {name: merge_updates(name) for name in new_tables},
                ),
                partial(txn.withdraw, affected_shards.select(F.xxhash64("shard"))),
                partial(txn.replace, "changes", change_log),
            )
        return ShardStore(self.spark, self.root)

    def _one_shard(self, name: str, shard_x: int, shard_y: int) -> DataFrame:
        return self.read(name, _SHARD_KEY, ("shard", f"{shard_x}_{shard_y}")).drop(
            "shard", _SHARD_KEY
        )

    def tiles(self, shard_x: int, shard_y: int) -> DataFrame:
        """Return one shard's tiles without listing or reading other shards' files."""
        return self._one_shard("tiles", shard_x, shard_y)

    def index(self, shard_x: int, shard_y: int) -> TileIndex:
        """Load only this shard's index. Lookups return id, name and layer, and only for positions in the shard."""
        return TileIndex.of_stored(self._one_shard("tile_cells", shard_x, shard_y))

    def contents(self) -> DataFrame:
        """Return each place's area per shard as (shard_x, shard_y, id, name, layer, area)."""
        tiles = self.read("tiles", _SHARD_KEY)
        by_place = tiles.groupBy(
            "shard_x", "shard_y", F.col("place_id").alias("id"), "name", "layer"
        )
        return by_place.agg(F.sum(area()).alias("area"))

    @cached_property
    def _entries(self) -> DataFrame:
        return self.read("tile_cells", _SHARD_KEY).drop(_SHARD_KEY)

    def matches(self, points: DataFrame) -> DataFrame:
        """Return (point_id, shard_x, shard_y, id, name, layer) for each point and covering place.

        Only the shard partitions containing the points are read.
        """
        shard_cols = {
            f"shard_{axis}": shard_number(name, self.notes["side"])
            for axis, name in zip("xy", ("lon", "lat"))
        }
        valid_points = points.where(has_finite_coordinates()).select(
            "point_id", "lon", "lat"
        )
        shard_counts, metrics = materialize_with_metrics(
            valid_points.withColumns(shard_cols)
            .groupBy(_shard_partition_column())
            .count(),
            n=F.count("*"),
        )
        entries = (
            _prune_to_shards(self._entries, shard_counts)
            if metrics["n"] <= _MAX_LISTED_SHARDS
            else self._entries
        )
        matched = TileIndex.of_stored(entries.drop("shard")).matches(valid_points)
        return matched.withColumns(shard_cols).select(
            "point_id", *shard_cols, *PLACE_COLUMNS
        )


def write_shard_matches(
    points: DataFrame, shards: ShardStore, output: TableStore
) -> TableStore:
    """Look up points in the shards and write the `matches` table."""
    return output.publish(matches=shards.matches(points))


def stream_shard_matches(
    points: DataFrame,
    shards: ShardStore,
    output: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Look up a stream of points and append to `matches`. Each micro-batch reads only the shards it needs."""

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        txn.append("matches", shards.matches(batch))

    return start_sink(
        points, output, process_batch, trigger_interval, appended={"matches": None}
    )
