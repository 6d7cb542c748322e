"""Build steps as standalone jobs. Each takes one table, usually from the target store, and overwrites one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetile.functions.geometry import BOX_COLUMNS
from gazetile.operators.grid import GridIndex, explode_box_cells
from gazetile.operators.repair import repair
from gazetile.operators.simplify import simplify, simplify_together
from gazetile.operators.tiling import Tiling, create_root_tiles, split_level, tessellate
from gazetile.sources.filesystem import working_folder
from gazetile.sources.gazetteer import GazetteerStore
from gazetile.sources.jsonl import write_jsonl
from gazetile.sources.store import TableStore

_ROW_KEYS = ("id", "place_id", "quad")


def repair_places(places: DataFrame, store: GazetteerStore) -> GazetteerStore:
    """Repair invalid geometries and write the places. Tiles are not updated.

    The `repaired` table lists the ids that were invalid, and `rounded` those whose repair required rounding vertices.
    """
    with working_folder(store.spark, "repaired") as temp_dir:
        repair(places).write.parquet(temp_dir)
        valid_places = store.spark.read.parquet(temp_dir)
        return store.update(
            places=valid_places,
            repaired=valid_places.where(~F.col("was_valid")).select("id"),
            rounded=valid_places.where(F.col("was_rounded")).select("id"),
        )


def simplify_places(
    places: DataFrame,
    store: GazetteerStore,
    tolerance: float,
    keep_borders: bool = False,
) -> GazetteerStore:
    """Simplify and write the places, preserving shared borders if `keep_borders` is set. Tiles are not updated."""
    return store.update(
        places=(simplify_together if keep_borders else simplify)(places, tolerance)
    )


def start_tiles(places: DataFrame, store: GazetteerStore) -> GazetteerStore:
    """Write one level-0 tile per place."""
    return store.update(tiles=create_root_tiles(places))


def split_tiles(
    tiles: DataFrame, store: GazetteerStore, level: int, max_vertices: int
) -> GazetteerStore:
    """Split tiles at `level` with more than `max_vertices` vertices into quadrants, then write all tiles."""
    return store.update(tiles=split_level(tiles, level, max_vertices))


def finish_tiles(
    tiles: DataFrame, store: GazetteerStore, tiling: Tiling = Tiling()
) -> GazetteerStore:
    """Continue splitting tiles from their current level to the limits in `tiling`, then write them."""
    return store.update(tiles=tessellate(tiles, tiling.max_points, tiling.last_level))


def write_box_index(
    df: DataFrame, output: TableStore, table_name: str = "box_index"
) -> GridIndex:
    """Write place or tile keys and bounding boxes by grid cell, so `box_join` can run without reading geometry."""
    entries = explode_box_cells(
        df.select(*(key for key in _ROW_KEYS if key in df.columns), *BOX_COLUMNS)
    )
    return read_box_index(
        output.publish(
            **{table_name: entries.sortWithinPartitions("grid_level", "cell")}
        ),
        table_name,
    )


def read_box_index(store: TableStore, table_name: str = "box_index") -> GridIndex:
    return GridIndex.of_stored(store.read(table_name))


def export_places(places: DataFrame, output: TableStore) -> str:
    """Write gzipped JSONL to OUTPUT/export and return that path. Any previous export is moved out of it."""
    with output.transaction() as txn:
        write_jsonl(places, txn.new_folder("export"))
    return output.paths("export")[0]
