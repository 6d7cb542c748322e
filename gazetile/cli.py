"""Build, update and query a gazetteer on Spark. Each command is a single job that is safe to interrupt and rerun."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any, NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetile.operators import containment
from gazetile.operators.features import extract_json
from gazetile.operators.lookup import PLACE_COLUMNS, tile_index
from gazetile.operators.patches import prune_by_points
from gazetile.operators.simplify import FILE_TOLERANCE, LARGE_FILE_BYTES
from gazetile.operators.skew import skew_aware_join
from gazetile.operators.tiling import Tiling, level_progress
from gazetile.plans import extracts, geocoding, ingest, maintenance, steps
from gazetile.plans.release import Release, ReleaseSettings, unpack_bundles
from gazetile.plans.shards import (
    SHARD_DEGREES,
    ShardStore,
    stream_shard_matches,
    write_shard_matches,
)
from gazetile.plans.sql import run_script
from gazetile.queries import (
    builds,
    files,
    lookups,
    quality,
    relations,
    shapes,
    statements,
    streams,
    traffic,
)
from gazetile.schemas import INPUT_SCHEMAS
from gazetile.sources.bundles import read_archives, read_bundle_index
from gazetile.sources.dataset import read_stream
from gazetile.sources.feature_files import read_feature_files
from gazetile.sources.filesystem import working_folder
from gazetile.sources.gazetteer import (
    ExtractStore,
    Gazetteer,
    GazetteerStore,
    open_gazetteer,
    open_index,
)
from gazetile.sources.store import TableStore
from gazetile.streaming import points as point_streams
from gazetile.streaming import service
from gazetile.streaming.features import apply_feature_stream

LOCATION_ENV_VAR = "GAZETILE_GAZETTEER"
MAX_DISPLAY_ROWS = 100

Argument = tuple[str, dict[str, Any]]
COMMANDS: dict[str, tuple[Callable, tuple[Argument, ...]]] = {}


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs in `gazetile.queries`, keyed by name."""
    return {
        name: function
        for module in (
            files,
            builds,
            shapes,
            lookups,
            relations,
            quality,
            statements,
            traffic,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def argument(name: str, description: str, **options: Any) -> Argument:
    return name, {"help": description, **options}


def command(name: str, *arguments: Argument) -> Callable[[Callable], Callable]:
    """Register a subcommand handler that takes a `Context` and the parsed arguments. Its result is printed."""

    def register(handler: Callable) -> Callable:
        COMMANDS[name] = handler, arguments
        return handler

    return register


@dataclass(frozen=True)
class Context:
    spark: SparkSession
    location: str
    # Context managers entered on this stack are closed when the command finishes.
    resources: ExitStack

    def files(self, source: str) -> DataFrame:
        working_path = self.resources.enter_context(
            working_folder(self.spark, "delivery")
        )
        return read_feature_files(self.spark, source, working_path)

    def store(self) -> GazetteerStore:
        return GazetteerStore(self.spark, self.location)

    def gazetteer(self) -> Gazetteer:
        return open_gazetteer(self.spark, self.location)

    def index(self, name: str) -> DataFrame:
        return open_index(self.spark, self.location, name)

    def ids(self, ids: Sequence[int]) -> DataFrame:
        return self.spark.createDataFrame(
            [(place_id,) for place_id in ids], "id bigint"
        )


SOURCE = argument(
    "source", "a .geojson file, a folder tree of them, or a table of files"
)
ARCHIVES = argument(
    "archives", "a folder of .tar.bz2 files, or a .parquet table of them"
)
POINTS = argument("points", "a Parquet table with point_id, lon and lat")
OUTPUT = argument("output", "the folder to store the result in")
IDS = argument("ids", "place ids", type=int, nargs="+")
INTERVAL = argument(
    "--interval",
    'keep running at this interval, such as "1 minute", instead of stopping when idle',
)
MAX_POINTS = argument(
    "--max-points", "the most vertices of a tile", type=int, default=Tiling.max_points
)
LAST_LEVEL = argument(
    "--last-level",
    "the last level of tiles to split",
    type=int,
    default=Tiling.last_level,
)

GEOCODERS = {
    "matches": geocoding.write_matches,
    "lists": geocoding.enrich_with_places,
    "columns": geocoding.enrich_with_admin_columns,
}

# Maps each streaming job name to its entry point and input schema name.
STREAMS = {
    "serve": (service.serve_lookups, "lookup_requests"),
    "health": (service.watch_health, "lookup_requests"),
    "geocode": (point_streams.geocode_points, "points"),
    "hourly": (point_streams.count_hourly_by_country, "points"),
    "occupancy": (point_streams.track_occupancy, "points"),
    "geofence": (point_streams.report_geofence_events, "points"),
}


@command(
    "json", SOURCE, argument("paths", "JSON paths, such as $.geometry.type", nargs="+")
)
def show_json(context: Context, source: str, paths: list[str]) -> DataFrame:
    """Show the values at the given JSON paths for every feature file."""
    fields = {f"value_{i}": (path, "json") for i, path in enumerate(paths, 1)}
    return extract_json(context.files(source), fields)


@command("validate", SOURCE, OUTPUT)
def validate(context: Context, source: str, output: str) -> DataFrame:
    """Validate every feature file and quarantine those that an import would reject."""
    files = context.files(source)
    return ingest.validate_files(files, TableStore(context.spark, output)).read(
        "counts"
    )


@command("drop-zero-area", SOURCE, OUTPUT)
def drop_zero_area(context: Context, source: str, output: str) -> DataFrame:
    """Copy the source files, dropping and listing the features that report zero area."""
    files = context.files(source)
    return ingest.drop_zero_area_files(files, TableStore(context.spark, output)).read(
        "removed"
    )


@command(
    "simplify-files",
    SOURCE,
    OUTPUT,
    argument("--tolerance", "in degrees", type=float, default=FILE_TOLERANCE),
    argument(
        "--min-bytes",
        "leave files up to this size alone",
        type=int,
        default=LARGE_FILE_BYTES,
    ),
)
def simplify_files(
    context: Context, source: str, output: str, tolerance: float, min_bytes: int
) -> DataFrame:
    """Copy the source files, simplifying the large ones, and list any failures."""
    files = context.files(source)
    return ingest.shrink_large_files(
        files, TableStore(context.spark, output), tolerance, min_bytes
    ).read("failures")


@command("unpack", ARCHIVES, OUTPUT)
def unpack(context: Context, archives: str, output: str) -> DataFrame:
    """Unpack bundle archives into a table of files, and list the corrupt archives."""
    return unpack_bundles(
        read_archives(context.spark, archives), TableStore(context.spark, output)
    ).read("damaged")


@command(
    "build",
    SOURCE,
    MAX_POINTS,
    LAST_LEVEL,
    argument("--tolerance", "also simplify, in degrees", type=float),
)
def build(
    context: Context,
    source: str,
    max_points: int,
    last_level: int,
    tolerance: float | None,
) -> None:
    """Import, repair, tile and index feature files, replacing the existing gazetteer."""
    files = context.files(source)
    ingest.build_gazetteer(
        files, context.store(), Tiling(max_points, last_level), tolerance
    )


@command(
    "release",
    argument("index", "the download listing, as a text file or a .parquet table"),
    ARCHIVES,
    OUTPUT,
    argument(
        "--date",
        "the release to make or resume, by default today's",
        type=datetime.date.fromisoformat,
    ),
    argument(
        "--publish",
        "a folder to copy the release to if it is large enough to be complete",
    ),
    argument(
        "--last",
        "the dated folder of the last release, to build only new and changed bundles",
    ),
    argument(
        "--wave-size",
        "the most bundles a stop can lose; by default waves grow from 1,000",
        type=int,
    ),
    argument(
        "--wave-bytes",
        "the same in bytes of archives",
        type=int,
        default=ReleaseSettings.bytes_per_wave,
    ),
)
def release(
    context: Context,
    index: str,
    archives: str,
    output: str,
    date: datetime.date | None,
    publish: str | None,
    last: str | None,
    wave_size: int | None,
    wave_bytes: int,
) -> DataFrame:
    """Build and export a merged gazetteer from bundles, reusing work completed by an earlier run."""
    inputs = read_bundle_index(context.spark, index), read_archives(
        context.spark, archives
    )
    settings = ReleaseSettings(bundles_per_wave=wave_size, bytes_per_wave=wave_bytes)
    return (
        Release(context.spark, output, date, settings)
        .run(*inputs, publish, last)
        .report()
    )


@command("create")
def create(context: Context) -> None:
    """Create an empty gazetteer if none exists."""
    context.store().create()


@command("import", SOURCE)
def import_files(context: Context, source: str) -> DataFrame:
    """Import feature files with new ids as is, and list the rejected files."""
    store = ingest.import_files(context.files(source), context.store())
    return store.read("quarantine").select("path", "reason")


@command("repair")
def repair(context: Context) -> DataFrame:
    """Repair invalid geometries and list their ids."""
    store = context.store()
    return steps.repair_places(store.places(), store).read("repaired")


@command(
    "simplify",
    argument("tolerance", "in degrees", type=float),
    argument(
        "--keep-borders",
        "thin shared borders alike, so that no gaps open",
        action="store_true",
    ),
)
def simplify(context: Context, tolerance: float, keep_borders: bool) -> None:
    """Simplify place geometries to the given tolerance. Tiles are left unchanged."""
    store = context.store()
    steps.simplify_places(store.places(), store, tolerance, keep_borders)


@command("start-tiles")
def start_tiles(context: Context) -> None:
    """Replace the tiles with one level-0 tile per place."""
    store = context.store()
    steps.start_tiles(store.places(), store)


@command("split-tiles", argument("level", "the level to split", type=int), MAX_POINTS)
def split_tiles(context: Context, level: int, max_points: int) -> None:
    """Split the tiles at one level into quadrants if they exceed the vertex limit."""
    store = context.store()
    steps.split_tiles(store.tiles(), store, level, max_points)


@command("tile", MAX_POINTS, LAST_LEVEL)
def tile(context: Context, max_points: int, last_level: int) -> DataFrame:
    """Recursively split stored tiles that exceed the vertex limit, and show the tile count per level."""
    store = context.store()
    steps.finish_tiles(store.tiles(), store, Tiling(max_points, last_level))
    return (
        level_progress(store.tiles(), max_points, last_level)
        .where(F.col("n_tiles") > 0)
        .orderBy("level")
    )


@command("mend-tiles", MAX_POINTS, LAST_LEVEL)
def mend_tiles(context: Context, max_points: int, last_level: int) -> DataFrame:
    """Drop or rebuild the tiles that no longer match their places, and list the affected ids."""
    store = maintenance.mend_tiles(context.store(), Tiling(max_points, last_level))
    return store.read("tile_verdicts").where(F.col("verdict") != "ok")


@command("index")
def index(context: Context) -> None:
    """Store the lookup index with the gazetteer. Later writes keep it up to date, and lookups use it."""
    context.store().index()


@command(
    "index-boxes",
    argument("table", "the table to index", choices=("places", "tiles")),
    OUTPUT,
)
def index_boxes(context: Context, table: str, output: str) -> None:
    """Write a bounding box index for finding places or tiles without reading geometry."""
    steps.write_box_index(
        getattr(context.gazetteer(), table), TableStore(context.spark, output)
    )


@command(
    "index-shapes",
    OUTPUT,
    argument(
        "--max-error", "trade accuracy for size, in degrees", type=float, default=0
    ),
)
def index_shapes(context: Context, output: str, max_error: float) -> None:
    """Write a reusable lookup index of the places for `match`."""
    places = context.gazetteer().places.select(*PLACE_COLUMNS, "geom")
    geocoding.write_lookup_index(places, TableStore(context.spark, output), max_error)


@command(
    "merge",
    argument("others", "gazetteers in order of precedence", nargs="+"),
    argument(
        "--strict",
        "refuse clashing ids instead of letting the first win",
        action="store_true",
    ),
)
def merge(context: Context, others: list[str], strict: bool) -> DataFrame:
    """Merge other gazetteers into this one, and list the conflicting ids."""
    store = context.store()
    locations = [context.location, *others] if store.has("places") else others
    sources = [open_gazetteer(context.spark, location) for location in locations]
    return (
        maintenance.merge(sources, store, strict).read("origins").where(F.col("clash"))
    )


@command(
    "upsert",
    argument("other", "the gazetteer with the revised and new places"),
    MAX_POINTS,
    LAST_LEVEL,
)
def upsert(context: Context, other: str, max_points: int, last_level: int) -> None:
    """Upsert another gazetteer's places and properties, and rebuild their tiles."""
    places, properties, _ = open_gazetteer(context.spark, other)
    maintenance.upsert(
        context.store(), places, properties, Tiling(max_points, last_level)
    )


@command("compact")
def compact(context: Context) -> None:
    """Compact the tables into a few sorted files, and log file and row counts before and after."""
    maintenance.compact(context.store())


@command("unused")
def unused(context: Context) -> str:
    """List the folders referenced only by earlier versions, for your own retention job to remove."""
    return "\n".join(context.store().unused_paths())


@command("export", OUTPUT)
def export(context: Context, output: str) -> str:
    """Export the places as gzipped newline-delimited GeoJSON, and print the output folder."""
    return steps.export_places(
        context.gazetteer().places, TableStore(context.spark, output)
    )


@command(
    "extract",
    OUTPUT,
    IDS,
    argument("--complete", "copy properties and tiles too", action="store_true"),
)
def extract(context: Context, output: str, ids: list[int], complete: bool) -> None:
    """Extract each given place and its descendants into a separate gazetteer, accessible as OUTPUT#ID."""
    store = ExtractStore(context.spark, output)
    extracts.extract_regions(
        context.gazetteer(),
        context.ids(ids),
        store,
        complete,
        context.index("outlines"),
    )


@command(
    "refresh-extracts",
    argument("output", "the folder that extract or extract-packs wrote"),
    argument("other", "the gazetteer with the revised and new places"),
    MAX_POINTS,
    LAST_LEVEL,
)
def refresh_extracts(
    context: Context, output: str, other: str, max_points: int, last_level: int
) -> DataFrame:
    """Upsert another gazetteer's places, rewrite the affected extracts, and list the places added or removed."""
    (places, properties, _), store = open_gazetteer(context.spark, other), ExtractStore(
        context.spark, output
    )
    extracts.refresh_extracts(
        context.store(), store, places, properties, Tiling(max_points, last_level)
    )
    return store.read("changes").where(F.col("outcome") != "kept").drop("rewritten")


@command(
    "extract-packs",
    OUTPUT,
    argument("--layer", "the layer whose places get a pack", default="country"),
)
def extract_packs(context: Context, output: str, layer: str) -> None:
    """Extract a complete gazetteer for each country, accessible as OUTPUT#ID."""
    extracts.extract_packs(
        context.gazetteer(),
        ExtractStore(context.spark, output),
        layer,
        context.index("outlines"),
    )


@command(
    "shard",
    OUTPUT,
    argument("--side", "in degrees", type=float, default=SHARD_DEGREES),
    MAX_POINTS,
    LAST_LEVEL,
)
def shard(
    context: Context, output: str, side: float, max_points: int, last_level: int
) -> None:
    """Partition the places into square spatial shards, each with its own tiles and lookup index."""
    ShardStore(context.spark, output).save(
        context.gazetteer().places, side, Tiling(max_points, last_level)
    )


@command(
    "refresh-shards",
    argument("shards", "the output of shard"),
    argument("other", "the gazetteer with the revised and new places"),
)
def refresh_shards(context: Context, shards: str, other: str) -> DataFrame:
    """Upsert another gazetteer's places into the affected shards, and list the changes per shard."""
    return (
        ShardStore(context.spark, shards)
        .refresh(open_gazetteer(context.spark, other).places)
        .read("changes")
    )


@command(
    "match-shards",
    argument("shards", "the output of shard"),
    POINTS,
    OUTPUT,
    argument(
        "--stream",
        "take only the files that have arrived since the last run",
        action="store_true",
    ),
    INTERVAL,
)
def match_shards(
    context: Context,
    shards: str,
    points: str,
    output: str,
    stream: bool,
    interval: str | None,
) -> None:
    """Write the places that cover each point, reading only the shards that contain the points."""
    stores = ShardStore(context.spark, shards), TableStore(context.spark, output)
    if stream or interval:
        stream_shard_matches(
            read_stream(context.spark, points, "points"), *stores, interval
        ).awaitTermination()
    else:
        write_shard_matches(
            context.spark.read.schema(INPUT_SCHEMAS["points"]).parquet(points), *stores
        )


@command("extract-around", POINTS, OUTPUT)
def extract_around(context: Context, points: str, output: str) -> None:
    """Extract the places whose bounding box contains any of the points into a smaller gazetteer."""
    points_df = context.spark.read.schema(INPUT_SCHEMAS["points"]).parquet(points)
    extracts.extract_around_points(
        context.gazetteer(), points_df, GazetteerStore(context.spark, output)
    )


@command(
    "lookup",
    argument("lon", "longitude", type=float),
    argument("lat", "latitude", type=float),
    argument("--method", "by default all three, timed", choices=geocoding.METHODS),
)
def lookup(context: Context, lon: float, lat: float, method: str | None) -> DataFrame:
    """Show the places at the given coordinates."""
    if method is None:
        return geocoding.probe_methods(context.gazetteer(), [(lon, lat)])[0]
    return geocoding.look_up(context.gazetteer(), [(lon, lat)], method)


@command("descendants", IDS)
def descendants(context: Context, ids: list[int]) -> DataFrame:
    """Show the places contained in the given ones."""
    pairs = containment.descendants(
        context.index("outlines"), context.ids(ids), context.gazetteer().places
    )
    names = context.gazetteer().places.select(
        F.col("id").alias("child_id"), "name", "layer"
    )
    return skew_aware_join(pairs, names, "child_id")


@command("ancestors", IDS)
def ancestors(context: Context, ids: list[int]) -> DataFrame:
    """Show the places that contain the given ones."""
    pairs = containment.ancestors(
        context.index("outlines"), context.ids(ids), context.gazetteer().places
    )
    names = context.gazetteer().places.select(
        F.col("id").alias("parent_id"), "name", "layer"
    )
    return skew_aware_join(pairs, names, "parent_id")


@command(
    "ask",
    POINTS,
    argument(
        "requests", "a Parquet table with command (contains or within) and place_id"
    ),
)
def ask(context: Context, points: str, requests: str) -> DataFrame:
    """Run a batch of point lookups and containment queries against the stored index."""
    points_df = context.spark.read.schema(INPUT_SCHEMAS["points"]).parquet(points)
    requests_df = context.spark.read.schema(INPUT_SCHEMAS["place_requests"]).parquet(
        requests
    )
    return geocoding.answer_questions(context.store(), points_df, requests_df)


@command(
    "geocode",
    POINTS,
    OUTPUT,
    argument("--form", "the shape of the result", choices=GEOCODERS, default="lists"),
)
def geocode(context: Context, points: str, output: str, form: str) -> None:
    """Reverse geocode a table of points into point-place pairs, a list per point, or a column per layer."""
    points_df = context.spark.read.schema(INPUT_SCHEMAS["points"]).parquet(points)
    GEOCODERS[form](
        points_df, context.index("cells"), TableStore(context.spark, output)
    )


@command("match", argument("index", "the output of index-shapes"), POINTS)
def match(context: Context, index: str, points: str) -> DataFrame:
    """Match points to the places that cover them, using only a stored index."""
    points_df = (
        context.spark.read.schema(INPUT_SCHEMAS["points"])
        .parquet(points)
        .select("point_id", "lon", "lat")
    )
    return geocoding.read_lookup_index(TableStore(context.spark, index)).matches(
        points_df
    )


@command("match-tiles", POINTS)
def match_tiles(context: Context, points: str) -> DataFrame:
    """Match points to the places that cover them, using the gazetteer's tiles."""
    points_df = (
        context.spark.read.schema(INPUT_SCHEMAS["points"])
        .parquet(points)
        .select("point_id", "lon", "lat")
    )
    return tile_index(
        prune_by_points(context.index("tile_cells"), points_df),
        context.gazetteer().places,
    ).matches(points_df)


@command("build-and-geocode", SOURCE, POINTS, OUTPUT)
def build_and_geocode(context: Context, source: str, points: str, output: str) -> None:
    """Build the gazetteer from feature files, then write the matches for a table of points."""
    files = context.files(source)
    points_df = context.spark.read.schema(INPUT_SCHEMAS["points"]).parquet(points)
    geocoding.build_and_look_up(
        files, points_df, context.store(), TableStore(context.spark, output)
    )


@command(
    "sql",
    argument(
        "script",
        "statements separated by semicolons, or - to read them from standard input",
    ),
    argument(
        "--parameters",
        "a JSON object with the values of :name markers",
        type=json.loads,
    ),
    argument(
        "--table",
        "a Parquet table of your own, by name",
        nargs=2,
        metavar=("NAME", "PATH"),
        action="append",
    ),
)
def sql(
    context: Context,
    script: str,
    parameters: dict | None,
    table: list[list[str]] | None,
) -> DataFrame | None:
    """Run a SQL script, which may modify the tables, and show the result of the last query."""
    tables = {name: context.spark.read.parquet(path) for name, path in table or []}
    return run_script(
        context.store(),
        sys.stdin.read() if script == "-" else script,
        parameters,
        tables,
    )


@command(
    "stream",
    argument("job", "the streaming job", choices=STREAMS),
    argument("folder", "where Parquet files of requests or points arrive"),
    OUTPUT,
    INTERVAL,
)
def stream(
    context: Context, job: str, folder: str, output: str, interval: str | None
) -> None:
    """Process or aggregate a stream of lookup requests or position reports."""
    start_query, schema_name = STREAMS[job]
    stream_df = read_stream(context.spark, folder, schema_name)
    start_query(
        stream_df, context.index("cells"), TableStore(context.spark, output), interval
    ).awaitTermination()


@command(
    "follow",
    argument("folder", "where Parquet files of (path, modified_at, content) arrive"),
    INTERVAL,
)
def follow(context: Context, folder: str, interval: str | None) -> None:
    """Keep the gazetteer up to date from a stream of new, updated and retired feature files."""
    stream_df = read_stream(context.spark, folder, "feature_files")
    apply_feature_stream(
        stream_df, context.store(), interval=interval
    ).awaitTermination()


@command(
    "run",
    argument("name", "one of: %(choices)s", choices=get_builtin_jobs(), metavar="name"),
    argument("folder", "a dataset folder with the input tables as NAME.parquet"),
)
def run(context: Context, name: str, folder: str) -> DataFrame:
    """Run a built-in report or job from `gazetile.queries` on a dataset folder."""
    return get_builtin_jobs()[name](context.spark, folder)


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        """Print the full help text and exit on any usage error, such as an unknown command."""
        self.exit(2, f"{self.format_help()}\nerror: {message}\n")


def _parser() -> argparse.ArgumentParser:
    parser = _Parser(prog="gazetile", description=__doc__)
    default_location = os.environ.get(LOCATION_ENV_VAR, "gazetteer")
    parser.add_argument(
        "--gazetteer",
        default=default_location,
        help=f"its folder, by default ${LOCATION_ENV_VAR}",
    )
    parser.add_argument(
        "--save",
        help=f"a new folder for all rows of the result, instead of showing {MAX_DISPLAY_ROWS}",
    )
    subparsers = parser.add_subparsers(
        title="commands", dest="command", required=True, metavar="COMMAND"
    )
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gazetile").setLevel(logging.INFO)
    (handler, _), save_path = COMMANDS[options.pop("command")], options.pop("save")
    # The master URL and resource settings come from spark-submit.
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName("gazetile")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    with ExitStack() as resources:
        result = handler(Context(spark, options.pop("gazetteer"), resources), **options)
        if isinstance(result, str):
            print(result)
        elif result is not None and save_path:
            result.write.parquet(save_path)
        elif result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
