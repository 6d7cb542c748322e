"""Queries that build, update and copy stored gazetteers. Results are read back from each job's persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetile.analytics.audits import summarize_places
from gazetile.functions.geojson import to_geojson
from gazetile.functions.geometry import BOX_COLUMNS, area, vertex_count
from gazetile.operators.features import with_property_count
from gazetile.operators.lookup import PLACE_COLUMNS
from gazetile.operators.repair import repair
from gazetile.operators.tiling import Tiling
from gazetile.plans import extracts, ingest, maintenance, steps
from gazetile.plans.release import Release
from gazetile.queries.shapes import COARSE_TOLERANCE
from gazetile.schemas import INPUT_SCHEMAS
from gazetile.session import run_concurrently, new_scratch_path
from gazetile.sources.gazetteer import ExtractStore, Gazetteer, GazetteerStore
from gazetile.sources.jsonl import read_jsonl
from gazetile.sources.store import TableStore


def build_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Import, repair and tile feature files. Return each place's area and its tile count, area and complexity."""
    files = spark.read.schema(INPUT_SCHEMAS["feature_files"]).parquet(
        f"{folder}/feature_files.parquet"
    )
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    ingest.build_gazetteer(files, store)
    summary = summarize_places(store.load())
    return summary.select(
        *PLACE_COLUMNS, area().alias("area"), "n_tiles", "tiled_area", "max_complexity"
    )


def build_simplified_stepwise(spark: SparkSession, folder: str) -> DataFrame:
    """Build a simplified gazetteer, persisting each step. Return each place's original area and final geometry."""
    files = spark.read.schema(INPUT_SCHEMAS["feature_files"]).parquet(
        f"{folder}/feature_files.parquet"
    )
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    ingest.import_files(files, store.create())
    repaired = (
        steps.repair_places(store.places(), store)
        .places()
        .select("id", area().alias("area_before"))
    )
    steps.simplify_places(store.places(), store, COARSE_TOLERANCE)
    steps.start_tiles(store.places(), store)
    steps.finish_tiles(store.tiles(), store)
    geometry_cols = (
        to_geojson().alias("geometry"),
        "n_vertices",
        area().alias("area"),
        "tiled_area",
    )
    return (
        summarize_places(store.load())
        .join(repaired, "id")
        .select(*PLACE_COLUMNS, "area_before", *geometry_cols)
    )


def import_feature_files(spark: SparkSession, folder: str) -> DataFrame:
    """Import feature files as is. Return each place's path, geometry type, vertex count, bbox and property count."""
    files = spark.read.schema(INPUT_SCHEMAS["feature_files"]).parquet(
        f"{folder}/feature_files.parquet"
    )
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    ingest.import_files(files, store.create())
    summary = with_property_count(summarize_places(store.load()), "n_properties")
    return summary.select(
        *PLACE_COLUMNS, "path", "geom.kind", "n_vertices", *BOX_COLUMNS, "n_properties"
    )


def append_feature_files(spark: SparkSession, folder: str) -> DataFrame:
    """Append feature files with new ids to the stored places. `path` is null for existing places."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    properties = spark.read.schema(INPUT_SCHEMAS["place_properties"]).parquet(
        f"{folder}/place_properties.parquet"
    )
    files = spark.read.schema(INPUT_SCHEMAS["feature_files"]).parquet(
        f"{folder}/feature_files.parquet"
    )
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    ingest.import_files(files, store.save(places, properties))
    return summarize_places(store.load()).select(
        *PLACE_COLUMNS, "n_vertices", "path", "has_properties"
    )


def build_release(spark: SparkSession, folder: str) -> DataFrame:
    """Build and export a gazetteer from the listed bundles. Return each exported place's bundle and areas."""
    index = spark.read.schema(INPUT_SCHEMAS["bundle_index"]).parquet(
        f"{folder}/bundle_index.parquet"
    )
    archives = spark.read.schema(INPUT_SCHEMAS["bundle_archives"]).parquet(
        f"{folder}/bundle_archives.parquet"
    )
    release = Release(spark, new_scratch_path(spark, "release"))
    release.run(index, archives, publish_to=new_scratch_path(spark, "public"))
    store = release.gazetteer
    exported = read_jsonl(spark, store.paths("export")[0]).join(
        store.read("origins"), "id"
    )
    summary = summarize_places(store.load()._replace(places=exported))
    return summary.select(
        *PLACE_COLUMNS, "bundle", "large", area().alias("area"), "tiled_area"
    )


def resume_release(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a release after its first batch of bundles and resume. Return each bundle's place counts and reuse flag."""
    index = spark.read.schema(INPUT_SCHEMAS["bundle_index"]).parquet(
        f"{folder}/bundle_index.parquet"
    )
    archives = spark.read.schema(INPUT_SCHEMAS["bundle_archives"]).parquet(
        f"{folder}/bundle_archives.parquet"
    )
    output_path = new_scratch_path(spark, "release")
    partial_release = Release(spark, output_path)
    partial_release.build_wave(index, archives)
    report = (
        Release(spark, output_path, partial_release.date).run(index, archives).report()
    )
    return report.select("bundle", "n_places", "n_merged", "reused")


def merge_gazetteers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the staged and main gazetteers, preferring main on conflict. Return source, blob and tiled area by place."""
    staged = spark.read.schema(INPUT_SCHEMAS["staged_places"]).parquet(
        f"{folder}/staged_places.parquet"
    )
    staged_properties = spark.read.schema(INPUT_SCHEMAS["staged_properties"]).parquet(
        f"{folder}/staged_properties.parquet"
    )
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    properties = spark.read.schema(INPUT_SCHEMAS["place_properties"]).parquet(
        f"{folder}/place_properties.parquet"
    )
    main, external = (
        GazetteerStore(spark, new_scratch_path(spark, label))
        for label in ("main", "external")
    )
    run_concurrently(
        spark,
        lambda: main.save(places, properties, Tiling()(places)),
        lambda: external.save(repair(staged), staged_properties, Tiling()),
    )
    maintenance.merge([main.load(), external.load()], main)
    merged = summarize_places(main.load()).join(main.read("origins"), "id")
    source = (
        F.when(F.col("source_no") == 0, "main").otherwise("external").alias("source")
    )
    return merged.select(*PLACE_COLUMNS, source, "clash", "blob", "tiled_area")


def upsert_places(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged places. Return each place's outcome (replaced, inserted or kept) and areas."""
    staged = spark.read.schema(INPUT_SCHEMAS["staged_places"]).parquet(
        f"{folder}/staged_places.parquet"
    )
    staged_properties = spark.read.schema(INPUT_SCHEMAS["staged_properties"]).parquet(
        f"{folder}/staged_properties.parquet"
    )
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    properties = spark.read.schema(INPUT_SCHEMAS["place_properties"]).parquet(
        f"{folder}/place_properties.parquet"
    )
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    store.save(places, properties, Tiling()(places))
    existing_ids = store.places().select("id", F.lit(True).alias("was_stored"))
    maintenance.upsert(store, staged, staged_properties)
    outcome = (
        F.when(F.isnull("is_staged"), "kept")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    return (
        summarize_places(store.load())
        .join(existing_ids, "id", "left")
        .join(staged.select("id", F.lit(True).alias("is_staged")), "id", "left")
        .select(
            *PLACE_COLUMNS,
            outcome.alias("outcome"),
            "blob",
            area().alias("area"),
            "tiled_area",
        )
    )


def export_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Export places as gzipped JSONL and read them back. Return each raw line with its parsed fields."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    exported = read_jsonl(spark, steps.export_places(places, output))
    return exported.select(
        *PLACE_COLUMNS, "geom.kind", vertex_count().alias("n_vertices"), "line"
    )


def extract_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract a gazetteer for each place in an `extract` request. Return the places in each extract."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    requests = spark.read.schema(INPUT_SCHEMAS["place_requests"]).parquet(
        f"{folder}/place_requests.parquet"
    )
    root_ids = requests.where(F.col("command") == "extract").select(
        F.col("place_id").alias("id")
    )
    output = extracts.extract_regions(
        Gazetteer.of(places),
        root_ids,
        ExtractStore(spark, new_scratch_path(spark, "extracts")),
    )
    return output.places().select("root_id", *PLACE_COLUMNS, "n_vertices")


def refresh_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract from an indexed gazetteer, then upsert the staged places into both. Return the changes per extract."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    staged = spark.read.schema(INPUT_SCHEMAS["staged_places"]).parquet(
        f"{folder}/staged_places.parquet"
    )
    requests = spark.read.schema(INPUT_SCHEMAS["place_requests"]).parquet(
        f"{folder}/place_requests.parquet"
    )
    root_ids = requests.where(F.col("command") == "extract").select(
        F.col("place_id").alias("id")
    )
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer")).save(
        places, indexed=True
    )
    output = ExtractStore(spark, new_scratch_path(spark, "extracts"))
    extracts.extract_regions(store.load(), root_ids, output, outlines=store.outlines())

    output = extracts.refresh_extracts(
        GazetteerStore(spark, store.root), ExtractStore(spark, output.root), staged
    )
    extracted_places = output.places().select(
        "root_id", *PLACE_COLUMNS, area().alias("area")
    )
    enriched_changes = output.read("changes").join(
        extracted_places, ["root_id", "id"], "left"
    )
    return enriched_changes.select(
        "root_id", "id", "outcome", "name", "layer", "area", "rewritten"
    )


def extract_country_packs(spark: SparkSession, folder: str) -> DataFrame:
    """Extract a complete gazetteer per country. Return each one's places with `has_properties` and tiled area."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    properties = spark.read.schema(INPUT_SCHEMAS["place_properties"]).parquet(
        f"{folder}/place_properties.parquet"
    )
    source = Gazetteer.of(places, properties, Tiling()(places))
    output = extracts.extract_packs(
        source, ExtractStore(spark, new_scratch_path(spark, "packs"))
    )
    summary = summarize_places(output.load_all(), "root_id")
    return summary.select(
        F.col("root_id").alias("country_id"),
        *PLACE_COLUMNS,
        "has_properties",
        "tiled_area",
    )


def extract_around_points(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the smallest gazetteer, based on bounding boxes, that preserves the lookup results for the points."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    points = spark.read.schema(INPUT_SCHEMAS["points"]).parquet(
        f"{folder}/points.parquet"
    )
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    output = extracts.extract_around_points(Gazetteer.of(places), points, store)
    return output.places().select(*PLACE_COLUMNS, "n_vertices")
