"""Spark ML models that impute missing gazetteer attributes, evaluated on a holdout set."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetile.analytics.activity import points_per_place
from gazetile.functions import properties
from gazetile.functions.geometry import area, perimeter, vertex_count, with_bounding_box
from gazetile.functions.layers import LAYERS, layer_rank
from gazetile.operators.features import read_property_columns
from gazetile.operators.skew import repartition_if_small
from gazetile.session import materialize_with_metrics
from gazetile.sources.store import TableStore

log = logging.getLogger(__name__)

# Places whose id is a multiple of this are held out from training but still get a prediction.
_HOLDOUT_MODULUS = 5
_SEED = 17
_MAX_LOG_POPULATION = 25.0


def _with_features(places: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add `held_out` and the `features` vector, which may use the bounding box, `area`, `perimeter` and `n_vertices`."""
    measurements = with_bounding_box(places).withColumns(
        {"area": area(), "perimeter": perimeter(), "n_vertices": vertex_count()}
    )
    values = F.array(*(F.zeroifnull(feature).cast("double") for feature in features))
    return measurements.withColumns(
        {
            "features": array_to_vector(values),
            "held_out": F.col("id") % _HOLDOUT_MODULUS == 0,
        }
    )


def _publish_with_metrics(
    output: TableStore, predictions: DataFrame, has_label: Column, metric: Column
) -> DataFrame:
    """Write the predictions and record `metric`, aggregated over the labelled holdout rows, in the store's notes."""
    with output.transaction() as txn:
        txn.replace("predictions", predictions)
        holdout = txn.written("predictions").where(F.col("held_out") & has_label)
        txn.notes.update(
            holdout.agg(F.count("*").alias("n_held_out"), metric).first().asDict()
        )
    log.info("Quality on held-out places: %s", output.notes)
    return output.read("predictions")


def predict_layers(places: DataFrame, output: TableStore) -> DataFrame:
    """Predict each place's layer from geometric features only. Returns id, layer, held_out and predicted_layer.

    The random forest is saved as `model` and reloaded for scoring. Holdout `accuracy` is recorded in `output.notes`.
    """
    area_col = F.col("area")
    length = F.col("perimeter")
    n_vertices = F.col("n_vertices")
    width = F.col("xmax") - F.col("xmin")
    height = F.col("ymax") - F.col("ymin")
    ratios = (
        length / n_vertices,
        F.try_divide(area_col, length * length),
        F.try_divide(area_col, width * height),
    )
    part_counts = (F.size(f"geom.{field}") for field in ("polygons", "lines", "points"))
    features = (area_col, length, n_vertices, width, height, *ratios, *part_counts)
    featurized = _with_features(
        repartition_if_small(places.select("id", "layer", "geom")), features
    )
    labelled = featurized.select(
        "id", "layer", "held_out", layer_rank().alias("label"), "features"
    )
    is_training = ~F.col("held_out") & (F.col("label") >= 0)
    examples, metrics = materialize_with_metrics(
        labelled.sortWithinPartitions("id"), n_training=F.count_if(is_training)
    )
    predicted = F.lit(None).cast("string")
    if metrics["n_training"]:
        classifier = RandomForestClassifier(numTrees=10, maxDepth=8, seed=_SEED)
        with output.transaction() as txn:
            classifier.fit(examples.where(is_training)).save(txn.new_folder("model"))
        examples = RandomForestClassificationModel.load(
            output.paths("model")[0]
        ).transform(examples)
        predicted = F.lit(list(LAYERS))[F.col("prediction").cast("int")]
    predictions = examples.select(
        "id", "layer", "held_out", predicted.alias("predicted_layer")
    )
    accuracy = F.avg((F.col("predicted_layer") == F.col("layer")).cast("int")).alias(
        "accuracy"
    )
    return _publish_with_metrics(
        output, predictions, F.col("layer").isin(*LAYERS), accuracy
    )


def estimate_populations(
    places: DataFrame,
    stored_properties: DataFrame,
    points: DataFrame,
    output: TableStore,
) -> DataFrame:
    """Regress log population on geometry and traffic features. Returns id, population, held_out, n_points, estimate.

    The model is saved as `model` and reloaded for scoring. Holdout `log_error` is recorded in `output.notes`.
    """
    enriched = (
        places.select("id", "geom")
        .join(points_per_place(points, places), "id")
        .join(
            read_property_columns(
                stored_properties, population=properties.population()
            ),
            "id",
            "left",
        )
    )
    features = (
        F.ln("area"),
        F.signum("area"),
        F.ln("n_vertices"),
        F.log1p("n_points"),
        F.log1p("n_devices"),
    )
    is_training = ~F.col("held_out") & F.isnotnull("population")
    examples, metrics = materialize_with_metrics(
        _with_features(enriched, features).select(
            "id", "population", "held_out", "n_points", "features"
        ),
        n_training=F.count_if(is_training),
    )
    estimate = F.lit(None).cast("double")
    if metrics["n_training"]:
        training = examples.where(is_training).withColumn("label", F.ln("population"))
        with output.transaction() as txn:
            LinearRegression(regParam=0.01).fit(training).save(txn.new_folder("model"))
        examples = LinearRegressionModel.load(output.paths("model")[0]).transform(
            examples
        )
        estimate = F.exp(
            F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_POPULATION))
        )
    predictions = examples.select(
        "id", "population", "held_out", "n_points", estimate.alias("estimate")
    )
    log_error = F.avg(F.abs(F.ln("estimate") - F.ln("population"))).alias("log_error")
    return _publish_with_metrics(
        output, predictions, F.isnotnull("population"), log_error
    )
