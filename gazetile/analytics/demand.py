"""Find centres of lookup demand with k-means clustering."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetile.functions.coordinates import is_within_world_bounds
from gazetile.operators.lookup import Position
from gazetile.session import materialize, materialize_with_metrics

_SEED = 17
_SUMMARY_CELLS_PER_DEGREE = 16

# Convergence thresholds: stop when either the relative cost improvement or every centre shift (degrees) is this small.
_MIN_COST_IMPROVEMENT = 0.005
_MIN_CENTRE_SHIFT = 1e-9


def _initialize_centres(positions: DataFrame, n_centres: int) -> list[Position]:
    """Cluster weighted grid cell centroids. The grid bounds the input size regardless of the number of points."""
    cell_keys = (
        F.floor(F.col(axis) * _SUMMARY_CELLS_PER_DEGREE) for axis in ("lon", "lat")
    )
    centroid = array_to_vector(F.array(F.avg("lon"), F.avg("lat")))
    summary, metrics = materialize_with_metrics(
        positions.groupBy(*cell_keys).agg(
            centroid.alias("features"), F.count("*").alias("weight")
        ),
        n_cells=F.count("*"),
    )
    if metrics["n_cells"] <= n_centres:
        centres = [cell.features for cell in summary.take(n_centres)]
    else:
        centres = (
            KMeans(k=n_centres, weightCol="weight", tol=1e-2, seed=_SEED)
            .fit(summary)
            .clusterCenters()
        )
    return [(float(lon), float(lat)) for lon, lat in centres]


def _compute_cluster_stats(
    positions: DataFrame, centres: Sequence[Position]
) -> DataFrame:
    """Assign positions to the nearest centre and return count, cost, mean and farthest point per non-empty cluster."""
    lon, lat = F.col("lon"), F.col("lat")
    costs = F.array(
        *((lon - x) * (lon - x) + (lat - y) * (lat - y) for x, y in centres)
    ).cast("array<double>")
    centre_array = F.array(*(F.struct(F.lit(x), F.lit(y)) for x, y in centres))
    centre_array = centre_array.cast("array<struct<lon: double, lat: double>>")
    return (
        positions.withColumn("costs", costs)
        .withColumn("cost", F.array_min("costs"))
        .withColumn(
            "centre_no", F.array_position("costs", F.col("cost")).cast("int") - 1
        )
        .groupBy("centre_no")
        .agg(
            F.count("*").alias("n_points"),
            F.sum("cost").alias("cost"),
            F.struct(F.avg("lon"), F.avg("lat")).alias("mean"),
            F.struct(F.max_by("lon", "cost"), F.max_by("lat", "cost")).alias(
                "farthest"
            ),
        )
        .withColumn("centre", centre_array[F.col("centre_no")])
    )


def find_demand_centres(points: DataFrame, n_centres: int = 16) -> DataFrame:
    """Cluster the points within world bounds. Returns centre_no (numbered west to east), lon, lat, n_points and cost.

    The cost is the sum of squared distances. Most iterations run on a grid summary. The full dataset is then scanned
    only until no cluster is empty and the centres converge, which usually takes one pass.
    """
    positions = points.where(is_within_world_bounds()).select("lon", "lat")
    centres = _initialize_centres(positions, n_centres)
    while True:
        stats = materialize(_compute_cluster_stats(positions, sorted(set(centres))))
        clusters = sorted(stats.collect(), key=lambda cluster: -cluster.cost)
        reseed_candidates = [
            tuple(cluster.farthest) for cluster in clusters if cluster.cost > 0
        ]
        shifts = [
            (cluster.n_points, math.dist(cluster.mean, cluster.centre))
            for cluster in clusters
        ]
        cost_improvement = sum(
            n_points * shift**2
            for n_points, shift in shifts
            if shift > _MIN_CENTRE_SHIFT
        )
        if reseed_candidates and len(clusters) < n_centres:
            centres = [
                tuple(cluster.centre) for cluster in clusters
            ] + reseed_candidates[: n_centres - len(clusters)]
        elif cost_improvement > _MIN_COST_IMPROVEMENT * sum(
            cluster.cost for cluster in clusters
        ):
            centres = [tuple(cluster.mean) for cluster in clusters]
        else:
            return stats.select(
                "centre_no", "centre.lon", "centre.lat", "n_points", "cost"
            )
