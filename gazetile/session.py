"""Spark session helpers for shared scratch storage, checkpointing and concurrent actions."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
LOCAL_SCRATCH_ENV_VAR = "GAZETILE_LOCAL_SCRATCH"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    The setting is optional only in local mode, which falls back to `GAZETILE_LOCAL_SCRATCH`, then the warehouse directory.
    """
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if checkpoint_dir is None:
        if spark.conf.get("spark.master").partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        checkpoint_dir = (
            os.environ.get(LOCAL_SCRATCH_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so it can be reused even after executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and collect aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed, observation.get


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a CPU-bound stage."""
    return max(spark.sparkContext.defaultParallelism, 2)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
