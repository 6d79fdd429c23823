"""Scratch space in the cluster's shared checkpoint folder, where it survives executor loss."""

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from aeromart.storage.files import create_session_folder


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aeromart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return create_session_folder(spark, checkpoint_dir, "aeromart")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, computing them once and truncating their lineage.

    Unlike a checkpoint, this gives the optimizer accurate size statistics, which it needs to plan broadcast joins.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    return materialized, observation.get
