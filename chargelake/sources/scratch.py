"""Scratch directories on shared storage that all executors can access and that survives their loss."""

from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to one in its SQL warehouse.

    On a cluster, the fallback requires a warehouse on shared storage rather than local disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"{warehouse_dir}/chargelake_scratch"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def write_with_metrics(df: DataFrame, path: str, **metrics: Column) -> dict[str, Any]:
    """Write Parquet to a new path and return aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    df.observe(observation, *metric_exprs).write.parquet(path)
    return observation.get


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Checkpoint a DataFrame to Parquet, truncating its lineage and surviving executor loss."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and also return observed metrics, for a loop's stopping condition."""
    path = new_scratch_path(df.sparkSession, prefix)
    observed_metrics = write_with_metrics(df, path, **metrics)
    return df.sparkSession.read.schema(df.schema).parquet(path), observed_metrics
