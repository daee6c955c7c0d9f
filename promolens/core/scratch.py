"""Scratch storage for intermediate results, shared by all executors and safe from executor loss."""

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from promolens.errors import InputError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@functools.cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="promolens-")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return _local_temp_dir()
    raise InputError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/promolens/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates lineage and survives executor loss. Unlike an RDD checkpoint, the table
    supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, prefix: str, **aggregations: str
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return named aggregates computed over the whole table."""
    materialized_df = materialize(df, prefix)
    values = materialized_df.selectExpr(*aggregations.values()).first()
    return materialized_df, dict(zip(aggregations, values, strict=True))
