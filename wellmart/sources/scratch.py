"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from wellmart.session import is_local
from wellmart.sources.storage import StoragePath


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wellmart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def create_temp_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    path = f"{get_shared_folder(spark)}/wellmart-scratch-{uuid.uuid4().hex}"
    StoragePath(spark, path).make_temporary_folder()
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to temporary Parquet files and return a scan of them.

    Like ``checkpoint``, this truncates lineage and survives executor loss. It also enables column
    pruning in downstream steps and gives the planner accurate size statistics for joins.
    """
    path = create_temp_folder(df.sparkSession)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
