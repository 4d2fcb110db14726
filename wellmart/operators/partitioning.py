"""Repartitioning to increase parallelism for expensive per-row transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if its input splits would leave at least half idle.

    A few highly compressed files would otherwise be parsed by only a few tasks. A large input
    already has enough splits and is returned without a shuffle. ``keys`` should be unique.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism / 2
        else df.repartition(parallelism, *keys)
    )
