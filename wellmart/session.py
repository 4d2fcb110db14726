"""Spark session creation and concurrent execution of independent actions."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Exceptions raised when a query fails during planning or execution.
QUERY_ERRORS = (PySparkException, Py4JJavaError)

# These settings do not affect results; the library also works in a session without them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh generates far more classes than the default cache size of 100 and reuses many.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, even a few megabytes of compressed filings benefit from multiple tasks.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("wellmart")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    if is_local(spark):
        num_cores = str(spark.sparkContext.defaultParallelism)
        for key, value in {
            **LOCAL_SETTINGS,
            "spark.sql.shuffle.partitions": num_cores,
        }.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine."""
    return bool(re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets other actions use the executors left idle during an action's final stage.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
