"""Streaming file sources and a runner for checkpointed queries."""

from __future__ import annotations

import math
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wellmart.sources.storage import StoragePath
from wellmart.streaming.sinks import Sink

REPLAY_BATCHES = 3
# Large tables use more micro-batches, so a restart reprocesses at most this many files.
MAX_REPLAY_FILES = 10_000
_MIN_ROWS_PER_FILE = 5_000

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Keys are never evicted, so state grows with the data and must be stored on disk, not on the heap.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for metrics would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, source_dir: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they land in a directory."""
    # By default, Spark skips files with a timestamp over a week older than the newest one seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(source_dir)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: str,
    landing_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a Parquet table in several micro-batches to backfill a stream's tables.

    A table with enough files is read in place. Otherwise it is split into files in
    ``landing_dir``. The split runs only once, so a restart sees the same files.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < num_batches:
        if not StoragePath(spark, f"{landing_dir}/_SUCCESS").exists():
            writer = df.write.option(
                "maxRecordsPerFile", _compute_rows_per_file(df, num_batches)
            )
            writer.parquet(landing_dir, mode="overwrite")
        path = landing_dir
        df = spark.read.schema(schema).parquet(landing_dir)
    files_per_batch = min(
        math.ceil(len(df.inputFiles()) / num_batches), MAX_REPLAY_FILES
    )
    return read_parquet_stream(spark, path, schema, files_per_batch)


def _compute_rows_per_file(df: DataFrame, num_batches: int) -> int:
    """Size files so that each micro-batch has one per core, or fewer to avoid small files."""
    rows_per_batch = df.count() / num_batches
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        rows_per_batch / max(1, min(num_cores, rows_per_batch // _MIN_ROWS_PER_FILE))
    )


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame (``rows``) and the ``sink`` that writes its micro-batches.

    Offsets and state are checkpointed in the sink's warehouse, alongside the output tables.
    """

    rows: DataFrame
    sink: Sink
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = f"{self.sink.warehouse.root}/streams/{self.sink.relation}"
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(self.sink.write)
            .trigger(**trigger)
        )
        # A query copies the session config at startup, so these settings can be unset afterwards.
        conf = self.rows.sparkSession.conf
        with _STREAM_START_LOCK:
            missing_keys = [
                key for key in _ROCKSDB_STATE_SETTINGS if conf.get(key, None) is None
            ]
            try:
                for key in missing_keys:
                    conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
                return writer.start()
            finally:
                for key in missing_keys:
                    conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the sink's contents."""
        self.start().awaitTermination()
        return self.sink.read()
