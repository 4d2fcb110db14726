"""Exactly-once streaming sinks backed by warehouse tables.

Each micro-batch is written to its own partition. A batch replayed after a restart overwrites that
partition, so no rows are lost or duplicated. For upserts, use a ``VersionedTable`` as the sink.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from wellmart.sources.versions import BATCH_ID
from wellmart.sources.warehouse import Warehouse


class Sink(Protocol):
    """Destination for a stream's micro-batches. Writes must be idempotent."""

    warehouse: Warehouse
    relation: str

    def write(self, batch_df: DataFrame, batch_id: int, /) -> None: ...

    def read(self) -> DataFrame: ...


@dataclass(frozen=True)
class AppendSink:
    """Appends each micro-batch to a table."""

    warehouse: Warehouse
    relation: str

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.write_partition(self.relation, batch_df, BATCH_ID, batch_id)

    def read(self) -> DataFrame:
        return self.warehouse.read(self.relation).drop(BATCH_ID)
