"""Sharding by fixed virtual slots.

A record's slot depends only on its id and never changes. A small, versioned map assigns slots to
shards so that the shards are nearly equal in bytes. When the data or the number of shards changes,
the map is updated incrementally to limit data movement.

The exception is a hot id, which has too many rows for one slot. Its rows are spread across all
slots to avoid skew, since they would otherwise be sorted by one task and stored in one shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from wellmart.sources.scratch import materialize
from wellmart.sources.storage import StoragePath

NUM_SLOTS = 8192
# Shards are balanced when their sizes differ by at most this fraction of the mean.
IMBALANCE_TOLERANCE = 0.01
RECORD_HEADER_BYTES = 8
# An id is hot if it has more rows than this, and more than twice as many as the average slot.
HOT_ID_ROWS = 100

_UNASSIGNED = -1
_MAP_SCHEMA = "version long, n_shards long, shard_of array<long>"


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping."""

    version: int
    n_shards: int
    shard_of: tuple[int, ...]

    @classmethod
    def blank(cls, n_slots: int = NUM_SLOTS) -> SlotMap:
        """Create version 0, with every slot unassigned."""
        return cls(0, 0, (_UNASSIGNED,) * n_slots)

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> SlotMap | None:
        """Load the given version (the latest by default), or return None if it does not exist."""
        if not StoragePath(spark, map_dir).exists():
            return None
        maps = spark.read.schema(_MAP_SCHEMA).parquet(map_dir)
        candidates = maps if version is None else maps.filter(col("version") == version)
        row = candidates.orderBy(desc("version")).first()
        return row and cls(row.version, row.n_shards, tuple(row.shard_of))

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Append this version to ``map_dir`` as one file. Concurrent writers are not supported."""
        row = pa.Table.from_pylist([vars(self)])
        spark.createDataFrame(row, _MAP_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(map_dir)

    def rebalanced(
        self,
        slot_bytes: np.ndarray,
        n_shards: int,
        tolerance: float = IMBALANCE_TOLERANCE,
    ) -> SlotMap:
        """Return the next version, rebalanced across ``n_shards``, or ``self`` if nothing changes.

        Unassigned slots go to the least loaded shard, largest first. Slots then move from the most
        loaded shard to the least loaded one for as long as that reduces the imbalance.
        """
        if not 0 < n_shards <= len(self.shard_of):
            raise ValueError(
                f"There can be 1 to {len(self.shard_of)} shards, not {n_shards}"
            )
        shard_of = np.array(self.shard_of)
        is_assigned = (shard_of != _UNASSIGNED) & (shard_of < n_shards)
        loads = np.bincount(shard_of[is_assigned], slot_bytes[is_assigned], n_shards)
        for slot in sorted(
            np.flatnonzero(~is_assigned), key=lambda slot: -slot_bytes[slot]
        ):
            shard_of[slot] = loads.argmin() if slot_bytes[slot] else slot % n_shards
            loads[shard_of[slot]] += slot_bytes[slot]
        while (
            slot := _select_slot_to_move(shard_of, slot_bytes, loads, tolerance)
        ) is not None:
            source, shard_of[slot] = shard_of[slot], loads.argmin()
            loads[source] -= slot_bytes[slot]
            loads[shard_of[slot]] += slot_bytes[slot]
        new_mapping = tuple(shard_of.tolist())
        unchanged = (n_shards, new_mapping) == (self.n_shards, self.shard_of)
        return self if unchanged else SlotMap(self.version + 1, n_shards, new_mapping)


def record_size() -> Column:
    """Return a record's size in bytes: its UTF-8 text length (0 if null) plus the header."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_HEADER_BYTES


def assign_shards(
    documents: DataFrame,
    map_dir: str,
    n_shards: int,
    size: Column | None = None,
    n_slots: int = NUM_SLOTS,
) -> DataFrame:
    """Add or replace ``virtual_slot``, ``shard`` and ``position`` (contiguous from 0 per shard).

    The latest map in ``map_dir`` is rebalanced for these rows and saved if it changed. ``n_slots``
    applies only when creating the first map; allow a few hundred slots per expected future shard.
    ``size`` defaults to ``record_size``. Rows with identical text or source are distributed like
    any others, and rows with a null id are hashed by size. Rows with the same id are adjacent,
    unless the id is hot, in which case they are distributed by input position. A very long text
    increases its slot's load, so its shard receives fewer other slots.
    """
    spark = documents.sparkSession
    size = record_size() if size is None else coalesce(size, lit(0))
    stored_map = SlotMap.load(spark, map_dir) or SlotMap.blank(n_slots)
    slotted, slot_rows, slot_bytes = _assign_slots(
        documents, size, len(stored_map.shard_of)
    )
    current_map = stored_map.rebalanced(slot_bytes, n_shards)
    if current_map is not stored_map:
        current_map.save(spark, map_dir)

    layout = spark.createDataFrame(
        _build_slot_layout(np.array(current_map.shard_of), slot_rows)
    )
    index_in_slot = (
        row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id")) - 1
    )
    slotted = slotted.drop("shard", "position")
    return (
        slotted.join(
            broadcast(layout), slotted["virtual_slot"] == layout["virtual_slot"]
        )
        .drop(layout["virtual_slot"])
        .withColumn("position", col("position") + index_in_slot)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new path, partitioned by shard, in equal-row files."""
    partitioned = sharded.repartitionByRange("shard", "position")
    partitioned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _assign_slots(
    documents: DataFrame, size: Column, n_slots: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the documents with ``virtual_slot`` added, and the row and byte counts per slot."""

    def collect_stats(slotted: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
        totals = slotted.groupBy("virtual_slot").agg(count("*"), F.sum(size)).toArrow()
        slot_ids, *sums = (column.to_numpy() for column in totals.columns)
        slot_rows, slot_bytes = np.zeros((2, n_slots), np.int64)
        slot_rows[slot_ids], slot_bytes[slot_ids] = sums
        return slotted, slot_rows, slot_bytes

    key = xxhash64("doc_id", when(col("doc_id").isNull(), xxhash64(size)))
    slotted, slot_rows, slot_bytes = collect_stats(
        documents.withColumn("virtual_slot", pmod(key, lit(n_slots)))
    )
    limit = max(HOT_ID_ROWS, float(2 * slot_rows.mean()))
    if not (skewed_slots := np.flatnonzero(slot_rows > limit).tolist()):
        return slotted, slot_rows, slot_bytes

    # The limit bounds the collect: there are fewer than n_slots / 2 hot ids.
    counts = slotted.filter(col("virtual_slot").isin(skewed_slots)).groupBy(key).count()
    hot_keys = [
        key_hash for key_hash, _ in counts.filter(col("count") > limit).collect()
    ]
    salted = when(
        key.isin(hot_keys), xxhash64(monotonically_increasing_id())
    ).otherwise(key)
    # Materialize so that slot assignments are stable across counting, numbering and task retries.
    return collect_stats(
        materialize(documents.withColumn("virtual_slot", pmod(salted, lit(n_slots))))
    )


def _select_slot_to_move(
    shard_of: np.ndarray, slot_bytes: np.ndarray, loads: np.ndarray, tolerance: float
) -> int | None:
    """Pick the best slot, if any, to move from the largest eligible shard to the smallest shard."""
    gaps = loads[shard_of] - loads.min()
    is_eligible = (
        (gaps > tolerance * loads.mean()) & (slot_bytes > 0) & (slot_bytes < gaps)
    )
    if not is_eligible.any():
        return None
    candidates = np.flatnonzero(is_eligible & (gaps == gaps[is_eligible].max()))
    return candidates[np.abs(gaps[candidates] / 2 - slot_bytes[candidates]).argmin()]


def _build_slot_layout(shard_of: np.ndarray, slot_rows: np.ndarray) -> pa.Table:
    """Return each slot's shard and its row offset in that shard, with slots in ascending order."""
    offsets = np.zeros(len(shard_of), np.int64)
    for shard in np.unique(shard_of):
        row_counts = slot_rows[shard_of == shard]
        offsets[shard_of == shard] = row_counts.cumsum() - row_counts
    slots = np.arange(len(shard_of))
    return pa.table(
        {"virtual_slot": slots, "shard": shard_of.astype(np.int32), "position": offsets}
    )
