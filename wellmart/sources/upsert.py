"""Crash-safe upserts and deletes for Parquet tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from wellmart.operators.joins import join_null_safe
from wellmart.operators.key_filter import KeyBloomFilter
from wellmart.sources.warehouse import (
    KEY_BUCKET,
    EMPTY_DESCRIPTION,
    RelationDescription,
    Warehouse,
)

# Broadcast up to this many changed keys to avoid shuffling the existing rows. Above this limit,
# broadcast a Bloom filter and shuffle only the rows that pass it.
MAX_BROADCAST_KEYS = 500_000
# Number of hash buckets for a table with no partition column.
NUM_BUCKETS = 16


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key, where each revision rewrites only the affected partitions.

    Partitions are written once to a new location and the table is then pointed at it, so the old
    files stay intact until the new ones are complete. Assumes a single writer. Key matching is
    null-safe. ``partition_by`` must be one of the keys; if omitted, a hash of the keys is used.
    """

    warehouse: Warehouse
    relation: str
    keys: tuple[str, ...]
    partition_by: str | None = None

    def create(
        self,
        df: DataFrame,
        description: RelationDescription = EMPTY_DESCRIPTION,
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite the entire table, including all its revisions; see ``Warehouse.write``."""
        output_df = self._placed(df)
        return self.warehouse.write(
            self.relation, output_df, self._column, description, rebalance
        )

    def read(self) -> DataFrame:
        """Read the table after completing any revision left pending by a previous run."""
        self.warehouse.finish_revision(self.relation, self._column)
        return self.warehouse.read(self.relation)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the keys in ``df`` map to."""
        return self._read_partitions(list(self._partition_sizes(df)))

    def upsert(self, changes: DataFrame, delete: Column | None = None) -> None:
        """Insert or replace one row per key, or delete the key's row where ``delete`` is true."""
        self.revise(
            changes, lambda _: changes if delete is None else changes.filter(~delete)
        )

    def revise(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the rows whose keys appear in ``changes`` with the result of ``merge_fn``.

        ``merge_fn`` receives the matching existing rows. ``changes`` is read several times, so it
        should be materialized.
        """
        change_counts = self._partition_sizes(changes)
        if not change_counts:
            return
        existing = self._read_partitions(list(change_counts))
        can_broadcast = sum(change_counts.values()) <= MAX_BROADCAST_KEYS
        changed_keys = changes.select(*self.keys)
        if can_broadcast:
            candidates = existing
            changed_keys = broadcast(changed_keys)
        else:
            bloom_filter = KeyBloomFilter(changed_keys)
            candidates = bloom_filter.candidates(existing)
        unchanged = self._placed(
            join_null_safe(candidates, changed_keys, self.keys, "left_anti")
        )
        replacements = merge_fn(
            join_null_safe(candidates, changed_keys, self.keys, "left_semi")
        )
        replacements = self._placed(replacements.select(existing.columns))
        if can_broadcast:
            merged = unchanged.union(replacements.hint("rebalance", self._column))
        else:
            rebalanced = unchanged.union(replacements).hint("rebalance", self._column)
            merged = self._placed(bloom_filter.others(existing)).union(rebalanced)
        self.warehouse.revise_partitions(
            self.relation, merged, self._column, list(change_counts)
        )

    @property
    def _column(self) -> str:
        return self.partition_by or KEY_BUCKET

    def _placed(self, df: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64(*self.keys), lit(NUM_BUCKETS))
        return df if self.partition_by else df.withColumn(KEY_BUCKET, bucket)

    def _read_partitions(self, values: list[int | None]) -> DataFrame:
        columns = self.read().columns
        partition_col = col(self._column)
        table_df = self.warehouse.spark.table(self.warehouse.name(self.relation))
        partition_filter = partition_col.isin(values) | (
            partition_col.isNull() & (None in values)
        )
        return table_df.filter(partition_filter).select(columns)

    def _partition_sizes(self, df: DataFrame) -> dict[int | None, int]:
        """Count the rows of ``df`` per target partition."""
        return dict(self._placed(df).groupBy(self._column).count().collect())
