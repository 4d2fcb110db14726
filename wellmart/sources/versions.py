"""Incremental batch upserts whose cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from wellmart.sources.warehouse import Warehouse

BATCH_ID = "batch_id"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table with one current row per key, for frequent, scattered updates.

    Each batch writes its changed rows to its own partition of ``<relation>_versions``, and
    ``relation`` is a view of the latest row per key. The view advances only when a batch completes,
    and a replayed batch overwrites its partition, so a crash cannot lose or duplicate rows.
    Every ``compact_every`` batches, compaction rewrites all current rows, which bounds how much the
    view scans. Batch IDs are consecutive, starting at 0. Key matching is null-safe.
    """

    warehouse: Warehouse
    relation: str
    keys: Sequence[str]
    compact_every: int = 20

    def create(self, df: DataFrame) -> None:
        """Reset the table and write ``df`` as batch 0."""
        self.warehouse.empty(self._versions, BATCH_ID)
        self.write(df, 0)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch containing one row per key."""
        if batch_id and batch_id % self.compact_every == 0:
            prior_versions = self.warehouse.read(self._versions).filter(
                col(BATCH_ID).between(batch_id - self.compact_every, batch_id - 1)
            )
            versions = changes.withColumn(BATCH_ID, lit(batch_id)).unionByName(
                prior_versions
            )
            latest = versions.groupBy(*self.keys).agg(
                expr(_build_latest_version_expr(changes.columns))
            )
            changes = latest.select("newest.*")
        self.warehouse.write_partition(self._versions, changes, BATCH_ID, batch_id)
        query = self._current_rows(changes.columns, batch_id)
        self.warehouse.publish_view(self.relation, query, versions=self._versions)

    def last_batch(self) -> int:
        """Return the ID of the last fully written batch."""
        return self.warehouse.last_complete_partition(self._versions, BATCH_ID)

    def read(self) -> DataFrame:
        """Return the current rows, even if the view was lost along with a temporary catalog."""
        columns = self.warehouse.read(self._versions).drop(BATCH_ID).columns
        query = self._current_rows(columns, self.last_batch())
        return self.warehouse.spark.sql(
            query.format(versions=self.warehouse.name(self._versions))
        )

    @property
    def _versions(self) -> str:
        return f"{self.relation}_versions"

    def _current_rows(self, columns: Sequence[str], batch_id: int) -> str:
        # The compacted rows are not shuffled as long as the changes are small enough to broadcast.
        base_batch_id = batch_id - batch_id % self.compact_every
        join_condition = " AND ".join(
            f"compacted.{key} <=> changes.{key}" for key in self.keys
        )
        return f"""
            WITH compacted AS (SELECT * FROM {{versions}} WHERE {BATCH_ID} = {base_batch_id}),
            changes AS (
                SELECT * FROM {{versions}} WHERE {BATCH_ID} > {base_batch_id} AND {BATCH_ID} <= {batch_id}
            )
            SELECT {", ".join(columns)} FROM compacted ANTI JOIN changes ON {join_condition}
            UNION ALL
            SELECT newest.*
            FROM (SELECT {_build_latest_version_expr(columns)} FROM changes GROUP BY {", ".join(self.keys)})"""


def _build_latest_version_expr(columns: Sequence[str]) -> str:
    return f"max_by(struct({', '.join(columns)}), {BATCH_ID}) AS newest"
