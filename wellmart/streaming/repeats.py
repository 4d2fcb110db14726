"""Skew-tolerant deduplication of redelivered records in a stream."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def first_deliveries(rows: DataFrame, identifier: str) -> DataFrame:
    """Emit one row per non-null identifier, keeping only the identifiers in state.

    Unlike its batch form, streaming ``dropDuplicates`` does no partial aggregation before the
    shuffle, so a producer stuck in a retry loop would overload one task. Each Arrow batch is
    therefore deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[identifier]
            yield batch.take(pc.index_in(ids.unique(), value_set=ids))

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(
        [identifier]
    )
