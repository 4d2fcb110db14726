"""Skew-tolerant helpers for per-key aggregation, deduplication and row numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
)

# Duplicate rows are regenerated in chunks of this size so the work can be spread across tasks.
COPIES_PER_CHUNK = 4096


def with_group_aggregates(
    df: DataFrame, key: str, *aggregates: Column, of: DataFrame | None = None
) -> DataFrame:
    """Join per-key aggregates onto each row, computed over ``of`` if given, otherwise ``df``.

    A window function would send a hot key to a single task, whereas ``groupBy`` partially aggregates
    before the shuffle. Selecting the key as an extra aggregate discards the output partitioning, so
    both sides of the join get a plain shuffle and AQE can split skewed partitions.
    """
    grouped = (df if of is None else of).groupBy(col(key).alias("_group"))
    return df.join(grouped.agg(F.min(key).alias(key), *aggregates).drop("_group"), key)


def filter_duplicate_keys(
    df: DataFrame, key: str, weight: Column | None = None
) -> DataFrame:
    """Keep rows whose key has ``occurrences`` > 1, by row count or, if given, sum of ``weight``."""
    occurrences = count("*") if weight is None else F.sum(weight)
    return with_group_aggregates(df, key, occurrences.alias("occurrences")).filter(
        "occurrences > 1"
    )


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """For each non-null key, keep the row with the minimum ``order_by``, which must not be null.

    Duplicates are combined map-side. If a key-only check finds none, no full rows are shuffled.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_df
    return (
        non_null_df.groupBy(key)
        .agg(min_by(struct("*"), order_by).alias("row"))
        .select("row.*")
    )


def with_copy_numbers(df: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index to identical rows, using count and explode to avoid a sort."""
    last_idx = col("copies") - 1
    chunk_starts = sequence(lit(0), last_idx, lit(COPIES_PER_CHUNK))
    copy_numbers = sequence("run", least(col("run") + COPIES_PER_CHUNK - 1, last_idx))
    return (
        df.groupBy(df.columns)
        .agg(count("*").alias("copies"))
        .withColumn("run", explode(chunk_starts))
        .repartition(*df.columns, "run")
        .select(*df.columns, explode(copy_numbers).alias("copy"))
    )
