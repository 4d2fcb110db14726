"""Find rows with duplicate keys, using null-safe key comparison."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct

from wellmart.functions.numbers import total
from wellmart.operators.joins import join_null_safe, join_skewed
from wellmart.sources.scratch import materialize


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``key_rows``."""
    return df.groupBy(*keys).agg(count("*").alias("key_rows")).filter("key_rows > 1")


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, including first occurrences, adding ``key_rows``."""
    return join_skewed(df, find_duplicate_keys(df, keys), keys, "key_rows")


@dataclass(frozen=True)
class DuplicateSummary:
    """Counts of duplicate ``keys`` and their ``rows``, with a ``sample`` of the first rows."""

    keys: int
    rows: int
    sample: DataFrame


def summarise_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DuplicateSummary:
    """Count all duplicate rows and sample the first ``limit``. ``order_by`` must be unique.

    Sampled rows belong to the first ``limit`` duplicate keys, and none sorts after the first
    occurrence of the last such key. Only those keys are broadcast, so full rows are never
    shuffled and the scan that fetches them can skip most of the input.
    """
    duplicate_keys_df = materialize(
        df.groupBy(*keys)
        .agg(count("*").alias("key_rows"), F.min(struct(*order_by)).alias("first_seen"))
        .filter("key_rows > 1")
    )
    first_keys_df = duplicate_keys_df.orderBy("first_seen").limit(limit)
    key_count, row_count, upper_bound = duplicate_keys_df.agg(
        count("*"), total("key_rows"), first_keys_df.agg(F.max("first_seen")).scalar()
    ).first()
    if key_count >= limit:
        df = df.filter(_at_or_before(order_by, upper_bound))
    matched_df = join_null_safe(df, broadcast(first_keys_df.drop("first_seen")), keys)
    sample_df = materialize(matched_df.orderBy(*order_by).limit(limit))
    return DuplicateSummary(
        key_count, row_count, sample_df.orderBy(*order_by).limit(limit)
    )


def _at_or_before(order_by: Sequence[str], bound: Sequence) -> Column:
    """Build a lexicographic ``<=`` column by column, as struct predicates are not pushed down."""
    column, value = col(order_by[0]), bound[0]
    if len(order_by) == 1:
        return column <= value
    return (column < value) | (
        (column == value) & _at_or_before(order_by[1:], bound[1:])
    )
