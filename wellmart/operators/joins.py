"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    xxhash64,
)

# Minimum row count for a hot key. At most MAX_HOT_KEYS keys are treated as hot, which bounds the
# broadcast size; every other key is small or holds less than 1 / MAX_HOT_KEYS of the rows.
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000
# Maximum number of buckets per key in a salted join.
NUM_SALT_BUCKETS = 1024


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns, treating nulls as equal as ``groupBy`` does."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_skewed(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Perform a null-safe, many-to-one inner join on skewed keys.

    ``size`` names the column of ``lookup_df`` holding each key's row count. Hot keys use a
    broadcast join to avoid a shuffle; the rest use a regular join. Adaptive query execution cannot
    handle this skew when ``lookup_df`` comes directly from an aggregation, since it only splits
    shuffles that feed straight into the join.
    """
    hot_df = lookup_df.filter(col(size) >= HOT_KEY_ROWS).orderBy(desc(size), *keys)
    hot_df = broadcast(hot_df.limit(MAX_HOT_KEYS))
    cold_df = join_null_safe(rows, hot_df, keys, "left_anti")
    return join_null_safe(cold_df, lookup_df, keys).unionByName(
        join_null_safe(rows, hot_df, keys)
    )


def join_salted(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Perform a salted, many-to-one inner join with a large lookup table that is read once.

    Each key's rows are bucketed by a hash of ``salt_by``, and its lookup row is replicated only
    for the buckets that occur. This avoids hot keys in both joins, regardless of session settings.
    """
    salted_df = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(NUM_SALT_BUCKETS)))
    replicated_df = lookup_df.join(salted_df.select(key, "_salt").distinct(), key)
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], size: str, *aggregates: Column
) -> DataFrame:
    """Add the group's row count, as column ``size``, and any other aggregates to every row.

    Equivalent to a window partitioned by the keys, but avoids processing a whole group in one task.
    """
    totals_df = rows.groupBy(*keys).agg(count("*").alias(size), *aggregates)
    return join_skewed(rows, totals_df, keys, size)


def lookup_with_default(
    rows: DataFrame, code_col: str, lookup_df: DataFrame, output: str, default: str
) -> DataFrame:
    """Add each code's description from a two-column lookup table with unique codes.

    Null codes, unmatched codes and null descriptions fall back to ``default``. No broadcast hint
    is used: Spark broadcasts the lookup if it is small enough and shuffles it otherwise.
    """
    rows = rows.drop(output)
    joined_df = rows.join(lookup_df.toDF(code_col, output), code_col, "left")
    return joined_df.select(*rows.columns, coalesce(output, lit(default)).alias(output))
