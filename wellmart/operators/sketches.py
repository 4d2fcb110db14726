"""Approximate statistics from fixed-size, mergeable sketches that scan once and shuffle kilobytes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from wellmart.operators.reshape import aggregate_per_column, stack_columns

# 2^14 registers take 8 KB at most and give a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(column: Column) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch that can be persisted.

    Values are hashed first because Spark's sketch does not support doubles and skips empty strings.
    """
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), _REGISTER_BITS)


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return exact null counts and an approximate distinct count for every column."""
    return aggregate_per_column(
        df,
        df.columns,
        lambda column: {
            "non_null": count(column),
            "null_rows": count("*") - count(column),
            "approx_distinct": hll_sketch_estimate(distinct_sketch(column)),
        },
    )


def approximate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per group and column, within a relative rank error of ``rank_error``."""
    quantiles = [percent / 100 for percent in percents]
    estimates = percentile_approx("value", quantiles, math.ceil(1 / rank_error))
    return (
        stack_columns(df, columns, keep=group_cols)
        .groupBy(*group_cols, "column_name")
        .agg(
            count("*").alias("n"),
            map_from_arrays(lit(list(percents)), estimates).alias("by_percent"),
        )
        .select("*", explode("by_percent").alias("percent", "approx_value"))
        .select(*group_cols, "column_name", "percent", "n", "approx_value")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each column's heavy hitters: values with a relative frequency of at least ``min_support``.

    False positives are possible, but none below half that threshold. The sketch overcounts by at
    most ``3.5 / max_items_tracked`` of the rows, which here is under a quarter of ``min_support``.
    """
    k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(16 / min_support)
    return (
        stack_columns(df, columns)
        .groupBy("column_name")
        .agg(
            count("*").alias("non_null"),
            expr(f"approx_top_k(value, {k}, {max_items_tracked}) AS leaders"),
        )
        .select("*", inline("leaders").alias("frequent_value", "approx_count"))
        .filter(col("approx_count") >= col("non_null") * (0.75 * min_support))
        .select("column_name", "frequent_value", "non_null", "approx_count")
    )
