"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, greatest, when

from wellmart.functions.numbers import magnitude_bucket
from wellmart.operators.ranking import select_at_positions


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with non-null values, with a column for each named quantile.

    Quantile ``q`` lies at position ``q * (count - 1)`` of the sorted non-null values and is
    linearly interpolated between adjacent values. Spark's ``percentile`` holds all distinct values
    of a group in one task's memory. This function instead uses bucket counts to locate the target
    positions and sorts only those buckets. Buckets too large for one task are split further.
    """

    def quantile_position(q: float) -> Column:
        return expr(f"{float(q)}D * (group_n - 1)")

    def contains_position(position: Column) -> Column:
        return (col("before") <= position) & (position < expr("before + n"))

    def interpolate_quantile(q: float) -> Column:
        position = quantile_position(q)
        low, high = (
            F.max(when(contains_position(round_func(position)), col(value_col)))
            for round_func in (floor, ceil)
        )
        return when(low == high, low).otherwise(
            low + (high - low) * F.max(position - floor(position))
        )

    value_counts = (
        df.dropna(subset=value_col)
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("n"))
    )
    positions = [
        round_func(quantile_position(q))
        for q in quantiles.values()
        for round_func in (floor, ceil)
    ]
    bounds_df = select_at_positions(
        value_counts,
        group_cols,
        [value_col],
        magnitude_bucket(col(value_col)),
        greatest(*map(contains_position, positions)),
    )
    return bounds_df.groupBy(*group_cols).agg(
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )
