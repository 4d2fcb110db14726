"""Deterministic sampling for trial runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, substring

from wellmart.operators.cleaning import replace_markers_with_null
from wellmart.operators.ranking import with_positions


def head_sample(df: DataFrame, order_cols: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` raw string records, replacing generic missing-value markers with null."""
    data_cols = [name for name in df.columns if name not in order_cols]
    return replace_markers_with_null(df.orderBy(*order_cols).limit(n), data_cols)


def stratified_sample(
    df: DataFrame,
    strata_cols: Sequence[str],
    hash_col: str,
    tie_breaker: str,
    downsample_factor: int,
) -> DataFrame:
    """Sample ``1 / downsample_factor`` of each stratum, rounded up, by smallest hex ``hash_col``.

    Adds ``stratum_rows`` and a sampling ``weight`` that scales the sample to the stratum size. The
    hash prefix splits each stratum into uniform buckets, of which only the first few are sorted.
    """
    sample_size = expr(f"(group_n + {downsample_factor} - 1) div {downsample_factor}")
    sampled = with_positions(
        df.withColumn("n", lit(1)),
        strata_cols,
        order=[hash_col, tie_breaker],
        bucket=substring(hash_col, 1, 3),
        wanted=col("before") < sample_size,
    )
    return sampled.select(
        *df.columns,
        col("group_n").alias("stratum_rows"),
        (col("group_n") / sample_size).alias("weight"),
    )
