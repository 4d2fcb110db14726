"""Exact descriptive statistics for column profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    stddev_samp,
    when,
)

from wellmart.functions.numbers import total
from wellmart.operators.checks import compute_null_ratios
from wellmart.operators.quantiles import exact_quantiles
from wellmart.operators.ranking import top_n_rows
from wellmart.operators.reshape import (
    explode_records,
    aggregate_per_column,
    stack_columns,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def totals_by(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures per key, treating null as 0. Rows with any null key column are dropped."""
    has_key = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return rows.filter(has_key).groupBy(*keys).agg(*map(total, measures))


def describe_numeric(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    numeric_df = rows.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    stats = aggregate_per_column(
        numeric_df,
        columns,
        lambda column: {
            "non_null": count(column),
            "mean": avg(column),
            "std": stddev_samp(column),
            "min_value": F.min(column),
            "max_value": F.max(column),
        },
    )
    quartiles = exact_quantiles(
        stack_columns(numeric_df, columns), ["column_name"], "value", QUARTILES
    )
    return stats.join(quartiles, "column_name", "left").select(
        "column_name", "non_null", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def describe_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, distinct count and mode, breaking ties by smallest value."""
    value_counts = stack_columns(rows, columns).groupBy("column_name", "value").count()
    # Placeholder rows with a null count keep all-null columns in the result.
    placeholders = rows.sparkSession.range(1).select(
        explode_records({"column_name": name} for name in columns)
    )
    most_frequent = expr("min(struct(-count AS fewer, value)) FILTER (WHERE count > 0)")
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("non_null"),
            count("value").alias("distinct_values"),
            most_frequent["value"].alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )


def missingness(rows: DataFrame) -> DataFrame:
    """Return each column's null count and ratio, ranked in ``place`` by descending null count."""
    null_ratios = compute_null_ratios(rows, rows.columns)
    ranked = top_n_rows(
        null_ratios, [desc("null_rows"), "column_name"], len(rows.columns), "place"
    )
    return ranked.select("column_name", "null_rows", "null_ratio", "place")


def histogram(rows: DataFrame, columns: Sequence[str], num_bins: int = 50) -> DataFrame:
    """Count each column's non-null values in equal-width bins over that column's range.

    Each bin covers ``lo <= value < hi``, and the last also includes the maximum. Empty bins are
    included. The range of a constant column is widened by 0.5 on each side.
    """

    def bin_edge(index: Column) -> Column:
        return col("low") + index * col("width")

    unpivoted = stack_columns(
        rows.selectExpr(*(f"double({c}) AS {c}" for c in columns)), columns
    )
    ranges = (
        unpivoted.groupBy("column_name")
        .agg(
            expr("min(value) - if(min(value) = max(value), 0.5D, 0D) AS low"),
            expr("max(value) + if(min(value) = max(value), 0.5D, 0D) AS high"),
        )
        .withColumn("width", (col("high") - col("low")) / num_bins)
    )
    # Broadcast ``ranges``, which has one row per column. Dividing by the width can put values on a
    # bin edge in the wrong bin, so binary search over the same edges that are reported instead.
    binned = unpivoted.join(broadcast(ranges), "column_name").withColumn("bin", lit(0))
    for power in reversed(range((num_bins - 1).bit_length())):
        candidate_bin = col("bin") + 2**power
        should_advance = (candidate_bin < num_bins) & (
            bin_edge(candidate_bin) <= col("value")
        )
        binned = binned.withColumn(
            "bin", when(should_advance, candidate_bin).otherwise(col("bin"))
        )
    bin_counts = binned.groupBy("column_name", "bin").count()
    next_bin = col("bin") + 1
    return (
        ranges.withColumn("bin", explode(sequence(lit(0), lit(num_bins - 1))))
        .join(bin_counts, ["column_name", "bin"], "left")
        .select(
            "column_name",
            "bin",
            bin_edge(col("bin")).alias("lo"),
            when(next_bin < num_bins, bin_edge(next_bin))
            .otherwise(col("high"))
            .alias("hi"),
            coalesce("count", lit(0)).alias("n"),
        )
    )
