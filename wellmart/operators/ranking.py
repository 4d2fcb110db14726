"""Ranking, row positions and top-N selection without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, struct

from wellmart.operators.joins import join_skewed
from wellmart.sources.scratch import materialize

# Selected buckets with more rows than this are split further before sorting.
MAX_SORTED_ROWS = 2_000_000


def top_n_rows(
    rows: DataFrame, order: Sequence[Column | str], n: int, place: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, prepending a 1-based row number column ``place``.

    Each task keeps only its local top rows, so the unpartitioned window sees at most ``n`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(row_number.alias(place), "*")


def head_or_tail_rows(
    rows: DataFrame, position: str, n: int, last: bool = False
) -> DataFrame:
    """Return the first ``n`` rows by the unique column ``position``, or the last ``n`` if ``last``.

    The cutoff is computed from that column alone and pushed down to the full scan, which then
    skips every row group beyond it.
    """
    sort_key = col(position)
    top_positions = rows.select(position).orderBy(sort_key, ascending=not last).limit(n)
    cutoff = top_positions.agg(F.min(sort_key) if last else F.max(sort_key)).scalar()
    return rows.filter(sort_key >= cutoff if last else sort_key <= cutoff)


def preview_head_and_tail(
    rows: DataFrame, position: str, head: int, tail: int
) -> DataFrame:
    """Return the first and last rows, labelled by ``side`` and numbered ascending within each."""

    def select_side(side: str, n: int) -> DataFrame:
        selected = head_or_tail_rows(rows, position, n, last=side == "tail")
        return top_n_rows(selected, [position], n, "place").select(
            lit(side).alias("side"), "*"
        )

    return select_side("head", head).union(select_side("tail", tail))


def with_positions(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    wanted: Column | None = None,
) -> DataFrame:
    """Add the cumulative weight of a group's preceding rows (``before``) and its total (``group_n``).

    The sort key range is split into buckets. A small window over each group's bucket totals gives
    the bucket offsets, and each bucket is then sorted independently.

    Args:
        counts_df: Rows with a weight ``n``, unique within a group by ``order``.
        group_cols: The columns to group by; may be empty.
        order: The columns to sort by, ascending.
        bucket: The bucketing expression. Must have bounded cardinality, be roughly uniform and be
            non-decreasing in ``order``.
        wanted: A predicate on ``before``, ``n`` and ``group_n`` that selects the position ranges
            to keep. Buckets that fail it are pruned before the shuffle and sort.
    """
    wanted = lit(True) if wanted is None else wanted
    return _accumulate_within_spans(
        _with_bucket_offsets(counts_df, group_cols, bucket, wanted), order
    ).filter(wanted)


def with_ranged_positions(
    counts_df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply ``with_positions`` using range partitions as buckets.

    The range boundaries are sampled, so buckets stay balanced even for tightly clustered values.
    """
    partitioned = counts_df.repartitionByRange(*group_cols, *order)
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    return with_positions(partitioned, group_cols, order, col("_range")).drop("_range")


def select_at_positions(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    wanted: Column,
) -> DataFrame:
    """Select a few rows by position like ``with_positions``, splitting skewed buckets if needed."""
    candidates = materialize(
        _with_bucket_offsets(counts_df, group_cols, bucket, wanted)
    )
    if candidates.filter(col("_span_rows") > MAX_SORTED_ROWS).isEmpty():
        return _accumulate_within_spans(candidates, order).filter(wanted)
    coarse_df = candidates.select(
        *counts_df.columns, struct("_span", "before", "group_n").alias("_coarse")
    )
    positions_df = with_ranged_positions(coarse_df, ["_coarse"], order).select(
        *counts_df.columns, expr("_coarse.before + before AS before"), "_coarse.group_n"
    )
    return positions_df.filter(wanted)


def rank_descending(
    rows: DataFrame, group_cols: Sequence[str], value: str, output: str
) -> DataFrame:
    """Add each row's descending rank within its group; ties share a rank.

    The rank is 1 plus the number of rows in the group with a greater non-null value.
    """
    value_counts = rows.groupBy(*group_cols, value).agg(count("*").alias("n"))
    value_counts = value_counts.withColumn("_negated", -col(value))
    ranks = with_ranged_positions(value_counts, group_cols, ["_negated"])
    ranks = ranks.select(*group_cols, value, "n", (col("before") + 1).alias(output))
    return join_skewed(rows, ranks, [*group_cols, value], "n").drop("n")


def _with_bucket_offsets(
    counts_df: DataFrame, group_cols: Sequence[str], bucket: Column, wanted: Column
) -> DataFrame:
    """Keep rows in buckets matching ``wanted`` and add each bucket's weight offset as ``before``."""
    # A struct key makes the join null-safe and lets the join and window share one shuffle.
    bucketed = counts_df.withColumn(
        "_span", struct(*group_cols, bucket.alias("_bucket"))
    )
    group_window = Window.partitionBy(*(f"_span.{name}" for name in group_cols))
    bucket_offsets = (
        bucketed.groupBy("_span")
        .agg(F.sum("n").alias("n"), count("*").alias("_span_rows"))
        .withColumn("before", _preceding_weight(group_window.orderBy("_span._bucket")))
        .withColumn("group_n", F.sum("n").over(group_window))
    )
    return bucketed.join(bucket_offsets.filter(wanted).drop("n"), "_span")


def _accumulate_within_spans(bucketed: DataFrame, order: Sequence[str]) -> DataFrame:
    local_offset = _preceding_weight(Window.partitionBy("_span").orderBy(*order))
    return bucketed.withColumn("before", col("before") + local_offset).drop(
        "_span", "_span_rows"
    )


def _preceding_weight(window: Window) -> Column:
    return F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col("n")
