"""Window-based operators for many short time series.

The input must have one row per series and non-null integer period. Window partitions therefore
hold one row per period, regardless of how many raw rows a key had before aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    median,
    row_number,
    struct,
    try_divide,
    when,
)

from wellmart.functions.numbers import clip, relative_change


@dataclass(frozen=True)
class Timeline:
    """Window helpers for time series partitioned by ``keys`` and ordered by ``period``."""

    keys: tuple[str, ...]
    period: str

    @property
    def whole(self) -> WindowSpec:
        """A window over all rows of a series."""
        return Window.partitionBy(*self.keys)

    @property
    def ordered(self) -> WindowSpec:
        """A window over a series, ordered by period."""
        return self.whole.orderBy(self.period)

    @property
    def so_far(self) -> WindowSpec:
        """A cumulative window from the start of a series through the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def previous(self, column: Column | str) -> Column:
        """Return the value from the series' previous row (lag), regardless of period gaps."""
        return lag(column).over(self.ordered)

    def following(self, column: Column | str) -> Column:
        """Return the value from the series' next row (lead), regardless of period gaps."""
        return lead(column).over(self.ordered)

    def continues(self) -> Column:
        """Return whether the series has a row for the immediately preceding period."""
        return (self.previous(self.period) + 1).eqNullSafe(col(self.period))


def with_period_change(
    df: DataFrame, timeline: Timeline, value_col: str, clip_limit: float = 1.0
) -> DataFrame:
    """Add ``prev_period``, ``prev_value``, the relative ``change`` and ``change_clipped``."""
    change = relative_change(col(value_col), col("prev_value"))
    return df.withColumns(
        {
            "prev_period": timeline.previous(timeline.period),
            "prev_value": timeline.previous(value_col),
        }
    ).withColumns(
        {"change": change, "change_clipped": clip(change, -clip_limit, clip_limit)}
    )


def fill_gaps(df: DataFrame, timeline: Timeline, value_col: str) -> DataFrame:
    """Return a row for every period from a series' first to its last; bound the periods beforehand.

    ``observed`` is false for generated rows, whose ``value_col`` is null. ``filled`` is linearly
    interpolated, and ``cumulative`` is the running total of observed values only.
    """
    period = col(timeline.period)
    value = col(value_col)
    step = col("step")
    intervals = df.withColumns(
        {
            "span": coalesce(timeline.following(period) - period, lit(1)),
            "rise": timeline.following(value) - value,
            "cumulative": F.sum(value).over(timeline.so_far),
        }
    )
    interpolated = value + col("rise") * step / col("span")
    return intervals.withColumn("step", expr("explode(sequence(0, span - 1))")).select(
        *timeline.keys,
        (period + step).alias(timeline.period),
        (step == 0).alias("observed"),
        when(step == 0, value).alias(value_col),
        when(step == 0, value).otherwise(interpolated).alias("filled"),
        "cumulative",
    )


def build_scd2_versions(
    df: DataFrame, timeline: Timeline, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history, starting a new version whenever a tracked column changes.

    A version runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current
    version) and covers ``periods`` input rows. Gaps between periods do not close a version.
    """
    state = struct(*tracked_cols)
    version_starts = df.withColumns(
        {
            "changed": ~state.eqNullSafe(timeline.previous(state)),
            "row_no": count("*").over(timeline.so_far),
            "end_no": count("*").over(timeline.whole) + 1,
        }
    ).filter("changed")
    return version_starts.select(
        *timeline.keys,
        row_number().over(timeline.ordered).alias("version_no"),
        col(timeline.period).alias("valid_from"),
        timeline.following(timeline.period).alias("valid_to"),
        (coalesce(timeline.following("row_no"), "end_no") - col("row_no")).alias(
            "periods"
        ),
        *tracked_cols,
    )


def find_consecutive_runs(
    df: DataFrame, timeline: Timeline, condition: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive periods matching a non-null condition.

    A run spans ``first_period`` to ``last_period``; ``next_period`` is the series' next observed
    period after the run.
    """
    is_run_start = condition & ~(timeline.continues() & timeline.previous(condition))
    return (
        df.withColumns(
            {"starts": is_run_start, "next_period": timeline.following(timeline.period)}
        )
        .withColumn("spell_no", count_if("starts").over(timeline.so_far))
        .filter(condition)
        .groupBy(*timeline.keys, "spell_no")
        .agg(
            F.min(timeline.period).alias("first_period"),
            F.max(timeline.period).alias("last_period"),
            max_by("next_period", timeline.period).alias("next_period"),
        )
        .drop("spell_no")
    )


def count_transitions(df: DataFrame, timeline: Timeline, state_col: str) -> DataFrame:
    """Count transitions from ``from_state`` to ``to_state`` between consecutive periods.

    ``share`` is the fraction of all transitions with the same period and ``from_state``. Null is
    treated as a distinct state.
    """
    transitions = df.select(
        timeline.period,
        timeline.previous(state_col).alias("from_state"),
        col(state_col).alias("to_state"),
        timeline.continues().alias("continues"),
    ).filter("continues")
    counts = transitions.groupBy(timeline.period, "from_state", "to_state").count()
    from_state_total = F.sum("count").over(
        Window.partitionBy(timeline.period, "from_state")
    )
    return counts.withColumn("share", col("count") / from_state_total)


def with_robust_scores(
    df: DataFrame, timeline: Timeline, value_col: str, min_periods: int
) -> DataFrame:
    """Add the series' ``median``, its median absolute deviation ``mad`` and each row's ``score``.

    Series with fewer than ``min_periods`` rows or a MAD of zero are dropped.
    """
    deviation = col(value_col) - col("median")
    return (
        df.withColumn("periods", count("*").over(timeline.whole))
        .withColumn("median", median(value_col).over(timeline.whole))
        .filter(col("periods") >= min_periods)
        .withColumn("mad", median(F.abs(deviation)).over(timeline.whole))
        .filter("mad > 0")
        .withColumn("score", try_divide(deviation, col("mad")))
        .drop("periods")
    )
