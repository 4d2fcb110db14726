"""Baseline forecasts for many short time series, and a backtest that compares them.

The input has one row per series and period. Periods without a row are treated as missing, not zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    regr_slope,
    sequence,
    sqrt,
)

from wellmart.operators.series import Timeline


def naive(rows: DataFrame, timeline: Timeline, value: str, horizons: int) -> DataFrame:
    """Carry each series' last value forward ``horizons`` periods from its last observation."""
    latest = rows.groupBy(*timeline.keys).agg(
        F.max(timeline.period).alias("last_period"),
        max_by(value, timeline.period).alias("forecast"),
    )
    return _expand_horizons(latest, horizons).select(
        *timeline.keys, "horizon", "forecast_period", "forecast"
    )


def moving_average(
    rows: DataFrame, timeline: Timeline, value: str, width: int
) -> DataFrame:
    """For each row, forecast the next period as the mean of the last ``width`` observations."""
    trailing_window = timeline.ordered.rowsBetween(1 - width, Window.currentRow)
    return rows.withColumns(
        {
            "observations": count("*").over(trailing_window).cast("int"),
            "forecast_period": col(timeline.period) + 1,
            "forecast": avg(value).over(trailing_window),
        }
    )


def linear_trend(
    rows: DataFrame, timeline: Timeline, value: str, horizons: int
) -> DataFrame:
    """Extrapolate each series' least-squares line, giving null with fewer than two observations."""
    fitted = rows.groupBy(*timeline.keys).agg(
        F.max(timeline.period).alias("last_period"),
        count("*").alias("observations"),
        *(
            agg.alias(name)
            for name, agg in _linear_fit_aggregates(timeline.period, value).items()
        ),
    )
    return _expand_horizons(fitted, horizons).select(
        *timeline.keys,
        "horizon",
        "forecast_period",
        "observations",
        "slope",
        _predict_linear("forecast_period").alias("forecast"),
    )


def backtest(
    rows: DataFrame,
    timeline: Timeline,
    value: str,
    group_cols: Sequence[str],
    width: int,
) -> DataFrame:
    """Compute the MAE and RMSE of the three baselines per group and target period.

    Each observation with at least ``width`` prior observations is forecast from that history only.
    """
    history_window = timeline.ordered.rowsBetween(Window.unboundedPreceding, -1)
    forecasts = rows.withColumns(
        {
            "known": count("*").over(history_window),
            "naive": timeline.previous(value),
            "moving_average": avg(value).over(timeline.ordered.rowsBetween(-width, -1)),
            **{
                name: agg.over(history_window)
                for name, agg in _linear_fit_aggregates(timeline.period, value).items()
            },
        }
    ).withColumn("linear_trend", _predict_linear(timeline.period))
    methods = ["naive", "moving_average", "linear_trend"]
    error = col("forecast") - col(value)
    return (
        forecasts.filter(col("known") >= width)
        .unpivot([*group_cols, timeline.period, value], methods, "method", "forecast")
        .groupBy(*group_cols, "method", timeline.period)
        .agg(
            count("*").alias("forecasts"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def _linear_fit_aggregates(period: str, value: str) -> dict[str, Column]:
    """Return slope and centroid aggregates, which lose less precision than a year-0 intercept."""
    return {
        "slope": regr_slope(value, period),
        "mean_period": avg(period),
        "mean_value": avg(value),
    }


def _predict_linear(period: str) -> Column:
    return expr(f"mean_value + slope * ({period} - mean_period)")


def _expand_horizons(series: DataFrame, horizons: int) -> DataFrame:
    expanded = series.withColumn("horizon", explode(sequence(lit(1), lit(horizons))))
    return expanded.withColumn("forecast_period", expr("last_period + horizon"))
