"""Univariate time series forecasts of oil production. Filings without a valid year are ignored."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expm1,
    expr,
    greatest,
    lit,
    log,
    sequence,
    try_divide,
    when,
)

from wellmart.filings import FIELD, OIL, WELL, YEAR
from wellmart.functions.numbers import clip
from wellmart.operators import baselines
from wellmart.operators.changepoints import changepoint_trend
from wellmart.operators.decline import fit_hyperbolic, rate_at
from wellmart.operators.joins import join_null_safe
from wellmart.operators.series import Timeline
from wellmart.operators.summaries import totals_by
from wellmart.plans.lifecycle import WELL_TIMELINE, is_valid_year, filter_valid_years
from wellmart.sources.scratch import materialize

HORIZONS = 3
MOVING_AVERAGE_YEARS = 3
INTERVAL_COVERAGE = 0.8
BACKTEST_ORIGINS = 10
MIN_DECLINE_POINTS = 5
# A well is assumed to be shut in below this many barrels per year.
ECONOMIC_LIMIT_BBL = 10.0
# Oil this many typical yearly changes away from adjacent years is treated as a reporting error.
SPIKE_STEPS = 5.0

_WELL_TIMELINE = Timeline(("level", WELL), YEAR)
_FIELD_TIMELINE = Timeline(("level", FIELD), YEAR)
_COLUMN_RENAMES = {"forecast_period": "forecast_year", "forecast": "forecast_oil_bbl"}


def build_oil_series(staged: DataFrame, as_of: date) -> DataFrame:
    """Aggregate yearly oil per well, plus a ``total`` level across all wells."""
    return _aggregate_with_total(filter_valid_years(staged, as_of), "well", WELL)


def naive(staged: DataFrame, as_of: date, horizons: int = HORIZONS) -> DataFrame:
    """Forecast by carrying each series' last oil value forward from its own last observed year."""
    forecasts = baselines.naive(
        build_oil_series(staged, as_of), _WELL_TIMELINE, OIL, horizons
    )
    return forecasts.withColumnsRenamed(_COLUMN_RENAMES)


def moving_average(
    staged: DataFrame, as_of: date, window_years: int = MOVING_AVERAGE_YEARS
) -> DataFrame:
    """Forecast one step ahead from each filed year, using the trailing mean of filed years."""
    forecasts = baselines.moving_average(
        build_oil_series(staged, as_of), _WELL_TIMELINE, OIL, window_years
    )
    return forecasts.withColumnsRenamed(_COLUMN_RENAMES)


def linear_trend(staged: DataFrame, as_of: date, horizons: int = HORIZONS) -> DataFrame:
    """Extrapolate each series' least-squares trend. Forecasts may be negative."""
    forecasts = baselines.linear_trend(
        build_oil_series(staged, as_of), _WELL_TIMELINE, OIL, horizons
    )
    return forecasts.withColumnsRenamed(_COLUMN_RENAMES)


def backtest_baselines(
    staged: DataFrame, as_of: date, window_years: int = MOVING_AVERAGE_YEARS
) -> DataFrame:
    """Compute the three baselines' errors one filed year ahead, per level and target year."""
    return baselines.backtest(
        build_oil_series(staged, as_of), _WELL_TIMELINE, OIL, ["level"], window_years
    )


def bending_trend(
    staged: DataFrame,
    as_of: date,
    horizons: int = HORIZONS,
    coverage: float = INTERVAL_COVERAGE,
    spike_steps: float | None = SPIKE_STEPS,
) -> DataFrame:
    """Forecast total and per-field oil with a changepoint trend and intervals, clipped at 0.

    Filings without a well number are included. Prediction intervals are calibrated on each level's
    own history. ``smoothed_years`` counts the outlier years treated as reporting errors;
    ``spike_steps=None`` disables smoothing.
    """
    series = _build_field_series(staged, as_of)
    trends = changepoint_trend(
        series, _FIELD_TIMELINE, OIL, horizons, coverage, ["level"], spike_steps
    )
    return trends.select(
        "level",
        FIELD,
        "horizon",
        expr("last_period + horizon AS forecast_year"),
        "observations",
        col("smoothed").alias("smoothed_years"),
        expr("size(changepoints) AS changepoints"),
        expr("array_max(changepoints) AS last_changepoint_year"),
        "slope",
        *(
            _clip_non_negative(name).alias(f"{name}_oil_bbl")
            for name in ("forecast", "lower", "upper")
        ),
    )


def backtest_changepoint_trend(
    staged: DataFrame,
    as_of: date,
    num_origins: int = BACKTEST_ORIGINS,
    horizons: int = HORIZONS,
) -> DataFrame:
    """Run a rolling-origin backtest of ``bending_trend`` against the naive and linear baselines.

    The best method varies from year to year, so a single origin would be misleading.
    """
    last_origin = as_of.year - horizons
    actuals = materialize(_build_field_series(staged, as_of))
    train_df = actuals.withColumn(
        "origin_year",
        explode(sequence(lit(last_origin - num_origins + 1), lit(last_origin))),
    ).filter(f"{YEAR} <= origin_year")
    timeline = Timeline(("origin_year", *_FIELD_TIMELINE.keys), YEAR)
    forecasts = changepoint_trend(
        train_df,
        timeline,
        OIL,
        horizons,
        INTERVAL_COVERAGE,
        ["origin_year", "level"],
        SPIKE_STEPS,
    )
    join_keys = [*timeline.keys, "horizon"]
    for name, method in {
        "naive": baselines.naive,
        "line": baselines.linear_trend,
    }.items():
        baseline = method(train_df, timeline, OIL, horizons).selectExpr(
            *join_keys, f"forecast AS {name}"
        )
        forecasts = join_null_safe(forecasts, baseline, join_keys)
    forecasts_with_year = forecasts.withColumn(YEAR, expr("last_period + horizon"))

    def compute_mae(forecast_column: str) -> Column:
        return avg(F.abs(_clip_non_negative(forecast_column) - col(OIL)))

    is_covered = col(OIL).between(
        _clip_non_negative("lower"), _clip_non_negative("upper")
    )
    return (
        join_null_safe(forecasts_with_year, actuals, [*_FIELD_TIMELINE.keys, YEAR])
        .groupBy("level", "origin_year", "horizon")
        .agg(
            count("*").alias("forecasts"),
            compute_mae("forecast").alias("mae"),
            compute_mae("naive").alias("naive_mae"),
            compute_mae("line").alias("line_mae"),
            avg(is_covered.cast("double")).alias("coverage"),
        )
    )


def decline_curves(staged: DataFrame, as_of: date) -> DataFrame:
    """Fit a hyperbolic decline curve from each well's peak year and forecast next year's oil."""
    oil = totals_by(filter_valid_years(staged, as_of), [WELL, YEAR], [OIL])
    return fit_hyperbolic(
        oil, WELL_TIMELINE, OIL, MIN_DECLINE_POINTS
    ).withColumnsRenamed(
        {
            "peak_period": "peak_year",
            "last_period": "last_year",
            "next_rate": "next_oil_bbl",
        }
    )


def estimate_remaining_oil(
    staged: DataFrame, as_of: date, economic_limit: float = ECONOMIC_LIMIT_BBL
) -> DataFrame:
    """Estimate remaining oil from the decline curve of each well producing oil in the as-of year.

    Remaining life (from that year's end to the economic limit) and remaining oil (the area under
    the curve over that period) are computed in closed form. ``outlook`` is ``declining``,
    ``below_limit`` (both are 0), ``not_declining`` (both are null) or ``too_few_years`` (both are
    null, as there is not enough history since the peak to fit a curve).
    """
    current_oil = totals_by(staged.filter(col(YEAR) == as_of.year), [WELL], [OIL])
    wells = current_oil.filter(f"{OIL} > 0").join(
        decline_curves(staged, as_of), WELL, "left"
    )
    # Annual oil is treated as the mid-year production rate.
    age = as_of.year + 0.5 - col("peak_year")
    b = col("b")
    log_rate_ratio = log(greatest(rate_at(age) / economic_limit, lit(1.0)))
    inverse_decline = try_divide(1 + b * col("decline") * age, "decline")
    integral_factor = coalesce(
        try_divide(expm1((b - 1) * log_rate_ratio), b - 1), log_rate_ratio
    )
    outlook = (
        when(b.isNull(), "too_few_years")
        .when(log_rate_ratio == 0, "below_limit")
        .when(inverse_decline.isNull(), "not_declining")
        .otherwise("declining")
    )
    zero_if_below_limit = when(col("outlook") == "below_limit", 0.0)
    return wells.withColumn("outlook", outlook).select(
        WELL,
        "outlook",
        "next_oil_bbl",
        zero_if_below_limit.otherwise(
            inverse_decline * expm1(b * log_rate_ratio) / b
        ).alias("remaining_years"),
        zero_if_below_limit.otherwise(
            inverse_decline * rate_at(age) * integral_factor
        ).alias("remaining_oil_bbl"),
        "log_rmse",
    )


def _aggregate_with_total(filings: DataFrame, level: str, key: str) -> DataFrame:
    per_key = totals_by(filings, [key, YEAR], [OIL]).select(
        lit(level).alias("level"), "*"
    )
    totals = totals_by(filings, [YEAR], [OIL]).withColumn("level", lit("total"))
    return per_key.unionByName(totals, allowMissingColumns=True)


def _build_field_series(staged: DataFrame, as_of: date) -> DataFrame:
    series = _aggregate_with_total(staged.filter(is_valid_year(as_of)), "field", FIELD)
    return series.filter(f"{FIELD} IS DISTINCT FROM ''")


def _clip_non_negative(column_name: str) -> Column:
    return clip(col(column_name), 0.0, float("inf"))
