"""Jobs that forecast oil production and train models on well histories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wellmart.filings import TYPE
from wellmart.functions.dates import date_or_today
from wellmart.jobs import inputs
from wellmart.plans import forecasts, predictions, relations
from wellmart.sources.warehouse import Warehouse


def forecast_naive(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Forecast three years of oil, per well and in total, by carrying the last value forward.

    This is the baseline that any other forecast has to beat. Each series is forecast from its own
    last reported year.
    """
    return forecasts.naive(inputs.read_staging(spark, data_dir), date_or_today(as_of))


def forecast_moving_average(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute rolling one-year-ahead oil forecasts using a three-point moving average.

    Averaging smooths single-year anomalies. Missing years are skipped; reported zeros are included.
    """
    return forecasts.moving_average(
        inputs.read_staging(spark, data_dir), date_or_today(as_of)
    )


def forecast_linear_trend(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Forecast three years of oil, per well and in total, with a least-squares linear trend.

    Fitting requires two reported years. Forecasts are not floored at 0, so a negative value means
    that the well would be depleted by then.
    """
    return forecasts.linear_trend(
        inputs.read_staging(spark, data_dir), date_or_today(as_of)
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Backtest the three baseline forecasts and report their errors by year.

    Each reported year with at least three prior observations is forecast from those alone. Use the
    errors, in barrels, to choose a method.
    """
    return forecasts.backtest_baselines(
        inputs.read_staging(spark, data_dir), date_or_today(as_of)
    )


def forecast_changepoint_trend(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Forecast three years of total and field oil with a changepoint trend and 80% intervals.

    A single linear trend is misleading once a field has peaked. Changepoints are fitted per
    series, and only the final segment is extrapolated.
    """
    return forecasts.bending_trend(
        inputs.read_staging(spark, data_dir), date_or_today(as_of)
    )


def forecast_changepoint_backtest(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Backtest the changepoint trend against actuals from each of ten past cutoff years.

    ``naive_mae`` and ``line_mae`` are the errors of the naive and linear trend baselines.
    ``coverage`` is the fraction of actuals within their prediction interval and should be near 0.8.
    """
    return forecasts.backtest_changepoint_trend(
        inputs.read_staging(spark, data_dir), date_or_today(as_of)
    )


def fit_decline_curves(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Fit a hyperbolic decline curve to each well's oil since its peak, and forecast one year.

    This is the standard model of a depleting well. It requires five oil-producing years, and
    ``log_rmse`` measures goodness of fit.
    """
    return forecasts.decline_curves(
        inputs.read_staging(spark, data_dir), date_or_today(as_of)
    )


def well_remaining_oil(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Extrapolate each producing well's decline curve to estimate its remaining life and oil.

    A well is assumed to produce until it falls below ten barrels a year, with no time limit.
    If no estimate is possible, ``outlook`` gives the reason. Estimates are unreliable when
    ``log_rmse`` is large or a nearly flat curve extends for centuries.
    """
    return forecasts.estimate_remaining_oil(
        inputs.read_staging(spark, data_dir), date_or_today(as_of)
    )


def predict_next_year_oil(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Predict each well's oil in the as-of year from prior years, and report the error.

    One model is trained on all wells, so new wells benefit from other wells' histories. The as-of
    year is held out, and the model's error is stored alongside that of the naive baseline.
    """
    well_years = inputs.well_years(spark, data_dir, needing=())
    result = predictions.next_year_oil(well_years, date_or_today(as_of).year - 1)
    return result.report(warehouse or Warehouse.trial(spark), relations.OIL_SCORES)


def predict_well_going_idle(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Score each producing well's risk of going idle in the as-of year, and report the ROC AUC.

    The score indicates which wells to monitor. The model is trained on prior years only;
    ``went_idle`` is the actual outcome.
    """
    well_years = inputs.well_years(spark, data_dir, needing=())
    result = predictions.idle_risk(well_years, date_or_today(as_of).year - 1)
    return result.report(
        warehouse or Warehouse.trial(spark), relations.IDLE_RISK_SCORES
    )


def classify_unlisted_well_types(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify wells of unlisted type as gas or oil, and report the accuracy on held-out wells.

    The model is trained on the production of labelled wells. These are also returned, marked
    ``train`` or ``test``, so that the predictions can be verified.
    """
    result = predictions.predict_well_types(inputs.well_years(spark, data_dir, [TYPE]))
    return result.report(
        warehouse or Warehouse.trial(spark), relations.WELL_TYPE_SCORES
    )


def cluster_well_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment wells into six clusters by lifetime oil, gas and water production.

    This groups wells by production profile, regardless of reported type. A large ``distance``
    indicates an outlier within its cluster.
    """
    return predictions.cluster_production_profiles(inputs.read_staging(spark, data_dir))
