"""Forecast many short time series using piecewise linear trends with learned changepoints.

Each series is modelled as a piecewise linear trend plus AR(1) residuals. Without the autoregressive
term, every level shift would be mistaken for a changepoint and extrapolated as a slope. All
changepoint placements are fitted, and the best fits are weighted by the Bayesian information
criterion (BIC).
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from wellmart.operators.series import Timeline
from wellmart.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_SEGMENT_LENGTH = 4
# Candidate AR(1) coefficients: the fraction of a residual that carries over to the next period.
AR_COEFFICIENTS = (0.0, 0.5, 0.8, 0.95)
# Number of backtest origins per series for interval calibration, spaced ``horizons`` periods apart.
TRIALS = 4

# Larger values would overflow when squared.
_MAX_ABS_VALUE = 1e150
_MIN_MODEL_ODDS = 0.01
_RESULT_SCHEMA = """changepoints array<bigint>, slope double, smoothed int,
    forecasts array<double>, spreads array<double>"""


def changepoint_trend(
    rows: DataFrame,
    timeline: Timeline,
    value: str,
    horizons: int,
    coverage: float,
    calibration_keys: Sequence[str] = (),
    spike_steps: float | None = None,
) -> DataFrame:
    """Extrapolate each series' last trend segment, with prediction intervals at ``coverage``.

    A forecast's standard error combines noise, parameter uncertainty, and future changepoints with
    the same frequency and magnitude as past ones (Taylor and Letham, "Forecasting at scale", 2018).
    The interval half-width, in standard errors, is the conformal quantile of the scaled backtest
    errors. The interval is null with fewer than three observations, or if a calibration group has
    too few errors to support the requested coverage. ``changepoints`` and ``slope`` come from the
    most likely model.

    Args:
        rows: One row per series and period. The number of changepoint placements doubles every two
            periods, so a series should have at most a few dozen periods.
        timeline: The key and period columns that identify and order a series.
        value: The column to forecast.
        horizons: Number of periods to forecast after each series' last observation.
        coverage: Target fraction of future values that fall within the intervals.
        calibration_keys: Key columns defining groups whose intervals are calibrated separately.
        spike_steps: Optional outlier threshold, in multiples of the median nonzero absolute change.
            An isolated value further than this from its neighbours is treated as a reporting error
            and clipped before fitting. ``smoothed`` counts these values.
    """

    def fit_batch(periods: pa.Array, values: pa.Array) -> pa.Array:
        return _fit_aligned_series(periods, values, horizons, spike_steps)

    series = rows.groupBy(*timeline.keys).agg(
        count("*").alias("observations"),
        F.max(timeline.period).alias("last_period"),
        expr(
            f"sort_array(collect_list(struct({timeline.period} AS t, {value} AS y))) AS points"
        ),
    )
    training_points = expr(
        f"filter(points, point -> point.t <= last_period - trial * {horizons})"
    )
    # Series are small but slow to fit, so set the partition count by parallelism, not data size.
    fitted = materialize(
        series.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .withColumn("trial", explode(lit(list(range(TRIALS + 1)))))
        .withColumn("known", training_points)
        .filter(f"trial = 0 OR size(known) > {MIN_SEGMENT_LENGTH}")
        .withColumn("fit", arrow_udf(fit_batch, _RESULT_SCHEMA)("known.t", "known.y"))
        .select(
            "*", "fit.*", struct(lit(0).alias("all"), *calibration_keys).alias("pool")
        )
        .drop("fit")
    )
    margin = get("spreads", "place") * col("width")
    return (
        fitted.filter("trial = 0")
        .join(_calibrate_interval_widths(fitted, coverage), "pool", "left")
        .select("*", posexplode("forecasts").alias("place", "forecast"))
        .select(
            *timeline.keys,
            *("observations", "last_period", "changepoints", "slope", "smoothed"),
            (col("place") + 1).alias("horizon"),
            "forecast",
            (col("forecast") - margin).alias("lower"),
            (col("forecast") + margin).alias("upper"),
        )
    )


def _calibrate_interval_widths(fitted: DataFrame, coverage: float) -> DataFrame:
    """Return the interval ``width``, in standard errors, for each calibration group.

    As a finite-sample correction, the unseen future value counts as one infinite error.
    """
    scaled_errors = (
        fitted.filter("trial > 0")
        .selectExpr("*", "inline(points)")
        .withColumn("place", expr("int(t - array_max(known.t) - 1)"))
        .selectExpr(
            "pool",
            "try_divide(abs(y - get(forecasts, place)), get(spreads, place)) miss",
        )
    )
    infinite_errors = fitted.selectExpr("pool", "double('inf')").distinct()
    widths = (
        scaled_errors.union(infinite_errors)
        .groupBy("pool")
        .agg(percentile_approx("miss", coverage))
    )
    return widths.toDF("pool", "width").filter("width < double('inf')")


class _Model(NamedTuple):
    """A candidate model with one array row per series. Lower ``criterion`` (BIC) is better."""

    criterion: np.ndarray
    persistence: float
    bends: np.ndarray


def _fit_aligned_series(
    periods: pa.Array, values: pa.Array, horizons: int, spike_steps: float | None
) -> pa.Array:
    """Group series with identical periods and fit each group as one matrix, a row per series."""
    series_by_periods, results = {}, []
    for series_idx, (t, y) in enumerate(
        zip(periods.to_pylist(), values.to_pylist(), strict=True)
    ):
        results.append(
            {"changepoints": [], "smoothed": 0, "forecasts": y[-1:] * horizons}
        )
        if len(y) > 1 and all(abs(value) < _MAX_ABS_VALUE for value in y):
            series_by_periods.setdefault(tuple(t), {})[series_idx] = y
    for t, group in series_by_periods.items():
        observed = np.array(list(group.values()), float)
        y = observed if spike_steps is None else _clip_spikes(observed, spike_steps)
        fits = {
            **_forecast(np.array(t), y, horizons),
            "smoothed": (y != observed).sum(1),
        }
        for row, series_idx in enumerate(group):
            results[series_idx] = {name: column[row] for name, column in fits.items()}
    fit_fields = {
        "changepoints": pa.list_(pa.int64()),
        "slope": pa.float64(),
        "smoothed": pa.int32(),
    }
    forecast_fields = dict.fromkeys(["forecasts", "spreads"], pa.list_(pa.float64()))
    return pa.array(results, pa.struct(fit_fields | forecast_fields))


def _forecast(periods: np.ndarray, y: np.ndarray, horizons: int) -> dict:
    """Forecast by BIC-weighted model averaging, which is more stable than using the best model."""
    t = (periods - periods[-1]).astype(float)
    future_t = np.arange(1.0, horizons + 1)
    models = [
        model
        for ar_coef in AR_COEFFICIENTS
        for model in _fit_candidate_models(t, y, ar_coef)
    ]
    bic = np.array([model.criterion for model in models])
    odds = np.exp((bic.min(0) - bic) / 2)
    odds[odds < _MIN_MODEL_ODDS] = 0
    predictions = np.zeros((3, *odds.shape, horizons))
    for model_idx in np.flatnonzero(odds.any(1)):
        (_, ar_coef, changepoints), has_weight = models[model_idx], odds[model_idx] > 0
        predictions[:, model_idx, has_weight] = _extrapolate_model(
            t, y[has_weight], ar_coef, t[changepoints[has_weight]], future_t
        )
    _, forecasts, variances = np.einsum("qmsh,ms->qsh", predictions, odds / odds.sum(0))
    best_models = bic.argmin(0)
    return {
        "changepoints": [
            periods[models[model_idx].bends[row]]
            for row, model_idx in enumerate(best_models)
        ],
        "slope": predictions[0, best_models, np.arange(len(y)), 0],
        "forecasts": forecasts,
        **({"spreads": np.sqrt(variances)} if len(t) > 2 else {}),
    }


def _extrapolate_model(
    t: np.ndarray,
    y: np.ndarray,
    ar_coef: float,
    changepoints: np.ndarray,
    future_t: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return one model's final slopes, forecasts and variances, each shaped (series, horizon)."""
    whitener = _whitening_matrix(t, ar_coef)
    design = _design_matrix(t, changepoints)
    design_pinv = np.linalg.pinv(whitener @ design)
    coefs = np.matvec(design_pinv, y @ whitener.T)
    # Each changepoint uses two degrees of freedom: its location and its magnitude.
    dof = max(len(t) - 2 - 2 * changepoints.shape[1], 1)
    noise_var = _sum_of_squares((y - np.matvec(design, coefs)) @ whitener.T) / dof

    decay = ar_coef**future_t
    future_design = (
        _design_matrix(future_t, changepoints) - decay[:, None] * design[:, -1:]
    )
    # Shrink uncertain slopes towards zero; a slope of two standard errors is halved.
    slope = coefs[:, 1:].sum(1, keepdims=True)
    penalty = 4 * noise_var * _sum_of_squares(design_pinv[:, 1:].sum(1))
    shrinkage = slope * (penalty / (penalty + slope**2 + np.finfo(float).tiny))
    forecasts = (
        np.matvec(future_design, coefs) + decay * y[:, -1:] - shrinkage * future_t
    )

    changepoint_var = (
        _sum_of_squares(coefs[:, 2:])
        / -t[0]
        * future_t
        * (future_t + 1)
        * (2 * future_t + 1)
        / 6
    )
    variances = (
        noise_var
        * (1 - decay**2 + _sum_of_squares(future_design @ design_pinv)[..., 0])
        + changepoint_var
    )
    return np.broadcast_arrays(slope, forecasts, variances)


def _clip_spikes(y: np.ndarray, spike_steps: float) -> np.ndarray:
    if y.shape[1] <= MIN_SEGMENT_LENGTH:
        return y
    threshold = spike_steps * np.ma.median(
        np.ma.masked_equal(np.abs(np.diff(y)), 0), axis=1
    ).filled(0)
    rolling_median = np.median([y[:, :-2], y[:, 1:-1], y[:, 2:]], axis=0)
    interior = np.where(
        np.abs(y[:, 1:-1] - rolling_median) > threshold[:, None],
        rolling_median,
        y[:, 1:-1],
    )
    # A final spike is indistinguishable from a level shift, so clip it instead of replacing it.
    low, high = np.sort(
        [interior[:, -1], 2 * interior[:, -1] - interior[:, -2]], axis=0
    )
    return np.column_stack(
        [y[:, 0], interior, np.clip(y[:, -1], low - threshold, high + threshold)]
    )


def _sum_of_squares(values: np.ndarray) -> np.ndarray:
    return np.square(values).sum(-1, keepdims=True)


def _design_matrix(t: np.ndarray, changepoints: np.ndarray) -> np.ndarray:
    linear_terms = np.broadcast_to(
        np.vander(t, 2, increasing=True), (len(changepoints), len(t), 2)
    )
    return np.concatenate(
        [linear_terms, np.maximum(t[:, None] - changepoints[:, None], 0)], axis=2
    )


def _whitening_matrix(t: np.ndarray, ar_coef: float) -> np.ndarray:
    """Return the matrix that decorrelates AR(1) residuals while preserving their variance."""
    decay = ar_coef ** np.diff(t)
    return (np.eye(len(t)) - np.diag(decay, -1)) / np.sqrt(np.r_[1, 1 - decay**2])[
        :, None
    ]


def _fit_candidate_models(
    t: np.ndarray, y: np.ndarray, ar_coef: float
) -> Iterator[_Model]:
    """Yield the best model for each feasible changepoint count, scored by restricted likelihood."""
    n_obs = len(t)
    whitener = _whitening_matrix(t, ar_coef)
    design = whitener @ _design_matrix(t, t[None])[0]
    q, r = np.linalg.qr(design[:, :2])
    hinges, residuals = (
        matrix - q @ (q.T @ matrix) for matrix in (design[:, 2:], whitener @ y.T)
    )
    gram = hinges.T @ hinges
    moments = hinges.T @ residuals
    log_det = np.log(np.abs(np.diag(r))).sum() - np.log(np.diag(whitener)).sum()
    rss_floor = 1e-12 * _sum_of_squares(y)[:, 0] + np.finfo(float).tiny
    for n_changepoints in range(max((n_obs - 1) // MIN_SEGMENT_LENGTH, 1)):
        offsets = range(n_obs - (n_changepoints + 1) * MIN_SEGMENT_LENGTH)
        placements = np.array(
            list(itertools.combinations_with_replacement(offsets, n_changepoints)), int
        )
        placements += MIN_SEGMENT_LENGTH * np.arange(1, n_changepoints + 1)
        slope_changes = np.linalg.solve(
            gram[placements[:, :, None], placements[:, None, :]], moments[placements]
        )
        rss = np.square(residuals).sum(0) - (slope_changes * moments[placements]).sum(1)
        deviance = (n_obs - 2) * np.log(np.maximum(rss.min(0), rss_floor)) + 2 * log_det
        yield _Model(
            deviance + 3 * n_changepoints * np.log(n_obs),
            ar_coef,
            placements[rss.argmin(0)],
        )
