"""Vectorised fitting of Arps' hyperbolic decline curve to many time series."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr

from wellmart.operators.series import Timeline

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECLINE_RANGE = (0.0, 3.0)
EXPONENT_RANGE = (0.01, 1.0)

_REFINE_ITERATIONS = 20
_PARAMETERS = ("initial_rate", "decline", "b", "log_rmse")


def fit_hyperbolic(
    df: DataFrame, timeline: Timeline, rate: str, min_points: int
) -> DataFrame:
    """Fit ``initial_rate / (1 + b * decline * t) ^ (1 / b)`` by least squares in log space.

    Each series is fitted to its positive rates from ``peak_period`` (``t = 0``) onward. Series
    with fewer than ``min_points`` points are dropped. ``next_rate`` is the forecast for the period
    after ``last_period``. Expects one row per series and period, over a bounded range of periods.
    """
    period = timeline.period
    peak_period = expr(f"min(struct(-{rate}, {period}))").over(timeline.whole)[period]
    series_df = (
        df.filter(f"{rate} > 0")
        .withColumn("peak_period", peak_period)
        .filter(f"{period} >= peak_period")
        .groupBy(*timeline.keys, "peak_period")
        .agg(
            F.max(period).alias("last_period"),
            count("*").alias("points"),
            expr(
                f"collect_list(struct({period} - peak_period AS t, ln({rate}) AS y)) AS curve"
            ),
        )
        .filter(col("points") >= min_points)
    )
    fit_udf = arrow_udf(_fit_batch, ", ".join(f"{name} double" for name in _PARAMETERS))
    return (
        series_df.withColumn("fit", fit_udf("curve.t", "curve.y"))
        .select(*timeline.keys, "peak_period", "last_period", "points", "fit.*")
        .withColumn("next_rate", rate_at(expr("last_period + 1 - peak_period")))
    )


def rate_at(age: Column) -> Column:
    """Evaluate a row's fitted curve ``age`` periods after its peak."""
    b = col("b")
    return col("initial_rate") * F.pow(1 + b * col("decline") * age, -1 / b)


def _fit_batch(ages: pa.Array, log_rates: pa.Array) -> pa.Array:
    """Reshape a batch into a series-by-age matrix and fit all series together."""
    series_idx = np.repeat(np.arange(len(ages)), ages.value_lengths().to_numpy())
    age_idx = ages.flatten().to_numpy()
    mask, y = np.zeros((2, len(ages), age_idx.max(initial=0) + 1))
    mask[series_idx, age_idx] = 1
    y[series_idx, age_idx] = np.minimum(
        log_rates.flatten().to_numpy(), np.log(np.finfo(float).max)
    )
    t = np.arange(y.shape[1], dtype=float)
    decline, b = _refine_gauss_newton(y, mask, t, *_grid_search(y, mask, t))
    log_qi = y + _log_decline(decline, b, t)
    intercept = _masked_mean(log_qi, mask)
    columns = (
        np.exp(intercept),
        decline,
        b,
        np.sqrt(_masked_mean((log_qi - intercept) ** 2, mask)),
    )
    return pa.StructArray.from_arrays([column[:, 0] for column in columns], _PARAMETERS)


def _log_decline(decline: np.ndarray, b: np.ndarray, t: np.ndarray) -> np.ndarray:
    return np.log1p(b * decline * t) / b


def _masked_mean(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return (np.einsum("ij,ij->i", values, mask) / mask.sum(axis=1))[:, None]


def _grid_search(
    y: np.ndarray, mask: np.ndarray, t: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Choose initial parameters with a coarse, vectorised grid search to avoid local minima."""
    declines = np.geomspace(0.002, DECLINE_RANGE[1], 40)
    exponents = np.linspace(*EXPONENT_RANGE, 8)
    decline, b = (axis.reshape(-1, 1) for axis in np.meshgrid(declines, exponents))
    decay = _log_decline(decline, b, t).T
    centred = (y - _masked_mean(y, mask)) * mask
    loss = (
        2 * centred @ decay
        + mask @ decay**2
        - (mask @ decay) ** 2 / mask.sum(1, keepdims=True)
    )
    best_idx = loss.argmin(axis=1)
    return decline[best_idx], b[best_idx]


def _refine_gauss_newton(
    y: np.ndarray, mask: np.ndarray, t: np.ndarray, decline: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine the fit with bounded Gauss-Newton steps, backtracking if the loss does not improve."""

    def demean(values: np.ndarray) -> np.ndarray:
        return (values - _masked_mean(values, mask)) * mask

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", left, right)[:, None]

    def solve_lstsq(direction: np.ndarray, target: np.ndarray) -> np.ndarray:
        return dot(direction, target) / (dot(direction, direction) + 1e-30)

    residual = demean(y + _log_decline(decline, b, t))
    step_size = np.ones_like(b)
    for _ in range(_REFINE_ITERATIONS):
        damped_age = t / (1 + b * decline * t)
        jac_decline = demean(damped_age)
        jac_b = demean((decline * damped_age - _log_decline(decline, b, t)) / b)
        # Solve jointly, then re-solve each parameter to compensate for clipping of the other.
        jac_b_orthogonal = jac_b - jac_decline * solve_lstsq(jac_decline, jac_b)
        new_b = np.clip(b - solve_lstsq(jac_b_orthogonal, residual), *EXPONENT_RANGE)
        new_decline = decline - solve_lstsq(jac_decline, residual + jac_b * (new_b - b))
        new_decline = np.clip(new_decline, *DECLINE_RANGE)
        new_b = b - solve_lstsq(jac_b, residual + jac_decline * (new_decline - decline))
        new_b = np.clip(
            b + step_size * (np.clip(new_b, *EXPONENT_RANGE) - b), *EXPONENT_RANGE
        )
        new_decline = np.clip(
            decline + step_size * (new_decline - decline), *DECLINE_RANGE
        )
        new_residual = demean(y + _log_decline(new_decline, new_b, t))
        improved = dot(new_residual, new_residual) < dot(residual, residual)
        decline = np.where(improved, new_decline, decline)
        b = np.where(improved, new_b, b)
        residual = np.where(improved, new_residual, residual)
        step_size = np.where(improved, np.minimum(2 * step_size, 1), step_size / 4)
    return decline, b
