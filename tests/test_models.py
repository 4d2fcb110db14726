"""Check curve fits against a dense grid search and evaluate trained models on held-out data."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    AS_OF,
    assert_same_rows,
    index_by_key,
    make_filing,
    make_df,
    run_job,
    run_sql,
    sorted_tuples,
)
from wellmart.filings import MEASURES, OIL, TYPE, WELL, YEAR
from wellmart.jobs import forecasting, inputs, sql
from wellmart.operators.changepoints import changepoint_trend
from wellmart.operators.decline import fit_hyperbolic
from wellmart.operators.series import Timeline
from wellmart.plans import forecasts, predictions, relations

SERIES_SCHEMA = "id int, t bigint, y double"
TIMELINE = Timeline(("id",), "t")


def hyperbolic_rate(fit: dict, age):
    return fit["initial_rate"] / (1 + fit["b"] * fit["decline"] * age) ** (1 / fit["b"])


def assert_optimal_decline_fit(fit: dict, series: dict[int, float]) -> None:
    peak = min(series, key=lambda period: (-series[period], period))
    age, rate = np.array(
        [(t - peak, y) for t, y in series.items() if t >= peak and y > 0]
    ).T
    decline = np.append(0, np.geomspace(1e-3, 3, 250))[:, None, None]
    b = np.linspace(0.01, 1, 34)[:, None]
    best_grid_rmse = (np.log(rate) + np.log1p(b * decline * age) / b).std(axis=2).min()
    log_rmse = np.sqrt(np.mean(np.log(rate / hyperbolic_rate(fit, age)) ** 2))
    assert (
        0 <= fit["decline"] <= 3 and 0.01 <= fit["b"] <= 1 and fit["points"] == len(age)
    )
    assert fit["log_rmse"] == pytest.approx(log_rmse, abs=1e-9)
    assert log_rmse <= best_grid_rmse + 0.001


def test_well_decline_curves_fit_as_well_as_grid_search(spark, sample_dir):
    series = defaultdict(dict)
    observations = run_sql(sample_dir, sql.build_statement("oil_observations"))
    for well, year, oil in sorted_tuples(observations, WELL, YEAR, OIL):
        if well is not None:
            series[well][year] = oil
    fits = index_by_key(forecasting.fit_decline_curves(spark, sample_dir, AS_OF), WELL)
    for well, oil in series.items():
        peak_year = max(oil, key=oil.get)
        assert (well in fits) == (
            sum(oil[year] > 0 for year in oil if year >= peak_year) >= 5
        )
    for well, fit in fits.items():
        assert_optimal_decline_fit(fit, series[well])
        next_age = fit["last_year"] + 1 - fit["peak_year"]
        assert fit["next_oil_bbl"] == pytest.approx(hyperbolic_rate(fit, next_age))


def test_decline_curves_fit_steep_flat_and_sparse_series(spark):
    rng, series = np.random.default_rng(8), {}
    for series_id in range(400):
        age = np.append(
            0, rng.choice(np.arange(1, 24), rng.integers(4, 23), replace=False)
        )
        params = {"decline": rng.uniform(0, 2) ** 2, "b": rng.uniform(0.001, 1.1) ** 2}
        noise = rng.normal(0, rng.choice([0, 0.05, 1]), len(age)) * (age > 0)
        rate = np.minimum(
            hyperbolic_rate({"initial_rate": 1e4, **params}, age) * np.exp(noise), 1e4
        )
        series[series_id] = dict(zip(age.tolist(), rate.tolist(), strict=True))
    series[400] = dict.fromkeys(range(6), 5.0)
    rows = [
        (series_id, *point)
        for series_id, points in series.items()
        for point in points.items()
    ]
    fits = index_by_key(
        fit_hyperbolic(make_df(spark, SERIES_SCHEMA, rows), TIMELINE, "y", 5), "id"
    )
    for series_id, points in series.items():
        assert_optimal_decline_fit(fits[series_id], points)


def test_remaining_oil_integrates_each_curve_to_economic_limit(spark):
    curves = {
        "harmonic": lambda age: 1000 / (1 + age / 10),
        "hyperbolic": lambda age: 1000 / (1 + age / 10) ** 2,
        "level": lambda age: 50,
        "spent": lambda age: 12 / (1 + age),
        "young": lambda age: age,
        "dry": lambda age: 9 - age,
    }
    rows = [
        make_filing(well, 2015 + age, curve(age))
        for well, curve in curves.items()
        for age in range(10)
    ]
    result_df = forecasts.estimate_remaining_oil(
        make_df(spark, inputs.SCHEMAS[inputs.RAW_TABLE], rows), AS_OF
    )
    # 2024 ends at age 9.5, and the first two curves decline to 10 barrels at ages 990 and 90.
    assert sorted_tuples(
        result_df, WELL, "outlook", "remaining_years", "remaining_oil_bbl"
    ) == [
        (
            "harmonic",
            "declining",
            pytest.approx(980.5),
            pytest.approx(1e4 * math.log(100 / 1.95)),
        ),
        (
            "hyperbolic",
            "declining",
            pytest.approx(80.5),
            pytest.approx(1e4 * (1 / 1.95 - 1 / 10)),
        ),
        ("level", "not_declining", None, None),
        ("spent", "below_limit", 0, 0),
        ("young", "too_few_years", None, None),
    ]


def test_every_producing_well_has_an_outlook(spark, sample_dir):
    producing_sql = f"""SELECT {WELL} FROM annual_production WHERE {YEAR} = 2024 AND {WELL} IS NOT NULL
                    GROUP BY ALL HAVING sum({OIL}) > 0"""
    result_df = forecasting.well_remaining_oil(spark, sample_dir, AS_OF)
    assert sorted_tuples(result_df, WELL) == sorted_tuples(
        run_sql(sample_dir, producing_sql)
    )


def test_trend_detects_exact_changepoints(spark):
    trends = {
        0: lambda t: 100 + 3 * t,
        1: lambda t: 100 + 3 * t - 8 * max(t - 14, 0),
        2: lambda t: 3 * t - 8 * max(t - 6, 0) + 9 * max(t - 17, 0),
        3: lambda t: abs(abs(t - 10) - 5) if t < 19 else 23 - t,
    }
    rows = [
        (series_id, t, trend(t))
        for series_id, trend in trends.items()
        for t in range(24)
        if t != 9
    ]
    result_df = changepoint_trend(
        make_df(spark, SERIES_SCHEMA, rows), TIMELINE, "y", horizons=2, coverage=0.8
    )
    assert sorted_tuples(
        result_df.where("horizon = 2"), "id", "changepoints", "forecast"
    ) == [
        (0, [], pytest.approx(trends[0](25))),
        (1, [14], pytest.approx(trends[1](25))),
        (2, [6, 17], pytest.approx(trends[2](25))),
        (3, [5, 10, 15, 19], pytest.approx(trends[3](25))),
    ]


def test_short_and_non_finite_series_get_forecast_without_interval(spark):
    rows = [
        (0, 1, 5.0),
        (1, 1, 5.0),
        (1, 3, 7.0),
        (2, 1, math.inf),
        (2, 2, 1.0),
        (2, 3, 2.0),
    ]
    result_df = changepoint_trend(
        make_df(spark, SERIES_SCHEMA, rows), TIMELINE, "y", horizons=1, coverage=0.8
    )
    assert sorted_tuples(result_df, "id", "forecast", "lower") == [
        (0, 5, None),
        (1, pytest.approx(8), None),
        (2, 2, None),
    ]


def test_prediction_intervals_have_near_nominal_coverage_on_held_out_values(spark):
    rng, t = np.random.default_rng(9), np.arange(25)
    hinge_terms = np.maximum(t - rng.integers(5, 18, (600, 1)), 0) * rng.normal(
        0, 2, (600, 1)
    )
    y = 50 + t + hinge_terms + rng.normal(0, 2, (600, 25))
    rows = [
        (series_id, step, y[series_id, step])
        for series_id in range(600)
        for step in range(24)
    ]
    result_df = changepoint_trend(
        make_df(spark, SERIES_SCHEMA, rows), TIMELINE, "y", horizons=1, coverage=0.8
    )
    _, forecast, lower, upper = np.array(
        sorted_tuples(result_df, "id", "forecast", "lower", "upper")
    ).T
    actual = y[:, 24]
    linear_baseline = np.polyval(np.polyfit(t[:24], y[:, :24].T, 1), 24)
    assert 0.73 <= ((lower <= actual) & (actual <= upper)).mean() <= 0.87
    assert (
        np.abs(forecast - actual).mean() < 0.6 * np.abs(linear_baseline - actual).mean()
    )


def test_spike_smoothing_makes_trend_robust_to_outlier(spark):
    rows = [(0, t, (100 + 3 * t) * (10 if t == 21 else 1)) for t in range(24)]
    with_smoothing, without_smoothing = (
        changepoint_trend(
            make_df(spark, SERIES_SCHEMA, rows), TIMELINE, "y", 1, 0.8, spike_steps=s
        ).first()
        for s in (5, None)
    )
    assert with_smoothing.forecast == pytest.approx(100 + 3 * 24, rel=0.02)
    assert (with_smoothing.smoothed, without_smoothing.smoothed) == (1, 0)


def test_field_forecast_backtest_meets_error_and_coverage_thresholds(spark, large_dir):
    oil_sql = f"""SELECT trim(production_field, ' ') AS field, {YEAR}, sum(coalesce({OIL}, 0))
              FROM annual_production WHERE field != '' GROUP BY ALL"""
    actual = {
        (field, year): value
        for field, year, value in sorted_tuples(run_sql(large_dir, oil_sql))
    }
    outcomes = defaultdict(list)
    for row in forecasting.forecast_changepoint_trend(
        spark, large_dir, date(2021, 1, 1)
    ).collect():
        if (value := actual.get((row.production_field, row.forecast_year))) is not None:
            naive_forecast = actual[
                row.production_field, row.forecast_year - row.horizon
            ]
            is_covered = row.lower_oil_bbl <= value <= row.upper_oil_bbl
            outcomes[row.horizon].append(
                [row.forecast_oil_bbl - value, naive_forecast - value, is_covered]
            )
    expected = np.array(
        [np.abs(outcomes[horizon]).mean(axis=0) for horizon in (1, 2, 3)]
    )
    report = forecasting.forecast_changepoint_backtest(
        spark, large_dir, AS_OF
    ).toPandas()
    report = report.set_index(["level", "origin_year", "horizon"]).sort_index()
    field_scores = report.loc["field"]
    total_scores = report.loc["total"].mean()
    assert field_scores.loc[
        2021, ["mae", "naive_mae", "coverage"]
    ].to_numpy() == pytest.approx(expected)
    # The naive last-value baseline has lower MAE at some origins, including the latest, but not overall.
    by_origin = field_scores.groupby("origin_year").mean()
    assert len(by_origin) == 10 and (by_origin.mae < by_origin.line_mae).all()
    assert field_scores.mae.mean() < field_scores.naive_mae.mean()
    assert 0.73 <= field_scores.coverage.mean() <= 0.87
    # Use looser bounds for the total, which has only 30 forecasts from overlapping years.
    assert 0.7 <= total_scores.coverage <= 0.95
    assert total_scores.mae < 1.15 * min(total_scores.line_mae, total_scores.naive_mae)


def test_oil_predictions_outperform_naive_baseline(spark, warehouse, large_dir):
    wells_pdf = forecasting.predict_next_year_oil(
        spark, large_dir, warehouse, AS_OF
    ).toPandas()
    assert (
        np.isfinite(wells_pdf.predicted_oil_bbl).all()
        and (wells_pdf.predicted_oil_bbl >= 0).all()
    )
    log_volumes = np.log1p(wells_pdf.set_index(WELL).dropna().clip(lower=0))
    log_mae = log_volumes.sub(log_volumes.actual_oil_bbl, axis=0).abs().mean()
    assert len(log_volumes) >= 1_000
    assert log_mae.predicted_oil_bbl <= 0.95 * log_mae.last_oil_bbl
    assert tuple(warehouse.read(relations.OIL_SCORES).first()) == pytest.approx(
        (len(log_volumes), log_mae.predicted_oil_bbl, log_mae.last_oil_bbl)
    )


def test_idle_risk_meets_auc_threshold_and_is_calibrated(spark, warehouse, large_dir):
    wells_pdf = forecasting.predict_well_going_idle(
        spark, large_dir, warehouse, AS_OF
    ).toPandas()
    assert wells_pdf.idle_probability.between(0, 1).all()
    risk = wells_pdf.dropna().idle_probability
    went_idle = wells_pdf.dropna().went_idle.astype(bool)
    auc = (risk.rank()[went_idle].mean() - (went_idle.sum() + 1) / 2) / (
        ~went_idle
    ).sum()
    assert auc >= 0.66
    assert abs(risk.mean() - went_idle.mean()) <= 0.03
    assert warehouse.read(relations.IDLE_RISK_SCORES).first()[0] == pytest.approx(auc)


@pytest.mark.parametrize("model", [predictions.next_year_oil, predictions.idle_risk])
def test_future_years_do_not_leak_into_predictions(spark, sample_dir, model):
    well_years_df = inputs.well_years(spark, sample_dir, needing=())
    altered_df = well_years_df.withColumns(
        {name: when(col(YEAR) > 2023, 0).otherwise(col(name)) for name in MEASURES}
    )
    before_df, after_df = (model(df, 2023).rows for df in (well_years_df, altered_df))
    assert_same_rows(
        after_df.select(WELL, after_df.columns[-1]),
        before_df.select(WELL, before_df.columns[-1]),
    )


def test_well_type_classifier_meets_accuracy_threshold_on_held_out_wells(
    spark, warehouse, large_dir
):
    wells_df = forecasting.classify_unlisted_well_types(spark, large_dir, warehouse)
    splits_sql = f"""
        SELECT {WELL}, {TYPE}, CASE WHEN coalesce({TYPE}, 'NL') = 'NL' THEN 'unlisted'
            WHEN well_sk[1] IN ('0', '1', '2') THEN 'test' ELSE 'train' END AS split
        FROM ({sql.build_statement("build_dim_well")})
        WHERE coalesce({TYPE}, 'NL') IN ('GD', 'OD', 'NL')"""
    assert_same_rows(
        wells_df.select(WELL, TYPE, "split"), run_sql(large_dir, splits_sql)
    )
    held_out_pdf = wells_df.where("split = 'test'").toPandas()
    accuracy = (held_out_pdf.predicted_type == held_out_pdf[TYPE]).mean()
    assert accuracy >= 0.87
    assert warehouse.read(relations.WELL_TYPE_SCORES).first().accuracy == pytest.approx(
        accuracy
    )


def test_clusters_are_compact_and_converged(spark, large_dir):
    wells_pdf = forecasting.cluster_well_profiles(spark, large_dir).toPandas()
    features = wells_pdf[["log_oil", "log_gas", "log_water"]]
    centroids = features.groupby(wells_pdf.cluster).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(wells_pdf)), wells_pdf.cluster]
    assert centroids.index.tolist() == list(range(6))
    assert wells_pdf.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.27 * (
        (features - features.mean()) ** 2
    ).to_numpy().sum()


def test_model_wells_and_observed_values_match_reference_sql(spark, awkward_dir):
    def run_reference_query(query: str):
        years_sql = sql.build_statement("keyed_measures")
        idle_condition = (
            f"({OIL} = 0 AND gas_produced_mcf = 0) OR months_in_production = 0"
        )
        pairs_cte = f"""
            WITH years AS (SELECT *, {idle_condition} AS idle FROM ({years_sql})), pairs AS (
                SELECT a.*, b.{OIL} AS actual_oil_bbl, b.idle AS went_idle FROM years a
                LEFT JOIN years b ON b.{WELL} = a.{WELL} AND b.{YEAR} = 2024
                WHERE a.{YEAR} = 2023)"""
        return run_sql(awkward_dir, f"{pairs_cte} SELECT {WELL}, {query}")

    assert_same_rows(
        run_job(spark, "predict_next_year_oil", awkward_dir).drop("predicted_oil_bbl"),
        run_reference_query(
            f"{OIL} AS last_oil_bbl, actual_oil_bbl FROM pairs WHERE {OIL} > 0"
        ),
    )
    assert_same_rows(
        run_job(spark, "predict_well_going_idle", awkward_dir).drop("idle_probability"),
        run_reference_query("went_idle FROM pairs WHERE NOT idle"),
    )
    assert_same_rows(
        forecasting.cluster_well_profiles(spark, awkward_dir).select(WELL, "log_oil"),
        run_reference_query(
            f"ln(1 + greatest(sum({OIL}), 0)) AS log_oil FROM annual_production "
            f"WHERE {WELL} IS NOT NULL GROUP BY ALL"
        ),
    )
