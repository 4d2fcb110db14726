"""Models trained across all wells, with evaluation metrics on holdout data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expm1,
    expr,
    lit,
    sort_array,
    when,
)

from wellmart.filings import (
    GAS,
    HAS_KEY,
    IS_IDLE,
    MONTHS,
    OIL,
    TYPE,
    VOLUMES,
    WATER,
    WELL,
    YEAR,
)
from wellmart.functions.numbers import clip, log_volume
from wellmart.operators import learning
from wellmart.operators.summaries import totals_by
from wellmart.plans.lifecycle import WELL_TIMELINE
from wellmart.plans.star import build_well_profiles
from wellmart.sources.scratch import materialize
from wellmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PROFILE_CLUSTERS = 6
# Approximate thousand cubic feet (Mcf) of gas per barrel of oil equivalent (BOE).
_MCF_PER_BARREL = 6
_LOG_VOLUMES = {OIL: "log_oil", GAS: "log_gas", WATER: "log_water"}


@dataclass(frozen=True)
class Predictions:
    """Per-well predictions, with one row of ``scores`` evaluated on the holdout wells or year."""

    rows: DataFrame
    scores: DataFrame

    def report(self, warehouse: Warehouse, relation: str) -> DataFrame:
        """Write and log the scores, and return the predictions."""
        saved_scores = warehouse.write(relation, self.scores)
        log.info("Held-out scores in %s: %s", relation, saved_scores.first().asDict())
        return self.rows


def next_year_oil(well_years: DataFrame, last_year: int) -> Predictions:
    """Predict next year's oil for wells that produced oil in ``last_year``.

    A well's baseline (``level``) is the median of its last three annualised rates, which is robust
    to one partial or misreported year. A median regression across all wells predicts next year's
    deviation from that baseline. Years after ``last_year`` are used only for evaluation.
    """
    history = _with_next_year_outcome(
        well_years, last_year, log_volume(col(OIL))
    ).filter(f"{OIL} > 0")
    log_rate = log_volume(expr(f"{OIL} * 12 / if({MONTHS} > 0, {MONTHS}, 12)"))
    lagged_rates = [
        coalesce(F.lag(log_rate, lag).over(WELL_TIMELINE.ordered), log_rate)
        for lag in range(3)
    ]
    baseline = col("level")
    features = {
        **{
            f"gap_{lag}": clip(col("rates")[lag] - baseline, -0.5, 0.5)
            for lag in range(3)
        },
        "youth": 1 / count("*").over(WELL_TIMELINE.so_far),
        "uptime": _uptime(),
        "usual_uptime": avg(_uptime()).over(WELL_TIMELINE.so_far),
    }
    examples = materialize(
        history.withColumn("rates", array(*lagged_rates))
        .withColumn("level", sort_array("rates")[1])
        .withColumns(features)
        .selectExpr(
            WELL, YEAR, OIL, "level", "next_year - level AS departure", *features
        )
    )
    predicted_deviation = learning.fit_median_regression(
        examples.filter("departure IS NOT NULL"), list(features), "departure"
    )
    predictions = materialize(
        _join_holdout_outcome(
            examples, well_years, last_year, f"{OIL} AS actual_oil_bbl"
        ).select(
            WELL,
            col(OIL).alias("last_oil_bbl"),
            "actual_oil_bbl",
            expm1(clip(baseline + predicted_deviation, 0.0, 700.0)).alias(
                "predicted_oil_bbl"
            ),
        )
    )

    def mean_absolute_log_error(prediction_column: str) -> Column:
        return avg(
            F.abs(
                log_volume(col(prediction_column)) - log_volume(col("actual_oil_bbl"))
            )
        )

    scores = predictions.agg(
        count("actual_oil_bbl").alias("wells"),
        mean_absolute_log_error("predicted_oil_bbl").alias("log_error"),
        mean_absolute_log_error("last_oil_bbl").alias("log_error_of_last_value"),
    )
    return Predictions(predictions, scores)


def idle_risk(well_years: DataFrame, last_year: int) -> Predictions:
    """Predict the probability that a well productive in ``last_year`` is idle the next year.

    A logistic regression is trained on all earlier productive years with a next-year filing.
    Low output and partial years indicate risk. Later years are used only for evaluation.
    """
    is_idle = expr(IS_IDLE)
    log_boe = log_volume(
        expr(f"greatest({OIL}, 0) + greatest({GAS}, 0) / {_MCF_PER_BARREL}")
    )
    trend = coalesce(log_boe - WELL_TIMELINE.previous(log_boe), lit(0.0))
    features = {
        "output": log_boe,
        **{feature: log_volume(col(name)) for name, feature in _LOG_VOLUMES.items()},
        "trend": clip(trend, -1.0, 1.0),
        "uptime": _uptime(),
        "short_year": expr(f"double({MONTHS} < 12)"),
        "idle_share": avg(is_idle.cast("double")).over(WELL_TIMELINE.so_far),
        "log_age": F.log(count("*").over(WELL_TIMELINE.so_far)),
    }
    examples = materialize(
        _with_next_year_outcome(well_years, last_year, is_idle)
        .withColumns(features)
        .filter(~is_idle)
        .select(WELL, YEAR, "next_year", *features)
    )
    idle_probability = learning.fit_logistic_regression(
        examples.filter("next_year IS NOT NULL"), list(features), "next_year"
    )
    predictions = materialize(
        _join_holdout_outcome(
            examples, well_years, last_year, f"{IS_IDLE} AS went_idle"
        ).select(WELL, "went_idle", idle_probability.alias("idle_probability"))
    )
    scores = learning.area_under_roc(predictions, "idle_probability", "went_idle")
    return Predictions(predictions, scores)


def predict_well_types(well_years: DataFrame) -> Predictions:
    """Predict gas (``GD``) or oil (``OD``) for wells whose type is ``NL`` or null.

    A logistic regression trained on the production of labelled wells gives the probability of oil.
    Labelled wells whose hash key starts with 0, 1 or 2 are held out, so the split is deterministic.
    """
    features = {
        **{
            f"usual_{name}": f"log1p(least(greatest(avg({name}), 0), 1e300))"
            for name in VOLUMES
        },
        **{f"years_with_{name}": f"avg(double({name} > 0))" for name in VOLUMES},
    }
    wells = materialize(
        build_well_profiles(well_years, [TYPE], features)
        .filter(f"{TYPE} IS NULL OR {TYPE} IN ('GD', 'OD', 'NL')")
        .selectExpr(
            WELL,
            TYPE,
            f"""CASE WHEN {TYPE} IS NULL OR {TYPE} = 'NL' THEN 'unlisted'
                     WHEN well_sk < '3' THEN 'test' ELSE 'train' END AS split""",
            f"{TYPE} = 'OD' AS is_oil",
            *features,
        )
    )
    oil_probability = learning.fit_logistic_regression(
        wells.filter("split = 'train'"), list(features), "is_oil"
    )
    predictions = wells.select(
        WELL, TYPE, "split", oil_probability.alias("oil_probability")
    ).withColumn("predicted_type", expr("if(oil_probability >= 0.5, 'OD', 'GD')"))
    scores = predictions.filter("split = 'test'").selectExpr(
        "count(*) AS wells", f"avg(double(predicted_type = {TYPE})) AS accuracy"
    )
    return Predictions(predictions, scores)


def cluster_production_profiles(
    staged: DataFrame, num_clusters: int = PROFILE_CLUSTERS
) -> DataFrame:
    """Segment wells by k-means on the logarithms of their lifetime oil, gas and water."""
    features = totals_by(staged, [WELL], VOLUMES).select(
        WELL,
        *(
            log_volume(col(name)).alias(feature)
            for name, feature in _LOG_VOLUMES.items()
        ),
    )
    return learning.with_clusters(
        materialize(features), list(_LOG_VOLUMES.values()), num_clusters
    )


def _uptime() -> Column:
    return expr(f"greatest({MONTHS}, 0) / 12")


def _with_next_year_outcome(
    well_years: DataFrame, last_year: int, outcome: Column
) -> DataFrame:
    """Keep years through ``last_year``, then add the following year's outcome as ``next_year``."""
    has_next_year = WELL_TIMELINE.following(YEAR) - 1 == col(YEAR)
    return well_years.filter(f"{HAS_KEY} AND {YEAR} <= {last_year}").withColumn(
        "next_year", when(has_next_year, WELL_TIMELINE.following(outcome))
    )


def _join_holdout_outcome(
    examples: DataFrame, well_years: DataFrame, last_year: int, outcome_expr: str
) -> DataFrame:
    holdout = well_years.filter(col(YEAR) == last_year + 1).selectExpr(
        WELL, outcome_expr
    )
    return examples.filter(col(YEAR) == last_year).join(holdout, WELL, "left")
