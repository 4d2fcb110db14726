"""Models fitted with MLlib on all training rows.

A fitted regression comes back as a column expression, so scoring is ordinary generated code. Both
regressions are convex, so partitioning does not change the result. Training rows are read several
times and should be stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    exp,
    greatest,
    lit,
    struct,
)

from wellmart.operators.ranking import with_ranged_positions

# Just enough shrinkage to keep constant features and separable classes solvable.
_RIDGE_PENALTY = 1e-4


def fit_median_regression(
    training: DataFrame,
    features: Sequence[str],
    label: str,
    passes: int = 4,
    floor: float = 0.05,
) -> Column:
    """A linear estimate of the label's median, which outliers hardly move; 0 without any rows.

    Each pass is a least-squares fit in which a row weighs one over its previous absolute error,
    or over ``floor`` if that is larger.
    """
    estimate = lit(0.0)
    if training.isEmpty():
        return estimate
    regression = GeneralizedLinearRegression(
        labelCol=label, weightCol="weight", regParam=_RIDGE_PENALTY
    )
    vectors = _assemble_features(training, features)
    for _ in range(passes):
        weight = 1 / greatest(F.abs(col(label) - estimate), lit(floor))
        estimate = _linear_score(
            regression.fit(vectors.withColumn("weight", weight)), features
        )
    return estimate


def fit_logistic_regression(
    training: DataFrame, features: Sequence[str], label: str
) -> Column:
    """The chance that a boolean label is true; a constant unless both outcomes were seen."""
    count, positives = training.agg(F.count("*"), count_if(label)).first()
    if positives in (0, count):
        return lit((positives + 1) / (count + 2))
    vectors = _assemble_features(training, features).withColumn(
        "label", col(label).cast("double")
    )
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-5).fit(vectors)
    return 1 / (1 + exp(-_linear_score(model, features)))


def area_under_roc(rows: DataFrame, score: str, outcome: str) -> DataFrame:
    """One row with the exact ``area_under_roc``; null unless both outcomes occur."""
    levels = rows.groupBy(score).agg(
        F.count(outcome).alias("n"), count_if(outcome).alias("hits")
    )
    ranked = with_ranged_positions(levels, [], [score])
    return ranked.selectExpr(
        """try_divide(sum(hits * (before + (n + 1) / 2)) - sum(hits) / 2 * (sum(hits) + 1),
                      double(sum(hits)) * sum(n - hits)) AS area_under_roc"""
    )


def with_clusters(
    points: DataFrame, features: Sequence[str], clusters: int
) -> DataFrame:
    """Add each point's k-means ``cluster`` and its ``distance`` from that cluster's mean."""
    if points.isEmpty():
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    vectors = _assemble_features(points, features)
    model = KMeans(
        k=clusters, predictionCol="cluster", maxIter=100, tol=0.02, seed=1
    ).fit(vectors)
    assigned = model.transform(vectors)
    means = assigned.groupBy("cluster").agg(
        struct(*(avg(name).alias(name) for name in features)).alias("mean")
    )
    squares = " + ".join(f"pow({name} - mean.{name}, 2)" for name in features)
    # ``means`` has one row per cluster.
    return assigned.join(broadcast(means), "cluster").selectExpr(
        *points.columns, "cluster", f"sqrt({squares}) AS distance"
    )


def _assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )


def _linear_score(
    model: GeneralizedLinearRegressionModel | LogisticRegressionModel,
    features: Sequence[str],
) -> Column:
    weights = model.coefficients.toArray().tolist()
    terms = (col(name) * weight for name, weight in zip(features, weights, strict=True))
    return sum(terms, lit(model.intercept))
