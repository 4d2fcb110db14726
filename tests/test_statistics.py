"""Skew-resistant statistics, ranks and joins match reference computations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from tests.support import index_by_key, make_df, plan_text, sorted_tuples
from wellmart.operators import joins, ranking
from wellmart.operators.duplicates import find_duplicate_rows
from wellmart.operators.learning import area_under_roc
from wellmart.operators.quantiles import exact_quantiles
from wellmart.operators.ranking import rank_descending
from wellmart.operators.summaries import histogram

_RANDOM = np.random.default_rng(3)
SAMPLES = {
    "heavy tails": _RANDOM.standard_cauchy(2_001),
    "mostly zero": np.where(
        _RANDOM.random(1_000) < 0.7, 0, _RANDOM.integers(1, 9, 1_000)
    ),
    "narrow": 1e9 + _RANDOM.random(500),
    "on a grid": np.arange(-100, 101) / 100,
    "constant": np.full(7, 3.0),
    "single": np.array([-2.0]),
}


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        (name, float(value)) for name, values in SAMPLES.items() for value in values
    ]
    return make_df(spark, "sample string, value double", rows).repartition(5)


@pytest.mark.parametrize(
    "sorted_rows", [ranking.MAX_SORTED_ROWS, 100], ids=["whole", "split"]
)
def test_exact_quantiles_match_numpy(samples, monkeypatch, sorted_rows):
    monkeypatch.setattr(ranking, "MAX_SORTED_ROWS", sorted_rows)
    probabilities = {"least": 0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "most": 1}
    quantiles = exact_quantiles(samples, ["sample"], "value", probabilities)
    assert ("_range" in plan_text(quantiles)) == (sorted_rows < len(SAMPLES["narrow"]))
    actual = index_by_key(quantiles, "sample")
    for name, values in SAMPLES.items():
        expected = np.quantile(values, list(probabilities.values()))
        assert [actual[name][label] for label in probabilities] == pytest.approx(
            expected, rel=1e-13
        )


@pytest.mark.parametrize("name", SAMPLES)
def test_histograms_match_numpy(samples, name):
    bins = histogram(samples.filter(col("sample") == name), ["value"])
    _, lows, highs, counts = zip(
        *sorted_tuples(bins, "bin", "lo", "hi", "n"), strict=True
    )
    expected_counts, edges = np.histogram(SAMPLES[name], 50)
    assert (list(counts), [*lows, highs[-1]]) == (
        expected_counts.tolist(),
        edges.tolist(),
    )


def test_rank_is_one_plus_count_of_greater_values(samples):
    ranked = sorted_tuples(rank_descending(samples, ["sample"], "value", "place"))
    assert len(ranked) == sum(map(len, SAMPLES.values()))
    assert all(
        rank == 1 + (SAMPLES[name] > value).sum() for name, value, rank in ranked
    )


def test_roc_auc_counts_ties_as_half(spark):
    rng = np.random.default_rng(4)
    scores = rng.integers(0, 20, 600) / 20
    labels = rng.random(600) < scores
    rows = [
        *zip(scores.tolist(), labels.tolist(), strict=True),
        (0.5, None),
        (0.77, None),
    ]
    expected = (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2
    auc_df = area_under_roc(
        make_df(spark, "score double, hit boolean", rows), "score", "hit"
    )
    assert auc_df.first()[0] == pytest.approx(expected)


def test_hot_keys_beyond_the_broadcast_limit_lose_no_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    key_counts = {None: 30, "a": 9, "b": 9, "c": 9, "d": 2, "e": 1}
    df = make_df(
        spark, "key string", [(key,) for key in Counter(key_counts).elements()]
    )
    assert Counter(sorted_tuples(find_duplicate_rows(df, ["key"]))) == {
        (key, count): count for key, count in key_counts.items() if count > 1
    }


def test_hot_key_rows_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(0, 6 * joins.HOT_KEY_ROWS, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    partition_counts = (
        find_duplicate_rows(df, ["key"]).groupBy(spark_partition_id()).count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 2 * joins.HOT_KEY_ROWS
    assert max(sizes) < sum(sizes) / 4


def test_salted_join_spreads_hot_key_without_adaptive_execution(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = session.range(20_000).selectExpr("id AS key", "-id AS partner")
    joined_df = joins.join_salted(skewed_df, lookup_df, "key", "id")
    keys = [n * (n % 3 > 0) for n in range(30_000)]
    assert sorted_tuples(joined_df, "id", "partner") == [
        (n, -k) for n, k in enumerate(keys) if k < 20_000
    ]
    partition_counts = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == 0)
    )
    assert max(hot_rows for _, hot_rows in partition_counts.collect()) < 10_000 / 4
