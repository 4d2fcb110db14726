"""Test the factorisation machine against its definition, and the classifier on held-out data."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support import make_df, plan_text, sorted_tuples
from wellmart.llm.factorization import FactorizationMachine, SparseRows, fit
from wellmart.llm.quality import QualitySettings, train_classifier

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_quality_samples(n_samples):
    """Generate synthetic texts: clean at odd indices and low-quality at even indices."""
    rng = random.Random(6)
    corruptions = itertools.cycle(
        [str.upper, lambda t: t.replace(" ", "## "), lambda t: t[:9] * 60]
    )
    return [
        (str if n % 2 else next(corruptions))(random_text(rng, 60))
        for n in range(n_samples)
    ]


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(7)
    model = FactorizationMachine(0.2, rng.normal(size=9), rng.normal(size=(9, 3)))
    x = rng.normal(size=9) / 3
    pairs = itertools.combinations(range(9), 2)
    margin = 0.2 + model.weights @ x
    margin += sum(model.factors[i] @ model.factors[j] * x[i] * x[j] for i, j in pairs)
    probabilities = model.probabilities(SparseRows(np.arange(9), x, np.array([0, 9])))
    assert probabilities == pytest.approx([1 / (1 + np.exp(-margin))])


def test_factorization_machine_learns_xor():
    features = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    xor_labels = np.array([0, 1, 1, 0])
    model = fit(features, xor_labels, n_features=4, rank=8, steps=1500, seed=0)
    assert model.probabilities(features) == pytest.approx(xor_labels, abs=0.2)


def test_scores_held_out_and_edge_case_documents_row_by_row(spark):
    texts = make_quality_samples(200)
    labels = [(n, n % 2) for n in range(120)] + [
        (0, 1),
        (121, None),
        (122, 7),
        (None, 1),
        (999, 0),
    ]
    rows = [*enumerate(texts), (1, texts[1])]
    classifier = train_classifier(
        make_documents(spark, rows),
        make_df(spark, LABELS_SCHEMA, labels),
        QualitySettings(sample_rows=100),
    )
    held_out_df = make_documents(spark, list(enumerate(texts))[120:])
    filtered_df = classifier.keep_good(held_out_df, 0.3)
    assert sorted_tuples(filtered_df) == sorted_tuples(
        held_out_df.filter("doc_id % 2 = 1")
    )
    assert "Exchange" not in plan_text(filtered_df)

    edge_cases = [*EDGE_CASE_TEXTS, texts[1], texts[1] + " ##" * 400_000]
    scored_df = classifier.score(
        make_documents(spark, [(None, text) for text in edge_cases * 2])
    )
    scores = dict(sorted_tuples(scored_df, "text", "score"))
    assert scored_df.count() == 2 * len(set(sorted_tuples(scored_df, "text", "score")))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""]
    assert scores[edge_cases[-1]] < scores[edge_cases[-2]]


def test_classifier_learns_from_metadata_columns(spark):
    docs_df = make_documents(spark, [(n, "same") for n in range(40)])
    docs_df = docs_df.withColumn("source", when(col("doc_id") % 2 == 1, "library"))
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(30)])
    classifier = train_classifier(
        docs_df, labels_df, QualitySettings(metadata=("source",))
    )
    assert (
        sorted_tuples(classifier.keep_good(docs_df, 0.5), "source")
        == [("library",)] * 20
    )


@pytest.mark.parametrize("labels, share", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs_df = make_documents(spark, enumerate(make_quality_samples(3)))
    classifier = train_classifier(
        docs_df, make_df(spark, LABELS_SCHEMA, labels), QualitySettings(metadata=())
    )
    assert (
        sorted_tuples(classifier.score(docs_df), "score")
        == [(pytest.approx(share),)] * 3
    )
    assert classifier.score(make_documents(spark, [])).collect() == []
