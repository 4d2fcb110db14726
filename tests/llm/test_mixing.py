"""Test temperature mixing against hand-computed weights and sampling invariants."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, sorted_tuples
from wellmart.llm.mixing import MixtureSettings, mix_documents, plan_draws

SOURCE_SIZES = {"web": 2000, "books": 150, None: 40}


def make_source_documents(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, source string, text string", rows)
    )


@pytest.fixture
def corpus(spark):
    rng = random.Random(12)
    sources = Counter(SOURCE_SIZES).elements()
    return make_source_documents(
        spark,
        [(n, source, "w " * rng.randint(0, 40)) for n, source in enumerate(sources)],
    )


def entropy(weights):
    probabilities = np.array(list(weights)) / sum(weights)
    return -probabilities @ np.log2(probabilities)


def test_exponent_is_bounded_by_max_epochs():
    # An exponent of 1/2 weights sources of 900 and 100 tokens 3:1, so the smaller gets 250 tokens (2.5 epochs).
    token_counts = np.array([100.0, 900.0])
    source_counts = np.ones(2)
    assert MixtureSettings(flattening=1, max_epochs=2.5).exponent(
        token_counts, source_counts
    ) == pytest.approx(0.5)
    assert MixtureSettings(flattening=0).exponent(
        token_counts, source_counts
    ) == pytest.approx(1)
    assert (
        MixtureSettings(flattening=1, max_epochs=9).exponent(
            token_counts, source_counts
        )
        < 1e-6
    )


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError):
        MixtureSettings(budget=3, max_epochs=2)


def test_draws_meet_target_entropy_and_fill_quotas_in_block_order(corpus):
    settings = MixtureSettings(budget=1.2, flattening=0.5, max_epochs=20)
    tokens_by_source = Counter()
    for row in corpus.collect():
        tokens_by_source[row.source] += len(row.text.split()) + 1
    draws_by_source = defaultdict(list)
    for draw in plan_draws(corpus, settings).orderBy("token_offset").collect():
        draws_by_source[draw.source].append(draw)

    weights = [draws[0].weight for draws in draws_by_source.values()]
    assert entropy(weights) == pytest.approx(
        (entropy(tokens_by_source.values()) + np.log2(3)) / 2
    )
    for source, draws in draws_by_source.items():
        end_offsets = np.cumsum([draw.n_tokens for draw in draws])
        assert [draw.token_offset for draw in draws] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] == pytest.approx(
            draws[0].weight * 1.2 * tokens_by_source.total(), abs=21
        )
        blocks = [(draw.epoch, draw.block) for draw in draws]
        assert sum(a != b for a, b in zip(blocks, blocks[1:])) == len(set(blocks)) - 1
        epoch_orders = [
            tuple(d.doc_id for d in draws if d.epoch == n)
            for n in range(draws[-1].epoch)
        ]
        assert all(
            len(set(order)) == len(order) == SOURCE_SIZES[source]
            for order in epoch_orders
        )
        assert len(set(epoch_orders)) == len(epoch_orders)
    assert draws_by_source["web"][-1].epoch == 0 and draws_by_source[None][-1].epoch > 1


def test_draws_depend_on_seed_but_not_partitioning(corpus):
    draws = sorted_tuples(plan_draws(corpus))
    assert sorted_tuples(plan_draws(corpus.repartition(5))) == draws
    assert sorted_tuples(plan_draws(corpus, MixtureSettings(seed=1))) != draws


def test_mix_documents_preserves_columns_and_respects_max_epochs(corpus):
    row_counts = Counter(
        sorted_tuples(
            mix_documents(corpus, MixtureSettings(flattening=1, max_epochs=2))
        )
    )
    assert set(row_counts) < set(sorted_tuples(corpus))
    assert max(row_counts.values()) == 2


def test_draws_include_all_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (1, None, None),
        (None, None, ""),
        (2, None, "w " * 500_000),
    ]
    draws_df = plan_draws(make_source_documents(spark, rows))
    assert sorted_tuples(draws_df, "doc_id", "n_tokens") == [
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 500_001),
    ]
    assert plan_draws(make_source_documents(spark, [])).count() == 0


@pytest.mark.parametrize("hot_id", [7, None])
def test_skewed_doc_id_is_distributed_across_blocks(spark, hot_id):
    docs_df = make_source_documents(
        spark, [(n, "web", "w") for n in [*range(10, 10_010), *[hot_id] * 5000]]
    )
    draws = plan_draws(docs_df).toArrow()
    assert sorted_tuples(draws, "doc_id") == sorted_tuples(docs_df, "doc_id")
    assert sorted(draws["token_offset"].to_pylist()) == list(range(0, 30_000, 2))
    assert np.bincount(draws["block"]).max() < 200


def test_duplicate_id_resolves_to_shortest_row(spark):
    docs_df = make_source_documents(
        spark, [(1, "web", "a b c"), (1, "web", "a"), (None, "web", "b")]
    )
    assert sorted_tuples(mix_documents(docs_df), "doc_id", "text") == [
        (1, "a"),
        (1, "a"),
    ]
