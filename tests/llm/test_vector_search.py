"""Tests for bit-sliced arithmetic and vector search against plain matrix products."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import sorted_tuples
from wellmart.llm import bit_slices, sql
from wellmart.llm.vector_search import build_index, search


def make_vectors(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def brute_force_top_k(rows, queries, k):
    def score(a, b):
        return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))

    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in sorted(queries)
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-score(query, vector), row_id)
                for row_id, vector in rows
                if row_id != query_id
            )[:k],
            1,
        )
    ]


@pytest.mark.parametrize(
    "rows, columns, spread", [(1, 1, 1), (64, 3, 2), (201, 17, 10**6)]
)
def test_bit_sliced_sums_match_matrix_product(rows, columns, spread):
    rng = np.random.default_rng(4)
    values = rng.integers(0, spread, (rows, columns))
    weights = rng.integers(-spread, spread, (9, columns))
    sums, offsets = bit_slices.weighted_sums(bit_slices.to_bit_slices(values), weights)
    query_idx, row_idx = np.indices((9, rows)).reshape(2, -1)
    actual = bit_slices.values_at(sums, query_idx, row_idx) + offsets[query_idx]
    assert actual.tolist() == (weights @ values.T).ravel().tolist()


@pytest.mark.parametrize("levels", [2, 400], ids=["many ties", "few ties"])
def test_search_across_tiles_matches_brute_force(spark, levels):
    rng = np.random.default_rng(5)
    embeddings = (rng.integers(-levels, levels, (900, 6)) + 0.5) / 256
    rows = list(zip((rng.permutation(900) - 100).tolist(), embeddings.tolist()))
    index = build_index(make_vectors(spark, rows), block_rows=70)
    result_df = search(index, make_vectors(spark, rows[:45]), k=5, block_queries=16)
    assert sorted_tuples(result_df) == brute_force_top_k(rows, rows[:45], 5)


def test_search_handles_edge_cases_and_skips_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, -2.0]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [5e6, -5e6]),
        (5, [0.5] * 3000),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [1e30]]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0]),
        *zip(itertools.count(6), invalid_vectors),
    ]
    result_df = search(
        build_index(make_vectors(spark, rows).coalesce(1)),
        make_vectors(spark, rows),
        k=9,
    )
    assert sorted_tuples(result_df) == brute_force_top_k(
        [*valid_rows, valid_rows[0]], valid_rows, 9
    )


def test_search_returns_no_rows_for_empty_input_or_self_match(spark):
    single_df = make_vectors(spark, [(1, [1.0])])
    empty_df = make_vectors(spark, [])
    for vectors_df, queries_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert search(build_index(vectors_df), queries_df, k=3).count() == 0
