"""Test near-duplicate clustering against a brute-force comparison of all pairs."""

import itertools
import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    replace_random_words,
)
from tests.support import sorted_tuples
from wellmart.llm import set_join, sql
from wellmart.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = random_text(rng, 200)
    passage = random_text(rng, 80)
    long_text = random_text(rng, 120_000)
    variants = [replace_random_words(rng, base, rng.randint(1, 9)) for _ in range(120)]
    edit_chain = itertools.accumulate(
        [random_text(rng, 200), *range(25)],
        lambda t, _: replace_random_words(rng, t, 3),
    )
    shared_prefix = [
        f"{passage} {random_text(rng, rng.randint(3, 25))}" for _ in range(60)
    ]
    words = random_text(rng, 104).split()
    at_threshold = [" ".join(words[:n_words]) for n_words in (104, 84, 67)]
    special_cases = [
        long_text,
        long_text + " end",
        "TWO\twords",
        "x" * 700_000,
        "ÄÖÜ",
        "äöü",
        *[base.upper()] * 30,
    ]
    texts = [
        *variants,
        *edit_chain,
        *shared_prefix,
        *at_threshold,
        *special_cases,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(), SimilaritySettings(3, 85, small_bucket=2)]
)
def test_clusters_match_brute_force(spark, texts, similarity):
    result_df = find_near_duplicates(
        make_documents(spark, enumerate(texts)), similarity
    )
    assert sorted_tuples(result_df) == brute_force_components(texts, similarity)


def test_deduplicates_ids_and_drops_null_ids(spark):
    rows = [(5, "a b"), (5, "a b"), (2, "A B"), (None, "a b"), (9, "c"), (9, "d")]
    result_df = find_near_duplicates(make_documents(spark, rows))
    assert sorted_tuples(result_df) == [
        (2, 1, 2, True),
        (5, 1, 2, False),
        (9, 1, 9, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).count() == 0


def test_half_keys_are_derived_from_threshold_and_miss_probability():
    assert [
        SimilaritySettings(percent=percent).half_keys for percent in (80, 85, 100)
    ] == [24, 19, 2]
    with pytest.raises(ValueError):
        SimilaritySettings(percent=0)


def test_shared_passage_produces_no_prefix_postings(spark):
    shingles_df = spark.range(300).selectExpr(
        "id AS doc_id",
        "concat(sequence(-70L, -1L), sequence(id * 30, id * 30 + 29)) AS shingles",
    )
    assert set_join.build_prefix_postings(shingles_df, 80).count() == 0


def test_cluster_generates_one_candidate_pair_per_near_duplicate(spark):
    shingles_df = spark.range(300).selectExpr(
        "id AS doc_id", "array_append(sequence(-99L, -1L), id) AS shingles"
    )
    postings_df = set_join.build_prefix_postings(shingles_df, 80)
    assert set_join.generate_leader_pairs(postings_df).distinct().count() == 299
    assert (
        set_join.generate_cross_component_pairs(
            postings_df.selectExpr("*", "0 AS component"), 80
        ).count()
        == 0
    )


def test_cluster_just_below_threshold_generates_few_candidate_pairs(spark):
    rng = random.Random(22)
    base = [rng.getrandbits(63) for _ in range(100)]
    shingle_sets = [
        rng.sample(base, 91) + [rng.getrandbits(63) for _ in range(9)]
        for _ in range(300)
    ]
    shingles_df = spark.createDataFrame(
        enumerate(shingle_sets), "doc_id long, shingles array<long>"
    )
    postings_df = set_join.build_prefix_postings(shingles_df, 80).selectExpr(
        "*", "doc_id AS component"
    )
    assert set_join.generate_cross_component_pairs(postings_df, 80).count() < 300


def test_duplicate_id_keeps_text_used_for_comparison(spark):
    rng = random.Random(21)
    texts = [random_text(rng, 30) for _ in range(40)]
    # Each id >= 20 has two texts: the first duplicates an earlier document and the second is unique.
    rows = [
        *((n, texts[n % 20]) for n in range(40)),
        *((n, texts[n]) for n in range(20, 40)),
    ]
    deduplicated = sorted_tuples(
        drop_near_duplicates(make_documents(spark, rows).coalesce(1)), "text"
    )
    assert 20 < len(deduplicated) == len(set(deduplicated))
