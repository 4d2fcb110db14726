"""Test spaced-seed overlap detection against a brute-force comparison of all windows."""

import itertools
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    replace_random_words,
)
from tests.support import make_df, sorted_tuples
from wellmart.llm.decontamination import (
    OverlapSettings,
    drop_contaminated,
    find_overlaps,
    mark_contaminated,
)


def items(spark, texts):
    return make_df(spark, "item_id bigint, text string", enumerate(texts))


def words_of(text):
    return np.array(
        [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())]
    )


def brute_force_overlap(text, benchmark):
    words = words_of(text)
    covered_positions = set()
    matched_ids = []
    for item_id, item_words in enumerate(map(words_of, benchmark)):
        window_size = min(len(item_words), 13)
        if 8 <= window_size <= len(words):
            windows = sliding_window_view(words, window_size)
            mismatches = windows[:, None] != sliding_window_view(
                item_words, window_size
            )
            for start in np.flatnonzero(
                mismatches.sum(2).min(1) <= (2 if window_size == 13 else 0)
            ):
                covered_positions.update(range(start, start + window_size))
                matched_ids.append(item_id)
    return bool(matched_ids), len(covered_positions), min(matched_ids, default=None)


@pytest.fixture(
    params=[OverlapSettings(), OverlapSettings(seed_contexts=0)],
    ids=["default", "all seeds crowded"],
)
def overlap(request):
    return request.param


def test_mark_contaminated_matches_brute_force(spark, overlap):
    rng = random.Random(8)
    benchmark = [random_text(rng, n_words) for n_words in (7, 8, 12, 13, 14, 25, 60)]
    quotes = [
        replace_random_words(rng, t, rng.randint(0, len(t.split()) // 3))
        for t in benchmark * 30
    ]
    texts = [
        f"{random_text(rng, n % 3 * 9)} {q} {random_text(rng, n % 2)}"
        for n, q in enumerate(quotes)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        benchmark[5].upper().replace(" ", "”,\n"),
        " ".join(benchmark),
    ]
    benchmark += [*EDGE_CASE_TEXTS, benchmark[5]]
    result_df = mark_contaminated(
        make_documents(spark, enumerate(texts)), items(spark, benchmark), overlap
    )
    expected = [
        (n, *brute_force_overlap(text, benchmark)) for n, text in enumerate(texts)
    ]
    assert 50 < sum(row[1] for row in expected) < 170
    assert sorted_tuples(result_df) == expected


def test_detects_overlap_with_two_substitutions_but_not_three(spark, overlap):
    item = random_text(random.Random(9), 13)
    substitutions = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    texts = [
        " ".join("x" if n in indices else w for n, w in enumerate(item.split()))
        for indices in substitutions
    ]
    result_df = mark_contaminated(
        make_documents(spark, enumerate(texts)), items(spark, [item]), overlap
    )
    expected = [(n, len(indices) < 3) for n, indices in enumerate(substitutions)]
    assert sorted_tuples(result_df, "doc_id", "contaminated") == expected


def test_distinguishes_items_with_shared_prompt(spark):
    rng = random.Random(12)
    prompt = random_text(rng, 9)
    benchmark = [f"{prompt} {random_text(rng, 1 + n % 12)}" for n in range(60)]
    quotes = [
        replace_random_words(rng, item, n % 4)
        for n, item in enumerate([*benchmark, prompt, prompt])
    ]
    texts = [
        f"{random_text(rng, n % 2 * 5)} {q} {random_text(rng, n % 3)}"
        for n, q in enumerate(quotes)
    ]
    result_df = mark_contaminated(
        make_documents(spark, enumerate(texts)), items(spark, benchmark)
    )
    expected = [
        (n, *brute_force_overlap(text, benchmark)) for n, text in enumerate(texts)
    ]
    assert 20 < sum(row[1] for row in expected) < 55
    assert sorted_tuples(result_df) == expected


def test_shared_prompt_does_not_cause_join_fan_out(spark):
    prompt = random_text(random.Random(13), 12)
    docs_df = make_documents(spark, [(1, f"{prompt} and so on")])
    overlaps_50_df, overlaps_500_df = (
        find_overlaps(
            docs_df, items(spark, [f"{prompt} {n} {n} {n}" for n in range(n_items)])
        )
        for n_items in (50, 500)
    )
    assert 0 < overlaps_50_df.count() == overlaps_500_df.count()


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="No mask survives"):
        OverlapSettings(masks=("1111111",))


def test_drop_contaminated_filters_per_document_and_scans_full_text(spark):
    rng = random.Random(10)
    item = random_text(rng, 14)
    halves = [" ".join(half) for half in (item.split()[:7], item.split()[7:])]
    clean = [(1, halves[0]), (2, halves[1]), (3, None), (3, None)]
    contaminated = [
        (4, f"{random_text(rng, 100_000)} {item}"),
        (5, item),
        (5, "other"),
        (None, item),
    ]
    result_df = drop_contaminated(
        make_documents(spark, clean + contaminated).coalesce(1), items(spark, [item])
    )
    assert sorted_tuples(result_df) == sorted_tuples(make_documents(spark, clean))


def test_empty_tables(spark):
    text = random_text(random.Random(11), 20)
    assert (
        mark_contaminated(make_documents(spark, []), items(spark, [text])).count() == 0
    )
    result_df = mark_contaminated(make_documents(spark, [(1, text)]), items(spark, []))
    assert sorted_tuples(result_df) == [(1, False, 0, None)]
