"""Test suffix sorting against ``sorted``, and repeat removal against brute-force substring counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    replace_random_words,
)
from tests.support import sorted_tuples
from wellmart.llm.repeats import remove_repeats
from wellmart.llm.suffixes import compute_bucket_pointers


def brute_force_remove_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    substring_hashes = [
        [hash(t[start : start + length]) for start in range(len(t) - length + 1)]
        for t in texts
    ]
    counts = Counter(
        substring_hash
        for doc_hashes in substring_hashes
        for substring_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(rows, texts, substring_hashes):
        removal_mask = bytearray(len(text))
        for start, substring_hash in enumerate(doc_hashes):
            if counts[substring_hash] > 1:
                removal_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), tuple(
            run.span() for run in re.finditer(b"\1+", removal_mask)
        ), kept_bytes


def assert_matches_reference(spark, rows, length, **options):
    actual = remove_repeats(make_documents(spark, rows), length, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in actual
    ]
    assert Counter(actual) == Counter(brute_force_remove_repeats(rows, length))


@given(
    st.lists(st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 9]), min_size=1),
    st.integers(1, 50),
)
def test_bucket_pointers_order_suffixes_by_prefix(parts, depth):
    text = b"".join(parts)
    pointers = compute_bucket_pointers(
        np.frombuffer(text, np.uint8), np.arange(len(text), 0, -1), depth
    )
    buckets = sorted(
        {
            (text[start : start + depth], pointers[start])
            for start in range(len(text) - depth + 1)
        }
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(buckets, buckets[1:]))


def test_repeat_must_reach_min_length_within_one_document(spark):
    rows = [
        (1, "<abcde>"),
        (2, "[abcde]"),
        (3, "(wxyz)"),
        (4, "{wxyz}"),
        (5, "ab"),
        (6, "cde"),
    ]
    result_df = remove_repeats(
        make_documents(spark, rows).coalesce(1), length=5
    ).orderBy("doc_id")
    assert [
        row.kept for row in result_df.collect()
    ] == b"<> [] (wxyz) {wxyz} ab cde".split()


@pytest.mark.parametrize(
    "bucket_segments", [1024, 2], ids=["whole buckets", "split buckets"]
)
def test_remove_repeats_matches_brute_force(spark, bucket_segments):
    rng = random.Random(13)
    passage = random_text(rng, 70)
    base = random_text(rng, 400)
    long_text = random_text(rng, 70_000)
    letters = "".join(rng.choices("abcdefgh", k=1300))
    quotes = [passage[rng.randrange(150) :][:450] for _ in range(40)]
    texts = [random_text(rng, 30) + quote + random_text(rng, 30) for quote in quotes]
    texts += [
        replace_random_words(rng, base, n_replacements) for n_replacements in range(12)
    ]
    texts += [
        f"{sep}{letters[:399]}{sep}{letters[400:800]}{sep}{letters[850:1251]}{sep}"
        for sep in "<>"
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        "é" * 3000,
        f"start {'to be ' * 500} end",
        "0123456789" * 40,
    ]
    texts += [
        long_text + long_text[5000:5500],
        long_text[32_000:70_000],
        *EDGE_CASE_TEXTS,
    ]
    duplicate_text = random_text(rng, 90)
    rows = [
        *enumerate(texts),
        (-1, duplicate_text),
        (-1, duplicate_text),
        (-1, random_text(rng, 90)),
        (None, passage),
    ]
    assert_matches_reference(spark, rows, 400, bucket_segments=bucket_segments)


def test_removes_frequent_random_repeats_with_small_alphabet(spark):
    rng = random.Random(14)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(400)))) for n in range(300)]
    assert_matches_reference(spark, rows, 25, bucket_segments=100)


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [], 400)
