"""Test secret scanning against Python's ``re`` and a brute-force entropy calculation.

Every credential in this file is fake.
"""

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from wellmart.llm.secret_scan import CHARACTER_CLASSES, find_secrets, peak_entropy

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
RANDOM_KEY = "q7Xv2LpZ9mKd4RtYw8NbC3hJ5sGf"


def reference_rule_spans(text, whole_matches=False):
    return [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


def reference_peak_entropy(text, window_size):
    return max(
        -sum(
            n / window_size * math.log2(n / window_size)
            for n in Counter(text[start : start + window_size]).values()
        )
        for start in range(len(text) - window_size + 1)
    )


def reference_entropy_spans(text):
    return [
        (char_class.kind, *match.span())
        for char_class in CHARACTER_CLASSES
        for match in re.finditer(f"[{re.escape(char_class.alphabet)}]+", text or "")
        if len(match[0]) >= char_class.window
        and reference_peak_entropy(match[0], char_class.window) >= char_class.min_bits
    ]


def scan(spark, texts, **options):
    findings_df = make_documents(spark, [(1, text) for text in texts]).select(
        find_secrets(col("text"), **options)
    )
    return [list(map(tuple, row[0])) for row in findings_df.collect()]


def test_spans_match_reference_implementation(spark):
    rng = random.Random(1)
    parts = [
        "password",
        "TOKEN",
        "Api_Key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀é",
        "AKIA",
    ]
    parts += [
        "abc",
        "0123456789abcdef",
        "9f8e7d6c",
        "ZX7Q2M4KJB5WHT3RN6VDYGPL",
        RANDOM_KEY,
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "token=token: abcdefg", texts[0]]
    expected = [
        sorted(reference_rule_spans(t) + reference_entropy_spans(t), key=lambda s: s[1])
        for t in texts
    ]
    assert len({span[0] for spans in expected for span in spans}) == 6
    assert scan(spark, texts, allow_list=()) == expected


def test_span_covers_assigned_value_in_code_point_offsets(spark):
    assert scan(spark, ["😀 Passwd = 'hunter22'"]) == [[("assign", 12, 20)]]


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_sliding_window_peak_entropy_matches_brute_force(spark, characters):
    rng = random.Random(2)
    texts = [
        "".join(
            rng.choices(
                characters.alphabet[:alphabet_size], k=characters.window + extra_length
            )
        )
        for alphabet_size in (1, 3, 99)
        for extra_length in (0, 1, 300)
    ]
    entropy_df = make_documents(spark, enumerate(texts)).select(
        peak_entropy(col("text"), characters)
    )
    expected = [reference_peak_entropy(text, characters.window) for text in texts]
    assert [row[0] for row in entropy_df.collect()] == pytest.approx(expected, abs=1e-8)


def test_detects_key_inside_low_entropy_padding(spark):
    assert scan(spark, ["z" * 500 + RANDOM_KEY + "z" * 500]) == [
        [("entropy_base64", 0, 1028)]
    ]


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "QuickBrownFoxJumpsOverLazyDog",
        "/usr/lib/jvm/quick_brown_fox/v2",
        f"EXAMPLE{RANDOM_KEY}",
        "31415926535897932384620",
    ]
    assert all(scan(spark, false_positives, allow_list=()))
    assert not any(scan(spark, false_positives))
    assert scan(spark, ["secret=EXAMPLE"]) == [[("assign", 7, 14)]]


def test_detects_all_secrets_in_very_long_text(spark):
    text = "é token=abcdef and so on " * 30_000 + "word" * 20_000
    assert scan(spark, [text]) == [reference_rule_spans(text)]


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []) == []
