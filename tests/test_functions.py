"""Unit tests for column expressions. The malformed input strings are synthetic."""

from __future__ import annotations

import hashlib
import math
import re
import sys
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from tests.support import make_df
from wellmart.functions import dates, fields, geo, numbers, text


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, dtype="string"):
        df = make_df(spark, f"place int, value {dtype}", enumerate(values))
        results = df.select("place", column_fn(col("value"))).collect()
        return [result for _, result in sorted(results)]

    return evaluate


def from_sql(build_sql):
    return lambda _: expr(build_sql("value"))


def test_sql_literal_round_trips_special_characters(spark):
    texts = ["it's", "C:\\new\\", '"', "a\r\nb", "100%_", "\\u0041", "--", ""]
    assert list(spark.range(1).selectExpr(*map(text.literal, texts)).first()) == texts


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(apply):
    cases = {
        " a b\t": "a b",
        "\u00a0\u3000é\u2028\u0085": "é",
        "\u200bzero width\x1f": "\u200bzero width\x1f",
        " \r\n": "",
        "": "",
        "~ ": "~",
        None: None,
    }
    assert apply(from_sql(fields.stripped), cases) == list(cases.values())


def test_parse_number_parses_decimals_and_returns_null_for_invalid_input(apply):
    valid_cases = {
        "1,200.5": 1200.5,
        "1,5": 15,
        "\u2003 12\t": 12,
        "2004.00": 2004,
        "1E3": 1000,
        "12.": 12,
        "-.5": -0.5,
        "+1e-2": 0.01,
        "-Inf": -math.inf,
        "INFINITY": math.inf,
        "1e999": math.inf,
    }
    invalid_inputs = [
        "",
        " ",
        ",",
        ".",
        "1d",
        "1f",
        "NaN",
        "0x1p3",
        "0X1P3",
        "1 2",
        "1e",
        "١٢",
        ", 1",
        None,
    ]
    parsed = apply(from_sql(fields.number), [*valid_cases, *invalid_inputs])
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parse_number_matches_python_reference_on_random_input(apply):
    def parse_in_python(value: str) -> float | None:
        cleaned = value.strip().replace(",", "")
        is_decimal = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned)
        return float(cleaned) if is_decimal else None

    rng, alphabet = Random(1), "0011229.,eE+-xpd \t"
    values = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(5_000)]
    assert apply(from_sql(fields.number), values) == [
        parse_in_python(value) for value in values
    ]


def test_not_whole_flags_fractions_and_values_outside_safe_integer_range(apply):
    values = [3.0, -0.0, 2.0**53, 2.5, 2.0**53 + 2, math.inf, None]
    assert apply(numbers.not_whole, values, "double") == [False] * 3 + [True] * 3 + [
        None
    ]


def test_clip_preserves_nulls(apply):
    clipped = apply(
        lambda value: numbers.clip(value, -1.0, 1.0), [-3.0, 0.5, 3.0, None], "double"
    )
    assert clipped == [-1, 0.5, 1, None]


def test_magnitude_buckets_are_monotonic(apply):
    magnitudes = [
        5e-324,
        1e-300,
        0.5,
        1.0,
        1.001,
        1.01,
        1e300,
        sys.float_info.max,
        math.inf,
    ]
    values = [
        *(-magnitude for magnitude in reversed(magnitudes)),
        -0.0,
        0.0,
        *magnitudes,
    ]
    buckets = apply(numbers.magnitude_bucket, values, "double")
    assert buckets == sorted(buckets)
    assert buckets[values.index(1.0)] < buckets[values.index(1.01)]


def test_decade_label_floors_positive_and_negative_years(apply):
    labels = apply(dates.decade_label, [2010, 2019, -5, None], "bigint")
    assert labels == ["2010s", "2010s", "-10s", None]


def test_first_day_is_null_for_out_of_range_years(apply):
    days = apply(dates.first_day, [2024, 0, 10_000, 10**15], "bigint")
    assert days == [date(2024, 1, 1), None, None, None]


def test_utc_date_ignores_session_time_zone(apply):
    timestamps = [
        datetime(2025, 1, 31, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    assert apply(dates.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_parse_position_returns_first_well_formed_pair_if_in_range(apply):
    cases = {
        "Ash, ZZ (40.5, -50.25)": (40.5, -50.25),
        "(40, 50) (-90.0, 180.0)": (-90, 180),
        "(90.1, 0.0) (1.0, 1.0)": None,
        "(1.0,2.0)": None,
        "(1.0, 2.0": None,
        None: None,
    }
    assert apply(geo.parse_position, cases) == list(cases.values())


def test_match_text_uppercases_ascii_strips_punctuation_and_keeps_non_ascii_letters(
    apply,
):
    assert apply(text.match_text, ["Fuß & Söhne,\u00a0Inc. 2", " -"]) == [
        "FUßSöHNEINC2",
        "",
    ]


def test_surrogate_key_is_md5_of_utf8_text(apply):
    assert apply(text.surrogate_key, ["é1", None]) == [
        hashlib.md5("é1".encode()).hexdigest(),
        None,
    ]
