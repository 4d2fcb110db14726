"""Test the Simple-8b encoding for token files: word layout and lossless round trips."""

import itertools
import os
import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.support import sorted_tuples
from wellmart.llm import simple8b

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u2028",
    "'s",
    "'",
    ".",
    "!",
    "×",
    "é",
    "Ж",
]
EDGE_CASE_FRAGMENTS += [
    "word",
    "I",
    "7",
    "中",
    "😀",
    "ÿ",
    "\u0301",
    "<|endoftext|>",
    "#",
    "-",
    "_",
    "'ll",
]


@pytest.fixture
def small_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_word_packs_selector_in_high_bits_and_values_from_low_bits():
    packed = simple8b.encode(np.array([4000, 1, 2, 3, 50_000, 4000], np.uint32))
    assert packed.words[0] == 11 << 60 | 0 << 48 | 4 << 36 | 3 << 24 | 2 << 12 | 4001
    assert (
        packed.words[packed.block_offsets[1]]
        == 12 << 60 | 50_000 - simple8b.ESCAPE_THRESHOLD
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 32), st.integers(0, 2), st.integers(1, 600)),
        max_size=9,
    )
)
def test_arbitrary_ids_round_trip(runs):
    ids = [
        max(2**bit_width - 1 - delta, 0)
        for bit_width, delta, run_length in runs
        for _ in range(run_length)
    ]
    assert simple8b.decode(simple8b.encode(np.array(ids, np.uint32))).tolist() == ids


def test_all_selectors_round_trip_and_truncated_data_is_rejected():
    ids = np.repeat(2 ** np.arange(33) - 1, 20_000).astype(np.uint32)
    packed = simple8b.encode(np.roll(ids, 130))
    assert set(packed.words >> 60) == set(range(16))
    assert np.array_equal(simple8b.decode(packed), np.roll(ids, 130))
    with pytest.raises(ValueError, match="Damaged"):
        simple8b.decode(replace(packed, words=packed.words[:-1]))
