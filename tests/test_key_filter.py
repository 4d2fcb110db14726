"""Tests that key Bloom filters reduce shuffling and preserve results, even when saturated."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    run_job,
    run_sql,
    count_shuffled_rows,
    sorted_tuples,
)
from wellmart.jobs import inputs, sql
from wellmart.operators.key_filter import FILTER_WORDS, KeyBloomFilter
from wellmart.plans.star import build_well_profiles
from wellmart.plans.well_years import merge_filings
from wellmart.sources.scratch import materialize
from wellmart.sources.upsert import UpsertTable
from wellmart.sources.warehouse import Warehouse


def test_bloom_filter_matches_null_keys_and_equal_keys_across_integer_types(spark):
    df = make_df(spark, "id bigint", [(None,), (1,), (1,), (2,)])
    bloom_filter = KeyBloomFilter(
        df.filter("id IS DISTINCT FROM 2").selectExpr("int(id) AS id")
    )
    assert sorted_tuples(bloom_filter.candidates(df)) == [(None,), (1,), (1,)]
    assert sorted_tuples(bloom_filter.others(df)) == [(2,)]


def test_upsert_above_broadcast_limit_avoids_shuffling_unaffected_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("wellmart.sources.upsert.MAX_BROADCAST_KEYS", 1)
    df = spark.range(5000).selectExpr("id", "id % 2 AS part")
    table = UpsertTable(warehouse, "marts.t", ("id", "part"), "part")
    table.create(df)
    with patch.object(Warehouse, "revise_partitions") as mock_revise:
        table.upsert(df.filter("id < 10"))
    upserted_df = mock_revise.call_args.args[1]
    assert 0 < count_shuffled_rows(upserted_df) < 100
    assert sorted_tuples(upserted_df) == sorted_tuples(df)


@pytest.mark.parametrize("words", [FILTER_WORDS, 1], ids=["sparse", "crowded"])
def test_bloom_filtered_merges_match_unfiltered_merges(
    spark, awkward_dir, monkeypatch, words
):
    monkeypatch.setattr("wellmart.operators.key_filter.FILTER_WORDS", words)
    staged_df = inputs.read_staging(spark, awkward_dir)
    merged_df = materialize(merge_filings(staged_df))
    assert_same_rows(merge_filings(staged_df, stored=True), merged_df)
    assert_same_rows(
        build_well_profiles(merged_df, by_year=True), build_well_profiles(merged_df)
    )


def test_incremental_refresh_matches_full_rebuild_with_large_batches_and_saturated_filters(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("wellmart.operators.key_filter.FILTER_WORDS", 1)
    monkeypatch.setattr("wellmart.sources.upsert.MAX_BROADCAST_KEYS", 1)
    expected = run_sql(awkward_dir, sql.build_statement("incremental_refresh"))
    assert_same_rows(run_job(spark, "incremental_refresh", awkward_dir), expected)
