"""Test shard balance, contiguous positions, and minimal data movement when rebalancing."""

import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import sorted_tuples
from wellmart.llm.sharding import NUM_SLOTS, SlotMap, assign_shards, write_shards

SLOT_BYTES = np.random.default_rng(18).integers(1, 1000, NUM_SLOTS)


def relative_spread(shard_sizes):
    return np.ptp(shard_sizes) / np.mean(shard_sizes)


def assert_contiguous_positions(shards_and_positions):
    positions_by_shard = defaultdict(list)
    for shard, position in shards_and_positions:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize("n_shards", [25, 23])
def test_adding_or_removing_shard_moves_about_one_shard_of_data(n_shards):
    initial_map = SlotMap.blank().rebalanced(SLOT_BYTES, 24)
    resized_map = initial_map.rebalanced(SLOT_BYTES, n_shards)
    moved_mask = np.not_equal(initial_map.shard_of, resized_map.shard_of)
    assert (initial_map.version, resized_map.version) == (1, 2)
    assert set(resized_map.shard_of) == set(range(n_shards))
    assert relative_spread(np.bincount(resized_map.shard_of, SLOT_BYTES)) <= 0.01
    assert SLOT_BYTES[moved_mask].sum() / SLOT_BYTES.sum() < 1 / 23


def test_slot_map_changes_only_when_unbalanced():
    initial_map = SlotMap.blank().rebalanced(SLOT_BYTES, 24)
    assert initial_map.rebalanced(SLOT_BYTES * 2, 24) is initial_map
    skewed_bytes = SLOT_BYTES * np.where(np.equal(initial_map.shard_of, 0), 3, 1)
    assert (
        relative_spread(
            np.bincount(initial_map.rebalanced(skewed_bytes, 24).shard_of, skewed_bytes)
        )
        <= 0.01
    )
    with pytest.raises(ValueError):
        initial_map.rebalanced(SLOT_BYTES, 0)


def test_duplicate_and_edge_case_rows_get_balanced_shards_and_contiguous_positions(
    spark, tmp_path
):
    rng = random.Random(19)
    texts = ["copy" * 90] * 1500 + ["é" * rng.randrange(500) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, "long" * 100_000]
    rows = [*enumerate(texts), (7, texts[7]), (None, "a"), (None, "")]
    sharded_df = assign_shards(make_documents(spark, rows), str(tmp_path / "maps"), 4)
    assert sorted_tuples(sharded_df, "doc_id", "text") == sorted_tuples(
        make_documents(spark, rows), "doc_id", "text"
    )
    assert set(sorted_tuples(sharded_df, "size")) == {("mine",)}
    assert_contiguous_positions(sorted_tuples(sharded_df, "shard", "position"))

    write_shards(sharded_df, str(tmp_path / "shards"))
    shard_sizes = []
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        shard_data = pq.read_table(sorted(shard_dir.glob("*.parquet"))).to_pydict()
        assert shard_data["position"] == list(range(len(shard_data["position"])))
        shard_sizes.append(
            sum(len((text or "").encode()) + 8 for text in shard_data["text"])
        )
    assert len(shard_sizes) == 4 and relative_spread(shard_sizes) <= 0.01


@pytest.mark.parametrize("hot_id", [7, None])
def test_skewed_doc_id_is_distributed_across_shards(spark, tmp_path, hot_id):
    unique_rows = [(n, "text") for n in range(10, 6010)]
    docs_df = make_documents(spark, [*unique_rows, *[(hot_id, "text")] * 3000])
    sharded = assign_shards(docs_df, str(tmp_path / "all"), 24).toArrow()
    assert sorted_tuples(sharded, "doc_id", "size") == sorted_tuples(
        docs_df, "doc_id", "size"
    )
    assert relative_spread(np.bincount(sharded["shard"])) <= 0.01
    assert np.bincount(sharded["virtual_slot"]).max() < 20
    assert_contiguous_positions(sorted_tuples(sharded, "shard", "position"))

    baseline_df = assign_shards(
        make_documents(spark, unique_rows), str(tmp_path / "others"), 24
    )
    baseline_slots, slots = (
        set(sorted_tuples(t, "doc_id", "virtual_slot")) for t in (baseline_df, sharded)
    )
    assert baseline_slots < slots


def test_slot_map_versions_are_persisted_and_reused(spark, tmp_path):
    docs_df = make_documents(spark, [(n, "text") for n in range(2000)])
    map_dir = str(tmp_path / "maps")
    initial, rerun, resized = (
        dict(
            sorted_tuples(assign_shards(docs_df, map_dir, n_shards), "doc_id", "shard")
        )
        for n_shards in (4, 4, 5)
    )
    assert initial == rerun
    assert {
        resized[doc_id] for doc_id in resized if resized[doc_id] != initial[doc_id]
    } == {4}
    assert SlotMap.load(spark, map_dir).version == 2
    assert SlotMap.load(spark, map_dir, version=1).n_shards == 4
    assert SlotMap.load(spark, map_dir, version=3) is None


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert assign_shards(make_documents(spark, []), str(tmp_path), 3).count() == 0
