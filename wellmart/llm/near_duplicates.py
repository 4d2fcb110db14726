"""Cluster near-duplicate documents using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for each hash table. Here each document gets a few half
keys, and every pair of them forms the key for one table (Andoni and Indyk, "Efficient algorithms
for substring near neighbor problem", 2006). As a result, 276 tables of six minhashes need only 72
minhashes instead of 1,656.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Drop half keys that are unique to one document, and pair the rest into table keys.
3. Generate all candidate pairs within small buckets. Oversized buckets use the exact similarity
   join in ``set_join`` instead, which avoids both all-pairs comparison and truncation.
4. Verify candidates against their full shingle sets, then compute connected components.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    min_by,
    xxhash64,
)

from wellmart.functions.text import quoted
from wellmart.llm import set_join
from wellmart.llm.arrays import chunks, list_array, mix64, random_uint64, text_or_empty
from wellmart.llm.grouping import (
    deduplicate_by_key,
    filter_duplicate_keys,
    with_group_aggregates,
)
from wellmart.llm.words import build_shingle_sets, hash_whitespace_tokens
from wellmart.operators.components import with_connected_components
from wellmart.sources.scratch import materialize


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. Text is split on ASCII whitespace; only A-Z are lowercased.
        percent: Minimum Jaccard similarity, in percent, between sets of 64-bit shingle hashes.
        half_key_hashes: Minhashes per half key; a table key has twice as many.
        miss_probability: Maximum probability that a pair exactly at the threshold shares no bucket.
        small_bucket: Maximum bucket size for which all pairs are generated directly.
    """

    shingle_words: int = 5
    percent: int = 80
    half_key_hashes: int = 3
    miss_probability: float = 1e-6
    small_bucket: int = 6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and self.miss_probability > 0
        ):
            raise ValueError(f"No documents can be linked by {self}")

    @property
    def half_keys(self) -> int:
        """Minimum half keys needed for a matching pair to share two, within ``miss_probability``."""
        p_match = (self.percent / 100) ** self.half_key_hashes
        return next(
            n_keys
            for n_keys in itertools.count(2)
            if (1 - p_match) ** (n_keys - 1) * (1 - p_match + n_keys * p_match)
            <= self.miss_probability
        )


def find_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each document.

    ``component_id`` is the minimum id in the connected component, and that document is kept. Texts
    are never truncated. A text shorter than the shingle size forms a single shingle; a null text or
    one with no words has no shingles and never matches. Rows with a null id are dropped. Rows with
    the same id are treated as one document, using the text with the smallest hash.
    """
    texts = documents.select(col("doc_id").cast("long"), text_or_empty())
    texts = texts.filter("doc_id IS NOT NULL").withColumn("text_hash", xxhash64("text"))
    sketches = materialize(_compute_sketches(texts, similarity))
    representatives = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), first("half_keys").alias("half_keys"))
    )
    components = _find_components(
        texts, _build_lsh_buckets(representatives), similarity
    )
    min_ids = with_group_aggregates(
        components, "component", F.min("doc_id").alias("least_id")
    )
    labels = representatives.join(min_ids, "doc_id", "left")
    labels = labels.select("digest", coalesce("least_id", "doc_id").alias("label"))
    return (
        sketches.join(labels, "digest", "left")
        .select(
            "doc_id", "n_shingles", coalesce("label", "doc_id").alias("component_id")
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one full row for each document that ``find_near_duplicates`` keeps.

    Rows with the same id are deduplicated to one whose text was used for comparison.
    """
    retained_ids = (
        find_near_duplicates(documents, similarity).filter("kept").select("doc_id")
    )
    unique_docs = deduplicate_by_key(documents, "doc_id", xxhash64(text_or_empty()))
    return unique_docs.join(retained_ids, "doc_id", "left_semi").select(
        *map(quoted, documents.columns)
    )


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    schema = "doc_id long, text_hash long, n_shingles long, digest binary, half_keys array<long>"
    return (
        texts.mapInArrow(partial(_sketch_batches, similarity=similarity), schema)
        .groupBy("doc_id")
        .agg(expr("min_by((n_shingles, digest, half_keys), text_hash) AS sketch"))
        .select("doc_id", "sketch.*")
    )


def _build_lsh_buckets(representatives: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, occurrences`` for LSH buckets with more than one document."""
    half_keys = representatives.select("doc_id", explode("half_keys").alias("half_key"))
    bucket_keys = (
        filter_duplicate_keys(half_keys, "half_key")
        .groupBy("doc_id")
        .agg(collect_list("half_key").alias("halves"))
        .select("doc_id", "halves", explode("halves").alias("one"))
        .select("doc_id", "one", explode("halves").alias("other"))
        .filter("one < other")
        .select("doc_id", xxhash64("one", "other").alias("bucket"))
    )
    return materialize(filter_duplicate_keys(bucket_keys, "bucket"))


def _find_components(
    texts: DataFrame, buckets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``doc_id, component`` for every document that shares a bucket with another."""
    is_small = col("occurrences") <= similarity.small_bucket
    candidate_docs = buckets.groupBy("doc_id").agg(bool_or(~is_small).alias("crowded"))
    shingled_docs = materialize(
        texts.join(candidate_docs, "doc_id")
        .groupBy("doc_id", "crowded")
        .agg(min_by("text", "text_hash").alias("text"))
        .mapInArrow(
            partial(_shingle_set_batches, width=similarity.shingle_words),
            "doc_id long, crowded boolean, shingles array<long>",
        )
    )
    shingle_sets = shingled_docs.drop("crowded")
    postings = materialize(
        set_join.build_prefix_postings(
            shingled_docs.filter("crowded"), similarity.percent
        )
    )
    pairs = _candidate_pairs(buckets.filter(is_small)).union(
        set_join.generate_leader_pairs(postings)
    )
    edges = materialize(
        set_join.verify_jaccard_pairs(pairs, shingle_sets, similarity.percent)
    )
    components = materialize(
        with_connected_components(shingle_sets.select("doc_id"), "doc_id", edges)
    )

    postings = materialize(postings.join(components, "doc_id"))
    pairs = set_join.generate_cross_component_pairs(postings, similarity.percent)
    edges = (
        set_join.verify_jaccard_pairs(pairs, shingle_sets, similarity.percent)
        .drop("a", "b")
        .distinct()
    )
    return with_connected_components(components, "component", edges)


def _candidate_pairs(buckets: DataFrame) -> DataFrame:
    return (
        buckets.groupBy("bucket")
        .agg(collect_list("doc_id").alias("members"))
        .select("members", explode("members").alias("a"))
        .select("a", explode("members").alias("b"))
        .filter("a < b")
    )


def _shingle_set_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        shingles, offsets = build_shingle_sets(
            *hash_whitespace_tokens(chunk["text"]), width
        )
        shingle_sets = list_array(shingles.view(np.int64), offsets)
        yield chunk.drop_columns("text").append_column("shingles", shingle_sets)


def _sketch_batches(
    batches: Iterable[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        shingles, offsets = build_shingle_sets(
            *hash_whitespace_tokens(chunk["text"]), similarity.shingle_words
        )
        keys = _half_keys(shingles, offsets, similarity)
        key_offsets = np.arange(len(offsets)) * keys.shape[1]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "n_shingles": np.diff(offsets),
                "digest": list(
                    map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
                ),
                "half_keys": list_array(keys.ravel().view(np.int64), key_offsets),
            }
        )


def _half_keys(
    shingles: np.ndarray, offsets: np.ndarray, similarity: SimilaritySettings
) -> np.ndarray:
    """Compute a row of half keys per shingle set, each a hash of its index and a few minhashes."""
    n_keys = similarity.half_keys
    permutations = random_uint64(n_keys * similarity.half_key_hashes, seed=0).view(
        np.uint32
    )
    non_empty_idx = np.flatnonzero(np.diff(offsets))
    shingles32 = shingles.astype(np.uint32)
    starts = offsets[non_empty_idx]
    keys = np.zeros((len(offsets) - 1, n_keys), np.uint64)
    for key_idx, key_permutations in enumerate(permutations.reshape(n_keys, -1, 2)):
        key = np.full(len(non_empty_idx), key_idx << 32, np.uint64)
        for xor_mask, multiplier in key_permutations:
            key = mix64(
                key
                + np.minimum.reduceat(
                    (shingles32 ^ xor_mask) * (multiplier | 1), starts
                )
            )
        keys[non_empty_idx, key_idx] = key
    return keys
