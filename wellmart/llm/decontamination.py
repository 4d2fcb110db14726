"""Detect benchmark passages in training documents, tolerating a few word substitutions.

A spaced seed hashes only the words at the 1s of a mask, so it tolerates substitutions at the 0s
(Ma, Tromp and Li, "PatternHunter", 2002). The masks are chosen so that at least one matches within
a window regardless of where the substitutions occur, so there are no false negatives. Training and
benchmark seeds are joined, and each hit is verified by comparing the surrounding words.

Training seeds are prefiltered with a Bloom filter of the benchmark seeds, so few false positives
are shuffled. The filter is capped at 32 MB; a larger benchmark only raises its false positive rate.

A seed is a hot key if it has many distinct contexts in the benchmark, such as at the end of a
shared prompt. Hot seeds skip the pairwise comparison. Instead, both sides hash the surrounding
windows with every combination of substituted positions masked out and join on that hash, so the
cost per hit is independent of the number of items.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_max,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    from_json,
    inline,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wellmart.functions.binding import let
from wellmart.llm.arrays import GOLDEN_GAMMA, chunks, list_array, text_or_empty
from wellmart.llm.words import hash_normalised_tokens
from wellmart.operators.joins import join_null_safe
from wellmart.sources.scratch import materialize

MAX_BITMAP_WORD_BITS = 22

# Offsets of the 6-bit fields in a seed that select its three bits within a Bloom filter word.
_BIT_FIELDS = (16, 22, 28)
_SEED_SCHEMA = (
    "id long, seed long, mask short, first int, n_words int, context array<int>"
)


@dataclass(frozen=True)
class OverlapSettings:
    """Match criteria: ``window`` consecutive words with at most ``substitutions`` mismatches.

    Comparison ignores case and punctuation. An item shorter than the window must match exactly and
    in full; one shorter than the shortest mask is ignored as too common a phrase. A seed with more
    than ``seed_contexts`` benchmark contexts is treated as a hot key, which does not affect results.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "1110110011", "11010010111")
    seed_contexts: int = 16

    def __post_init__(self):
        placements = [
            {shift + pos for pos, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"No mask survives substitutions at the words {substituted}"
                )

    @property
    def margin(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return ``doc_id, item_id, begin, end`` for each word range that matches a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text``. Ranges may overlap or be duplicated. If several
    items contain the same passage, the minimum id is reported. Null and empty texts never match.
    """
    benchmark_seeds = materialize(
        _extract_seeds(benchmark, "item_id", overlap)
        .withColumn("length", least("n_words", lit(overlap.window)))
        .groupBy("seed", "mask", "context", "length")
        .agg(F.min("id").alias("item_id"))
    )
    bitmap = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_seeds)
    )
    hits = _extract_seeds(documents, "doc_id", overlap, bitmap).withColumnRenamed(
        "id", "doc_id"
    )
    hot_seeds = (
        benchmark_seeds.groupBy("seed")
        .count()
        .filter(col("count") > overlap.seed_contexts)
    )
    if hot_seeds.isEmpty():
        return _overlaps_by_comparison(hits, benchmark_seeds, overlap)

    hits, hot_seeds = materialize(hits), materialize(hot_seeds)
    hot_inputs = (
        df.join(hot_seeds, "seed", "left_semi") for df in (hits, benchmark_seeds)
    )
    cold_seeds = benchmark_seeds.join(hot_seeds, "seed", "left_anti")
    return _overlaps_by_comparison(hits, cold_seeds, overlap).union(
        _overlaps_by_join(*hot_inputs, overlap)
    )


def mark_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return ``doc_id, contaminated, n_overlap_words, item_id`` for each document.

    ``item_id`` is the minimum matching item id, or null. Texts are never truncated. Rows with the
    same id, including a null id, are treated as one document.
    """
    word_positions = flatten(collect_set(sequence("begin", col("end") - 1)))
    overlap_stats = (
        find_overlaps(documents, benchmark, overlap)
        .groupBy("doc_id")
        .agg(
            size(array_distinct(word_positions)).alias("words"),
            F.min("item_id").alias("item_id"),
        )
    )
    doc_ids = documents.select("doc_id").distinct()
    return join_null_safe(doc_ids, overlap_stats, ["doc_id"], "left").select(
        "doc_id",
        col("words").isNotNull().alias("contaminated"),
        coalesce("words", lit(0)).cast("long").alias("n_overlap_words"),
        "item_id",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Drop the documents that ``mark_contaminated`` flags, leaving all other rows unchanged."""
    contaminated_ids = (
        find_overlaps(documents, benchmark, overlap).select("doc_id").distinct()
    )
    contaminated_ids = materialize(contaminated_ids)
    join_condition = documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"])
    return documents.join(contaminated_ids, join_condition, "left_anti")


def _overlaps_by_comparison(
    hits: DataFrame, benchmark_seeds: DataFrame, overlap: OverlapSettings
) -> DataFrame:
    """Find overlaps by comparing each hit with every benchmark context of its seed."""
    items = benchmark_seeds.selectExpr(
        "seed", "context AS item_context", "length", "item_id"
    )
    return hits.join(items, "seed").select(
        "doc_id", "item_id", inline(_verified_ranges(overlap))
    )


def _overlaps_by_join(
    hits: DataFrame, benchmark_seeds: DataFrame, overlap: OverlapSettings
) -> DataFrame:
    """Find the same overlaps as pairwise comparison with a many-to-one join on masked windows."""
    lengths = [
        length for (length,) in benchmark_seeds.select("length").distinct().collect()
    ]
    shapes = _window_shapes(overlap, lengths)
    benchmark_windows = materialize(
        _masked_windows(benchmark_seeds, shapes)
        .filter("width = length")
        .groupBy("blanked")
        .agg(F.min("item_id").alias("item_id"))
    )
    return (
        _masked_windows(hits, shapes)
        .join(benchmark_windows, "blanked")
        .selectExpr(
            "doc_id",
            "item_id",
            "first + start AS begin",
            "first + start + width AS end",
        )
    )


def _window_shapes(overlap: OverlapSettings, lengths: Iterable[int]) -> Column:
    """List windows of the given lengths containing a row's seed, one per ``blanks`` combination."""

    def generate_shapes(mask: str) -> Iterator[dict]:
        for width in lengths:
            max_substitutions = overlap.substitutions if width == overlap.window else 0
            for shift in range(width - len(mask) + 1):
                padded_mask = ("0" * shift + mask).ljust(width, "0")
                wildcards = [pos for pos, bit in enumerate(padded_mask) if bit == "0"]
                for blanks in itertools.combinations(
                    wildcards, min(max_substitutions, len(wildcards))
                ):
                    yield {
                        "start": overlap.margin - shift,
                        "width": width,
                        "blanks": blanks,
                    }

    shapes_json = json.dumps([list(generate_shapes(mask)) for mask in overlap.masks])
    schema = "array<array<struct<start: int, width: int, blanks: array<int>>>>"
    return from_json(lit(shapes_json), schema)[col("mask")]


def _masked_windows(seeds: DataFrame, shapes: Column) -> DataFrame:
    """Return one row per in-bounds window shape, with the masked window's hash as ``blanked``."""
    words = F.slice("context", col("start") + 1, col("width"))
    masked_words = transform(
        words, lambda word, pos: when(array_contains("blanks", pos), 0).otherwise(word)
    )
    valid_windows = seeds.select("*", inline(shapes)).filter(~array_contains(words, 0))
    return valid_windows.withColumn("blanked", xxhash64(masked_words))


def _verified_ranges(overlap: OverlapSettings) -> Column:
    """Return the range spanned by a hit's matching windows, as an array of at most one element."""
    length = col("length")
    context_start = col("first")
    max_cost = when(length == overlap.window, overlap.substitutions).otherwise(0)

    def mismatch_cost(word: Column, item_word: Column) -> Column:
        out_of_bounds = (word == 0) | (item_word == 0)
        return when(out_of_bounds, overlap.window).otherwise(
            (word != item_word).cast("int")
        )

    def find_matching_starts(costs: Column) -> Column:
        def window_cost(start: Column) -> Column:
            return aggregate(
                F.slice(costs, start + 1, length), lit(0), lambda acc, x: acc + x
            )

        return F.filter(
            lit(list(range(overlap.margin + 1))),
            lambda pos: window_cost(pos) <= max_cost,
        )

    def merge_windows(starts: Column) -> Column:
        end = (context_start + array_max(starts) + length).alias("end")
        return transform(
            F.slice(starts, 1, 1),
            lambda start: struct((context_start + start).alias("begin"), end),
        )

    return let(
        let(zip_with("context", "item_context", mismatch_cost), find_matching_starts),
        merge_windows,
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which a seed's high bits select a single 64-bit word."""
    word_bits = min(seeds.count().bit_length() + 1, MAX_BITMAP_WORD_BITS)
    bits_expr = " | ".join(
        f"shiftleft(1L, int(seed >> {field} & 63))" for field in _BIT_FIELDS
    )
    nonzero_words = (
        seeds.groupBy(shiftrightunsigned("seed", 64 - word_bits).alias("word"))
        .agg(bit_or(expr(bits_expr)).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(2**word_bits, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _probe_bloom_filter(seeds: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    words = bitmap[(seeds >> np.uint64(65 - len(bitmap).bit_length())).view(np.int64)]
    present = np.ones(len(seeds), np.int64)
    for field in _BIT_FIELDS:
        present &= words >> (seeds.view(np.int64) >> field & 63)
    return np.flatnonzero(present)


def _extract_seeds(
    texts: DataFrame,
    id_col: str,
    overlap: OverlapSettings,
    bitmap: Broadcast | None = None,
) -> DataFrame:
    """Extract each seed with its context, starting at ``first`` and zero-padded outside the text."""
    input_df = texts.select(col(id_col).cast("long").alias("id"), text_or_empty())
    return input_df.mapInArrow(
        partial(_seed_batches, overlap=overlap, bitmap=bitmap), _SEED_SCHEMA
    )


def _seed_batches(
    batches: Iterable[pa.RecordBatch],
    overlap: OverlapSettings,
    bitmap: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    context_offsets = np.arange(-overlap.margin, overlap.window)
    for chunk in chunks(batches):
        word_hashes, offsets = hash_normalised_tokens(chunk["text"])
        word_hashes32 = word_hashes.astype(np.int32) | 1
        for mask_idx, mask in enumerate(overlap.masks):
            seeds = _masked_hashes(word_hashes, mask, mask_idx)
            seed_idx = (
                np.arange(len(seeds))
                if bitmap is None
                else _probe_bloom_filter(seeds, bitmap.value)
            )
            row_idx = np.searchsorted(offsets, seed_idx, "right") - 1
            fits_in_row = seed_idx + len(mask) <= offsets[row_idx + 1]
            seed_idx = seed_idx[fits_in_row]
            row_idx = row_idx[fits_in_row]
            context_idx = seed_idx[:, None] + context_offsets
            in_bounds = (context_idx >= offsets[row_idx, None]) & (
                context_idx < offsets[row_idx + 1, None]
            )
            context = word_hashes32.take(context_idx, mode="clip") * in_bounds
            yield pa.record_batch(
                {
                    "id": chunk["id"].take(row_idx),
                    "seed": seeds[seed_idx].view(np.int64),
                    "mask": np.full(len(seed_idx), mask_idx, np.int16),
                    "first": (seed_idx - offsets[row_idx] - overlap.margin).astype(
                        np.int32
                    ),
                    "n_words": np.diff(offsets)[row_idx].astype(np.int32),
                    "context": list_array(
                        context.ravel(),
                        np.arange(len(seed_idx) + 1) * len(context_offsets),
                    ),
                }
            )


def _masked_hashes(word_hashes: np.ndarray, mask: str, mask_idx: int) -> np.ndarray:
    hashes = np.full(max(len(word_hashes) - len(mask) + 1, 0), mask_idx, np.uint64)
    for pos, bit in enumerate(mask):
        if bit == "1":
            hashes += word_hashes[pos : pos + len(hashes)]
            hashes *= GOLDEN_GAMMA
    return hashes
