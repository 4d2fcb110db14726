"""Exact substring deduplication of a corpus using a partitioned suffix array.

Suffixes are bucketed by their minimizer, the q-gram with the smallest hash in their first
``length`` bytes, so suffixes that share that prefix land in the same bucket. Adjacent suffixes
usually share a minimizer and are shuffled as a single text *segment* instead of one row each.

1. Split texts into segments, shuffling only their positions and hashes.
2. Drop buckets whose q-gram occurs once, as it cannot be in a repeat. This prunes most of a corpus.
3. Count identical segments and fetch the bytes of one representative.
4. Sort the suffixes in each bucket by bucket-pointer refinement (see ``suffixes``).
5. Reprocess buckets with too many distinct segments for one task, such as those at the boundary of
   a very common passage, using longer q-grams, up to ``length`` bytes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    least,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)

from wellmart.functions.binding import let
from wellmart.llm.arrays import (
    binary_array,
    chunks,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    text_or_empty,
)
from wellmart.llm.grouping import filter_duplicate_keys
from wellmart.llm.suffixes import compute_minimizers, find_repeated_substrings
from wellmart.sources.scratch import materialize

REPEAT_BYTES = 400
BUCKET_SEGMENTS = 1024

# Batch sizes, in suffixes, for hashing and sorting.
_HASHING_STRIDE = 32 * 1024
_SORTING_STRIDE = 128 * 1024

_SEGMENT_COLUMNS = (
    "start int, size int, bucket long, digest long, copies int, anchors int"
)


def remove_repeats(
    documents: DataFrame,
    length: int = REPEAT_BYTES,
    bucket_segments: int = BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove repeated substrings and return ``doc_id, n_bytes, removed, kept`` for each row.

    A UTF-8 byte is removed if it is part of a ``length``-byte substring that also occurs at another
    position in any text, including overlapping positions in the same text. All occurrences are
    removed. ``removed`` lists the maximal spans as ``(begin, end)``, and ``kept`` holds the
    remaining bytes, which may be cut mid-character. Null text is treated as empty, and texts are
    never truncated. Every row is included, even with a null id, so duplicate rows count as repeats.
    ``bucket_segments`` does not affect the result.
    """
    if length < 2:
        raise ValueError("A repeat has at least two bytes")
    texts = documents.select(col("doc_id").cast("long"), text_or_empty()).select(
        struct("doc_id", F.hash("text").alias("version")).alias("text_id"),
        col("text").cast("binary"),
        lit(1).alias("copies"),
    )
    gram_sizes = sorted({max(length // 3, 1), length - length // 25, length})
    starts = (
        _find_repeat_starts(texts, length, gram_sizes, bucket_segments)
        .groupBy("text_id")
        .agg(sort_array(collect_set(struct("begin", "end"))).alias("starts"))
    )
    return (
        texts.join(materialize(starts), "text_id", "left")
        .select("text_id.doc_id", "text", "starts")
        .mapInArrow(
            partial(_removal_batches, length=length),
            "doc_id long, n_bytes long, removed array<struct<begin: long, end: long>>, kept binary",
        )
    )


def _find_repeat_starts(
    texts: DataFrame, length: int, gram_sizes: Sequence[int], bucket_segments: int
) -> DataFrame:
    """Return ``text_id, begin, end`` ranges of the positions where a repeated substring starts.

    ``texts`` must have the columns ``text_id`` (any type), ``text`` and ``copies`` (1 or 2).
    """
    id_type = dict(texts.dtypes)["text_id"]
    all_segments = texts.mapInArrow(
        partial(_segment_batches, length=length, gram=gram_sizes[0]),
        f"text_id {id_type}, {_SEGMENT_COLUMNS}",
    )
    segments = materialize(
        filter_duplicate_keys(
            materialize(all_segments), "bucket", col("copies") * col("anchors")
        )
    )
    distinct = segments.groupBy("bucket", "digest").agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
        F.min(struct("text_id", "start", "size")).alias("place"),
    )
    distinct = materialize(distinct)
    oversized = (
        distinct.groupBy("bucket").count().filter(col("count") > bucket_segments)
    )
    oversized = materialize(
        oversized.select("bucket", lit(len(gram_sizes) > 1).alias("crowded"))
    )
    segment_texts = _with_segment_text(
        distinct.join(oversized, "bucket", "left").fillna(False), texts
    )
    if oversized.filter("crowded").isEmpty():
        repeats = _sort_buckets(segment_texts, length)
    else:
        segment_texts = materialize(segment_texts)
        to_rebucket = segment_texts.filter("crowded").select(
            "text_id", "text", "copies"
        )
        repeats = _sort_buckets(segment_texts.filter("NOT crowded"), length).union(
            _find_repeat_starts(to_rebucket, length, gram_sizes[1:], bucket_segments)
        )
    occurrences = segments.join(
        repeats.select("text_id.*", "begin", "end"), ["bucket", "digest"]
    )
    return occurrences.selectExpr(
        "text_id", "start + begin AS begin", "start + end AS end"
    )


def _with_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text row per segment, sliced from ``texts`` at the segment's ``place``."""
    text_id = struct("bucket", "digest").alias("text_id")
    segment = struct(text_id, "copies", "crowded", "place.start", "place.size")
    segments_by_text = segments.groupBy("place.text_id").agg(
        collect_list(segment).alias("pieces")
    )

    def extract_segments(text: Column) -> Column:
        return transform(
            "pieces",
            lambda s: s.withField("text", substring(text, s["start"] + 1, s["size"])),
        )

    extracted = inline(let(col("text"), extract_segments))
    return (
        texts.join(segments_by_text, "text_id").select(extracted).drop("start", "size")
    )


def _sort_buckets(segments: DataFrame, length: int) -> DataFrame:
    return (
        segments.groupBy("text_id.bucket")
        .agg(collect_set(struct("text_id", "text", "copies")).alias("segments"))
        .mapInArrow(
            partial(_sorted_batches, length=length),
            "text_id struct<bucket: long, digest: long>, begin int, end int",
        )
    )


def _segment_batches(
    batches: Iterable[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        if len(data) < length:
            continue
        row, starts, suffix_counts, buckets, minimizer_counts = _split_segments(
            data, offsets, length, gram
        )
        sizes, view = suffix_counts + length - 1, memoryview(data)
        digests = [
            xxhash.xxh3_64_intdigest(view[start:end])
            for start, end in zip(starts.tolist(), (starts + sizes).tolist())
        ]
        yield pa.record_batch(
            {
                "text_id": chunk["text_id"].take(row),
                "start": (starts - offsets[row]).astype(np.int32),
                "size": sizes.astype(np.int32),
                "bucket": buckets.view(np.int64),
                "digest": np.array(digests, np.uint64).view(np.int64),
                "copies": chunk["copies"].take(row),
                "anchors": minimizer_counts.astype(np.int32),
            }
        )


def _split_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's row, start, suffix count, bucket and minimizer occurrence count."""
    run_starts, buckets, minimizer_pos = [], [], []
    # Suffixes near the end of a text are shorter than ``length``, so they form separate runs.
    bounds = np.concatenate([offsets[:-1], offsets[1:] - length + 1])
    for first in range(0, len(data) - length + 1, _HASHING_STRIDE):
        minimizers, is_leading = compute_minimizers(
            data[first : first + _HASHING_STRIDE + length], length, gram
        )
        is_run_start = run_start_mask(minimizers)
        is_run_start[
            bounds[(bounds >= first) & (bounds < first + len(minimizers))] - first
        ] = True
        # Strides overlap by one suffix, so the previous stride has already handled this position.
        is_run_start[0] = first == 0
        indices = np.flatnonzero(is_run_start)
        run_starts.append(indices + first)
        buckets.append(minimizers[indices])
        minimizer_pos.append(np.flatnonzero(is_leading[:_HASHING_STRIDE]) + first)
    run_starts, buckets, minimizer_pos = map(
        np.concatenate, (run_starts, buckets, minimizer_pos)
    )
    run_ends = np.append(run_starts[1:], len(data) - length + 1)
    rows = np.searchsorted(offsets, run_starts, "right") - 1

    # Only periodic text has the same minimizer for more than ``length`` consecutive suffixes.
    n_segments = -((run_starts - run_ends) // length) * (
        run_starts + length <= offsets[rows + 1]
    )
    run = np.repeat(np.arange(len(run_starts)), n_segments)
    starts = run_starts[run] + length * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    suffix_counts = np.minimum(run_ends[run] - starts, length)
    minimizer_counts = (
        1
        + np.searchsorted(minimizer_pos, starts + suffix_counts - 1)
        - np.searchsorted(minimizer_pos, starts)
    )
    return rows[run], starts, suffix_counts, buckets[run], minimizer_counts


def _sorted_batches(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segments in _chunk_buckets(batch["segments"]):
            text_ids, texts, copies = segments.flatten()
            data, offsets = flatten_bytes(texts)
            begins, ends = _find_true_runs(
                find_repeated_substrings(data, offsets, copies.to_numpy(), length)
            )
            row = np.searchsorted(offsets, begins, "right") - 1
            yield pa.record_batch(
                {
                    "text_id": text_ids.take(row),
                    "begin": (begins - offsets[row]).astype(np.int32),
                    "end": (ends - offsets[row]).astype(np.int32),
                }
            )


def _chunk_buckets(buckets: pa.ListArray) -> Iterator[pa.StructArray]:
    """Yield segments in chunks of about ``_SORTING_STRIDE`` bytes, without splitting a bucket."""
    segments = buckets.flatten()
    offsets = lengths_to_offsets(buckets.value_lengths().to_numpy())
    chunk_ids = (
        flatten_bytes(segments.field("text"))[1][offsets[:-1]] // _SORTING_STRIDE
    )
    for start, end in itertools.pairwise(
        [*offsets[:-1][run_start_mask(chunk_ids)], offsets[-1]]
    ):
        yield segments.slice(start, end - start)


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _removal_batches(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        row = parent_indices(
            lengths_to_offsets(chunk["starts"].value_lengths().fill_null(0).to_numpy())
        )
        starts = chunk["starts"].flatten()
        begins, ends = (bound.to_numpy() + offsets[row] for bound in starts.flatten())
        ends = np.maximum.accumulate(ends + length - 1)
        is_new_span = run_start_mask(row) | (begins > np.roll(ends, 1))
        row, begins, ends = (
            row[is_new_span],
            begins[is_new_span],
            ends[np.roll(is_new_span, -1)],
        )

        run_lengths = np.diff(
            np.column_stack([begins, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        span_offsets = np.searchsorted(row, np.arange(len(offsets)))
        kept_offsets = offsets - lengths_to_offsets(ends - begins)[span_offsets]
        spans = pa.StructArray.from_arrays(
            [begins - offsets[row], ends - offsets[row]], names=["begin", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": list_array(spans, span_offsets),
                "kept": binary_array(data[keep_mask], kept_offsets),
            }
        )
