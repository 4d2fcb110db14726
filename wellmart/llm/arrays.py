"""Utilities for processing a task's Arrow batches as flat NumPy arrays in bounded chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

# Chunks are sized so that the arrays derived from them fit in the CPU cache.
CHUNK_BYTES = 512 * 1024
CHUNK_ROWS = 1024

# 2^64 divided by the golden ratio, and the multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n non-null strings and their n + 1 boundary offsets."""
    has_large_offsets = pa.types.is_large_string(
        texts.type
    ) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if has_large_offsets else np.int32,
        texts.offset + len(texts) + 1,
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and offsets given in elements, not bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array; the inverse of ``list_array``."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``max_rows`` rows and ``max_bytes`` bytes of ``text``.

    A row that exceeds the byte limit is yielded as its own chunk.
    """
    for batch in filter(len, batches):
        _, offsets = flatten_bytes(batch["text"])
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = min(max(int(rows_within_limit), 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random uint64 values, reproducible across machines and NumPy versions."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA + np.uint64(seed)
    )
