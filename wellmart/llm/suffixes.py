"""Partial suffix sorting to detect repeated substrings in a task's texts."""

from __future__ import annotations

import numpy as np

from wellmart.llm.arrays import GOLDEN_GAMMA, mix64, run_start_mask

# Suffixes are initially bucketed by their first q bytes, where q is the machine word size.
QGRAM_SIZE = 8


def compute_bucket_pointers(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's bucket start index in the suffix array sorted to ``depth`` bytes.

    Uses bucket-pointer refinement (Schürmann and Stoye, "An incomplex algorithm for fast suffix
    array construction", 2007). Suffixes in a bucket share a prefix, so the bucket is split by
    sorting on the pointers of the suffixes that start after that prefix. The new pointers become
    the next sort keys, doubling the depth each round; the final offset is shortened to end exactly
    at ``depth``. Singleton buckets are final and are skipped in later rounds.

    ``suffix_lengths`` is the number of bytes from each position to the end of its text. Pointers
    are undefined for suffixes shorter than ``depth``.
    """
    sorted_depth = min(QGRAM_SIZE, depth)
    pointers = np.zeros(len(data), np.int64)
    suffixes = np.flatnonzero(suffix_lengths >= sorted_depth)
    suffixes = _split_buckets(
        pointers, suffixes, _prefix_sort_keys(data, sorted_depth)[suffixes]
    )
    while sorted_depth < depth and len(suffixes):
        offset = min(sorted_depth, depth - sorted_depth)
        sorted_depth += offset
        suffixes = suffixes[suffix_lengths[suffixes] >= sorted_depth]
        keys = pointers[suffixes] * len(data) + pointers[suffixes + offset]
        suffixes = _split_buckets(pointers, suffixes, keys)
    return pointers


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split buckets by key, update ``pointers`` in place, and return the suffixes still tied."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    is_run_start = run_start_mask(keys[order])
    old_pointers = pointers[suffixes]
    indices = np.arange(len(suffixes))
    bucket_start = np.maximum.accumulate(indices * run_start_mask(old_pointers))
    sub_bucket_start = np.maximum.accumulate(indices * is_run_start)
    pointers[suffixes] = old_pointers + sub_bucket_start - bucket_start
    return suffixes[~(is_run_start & np.roll(is_run_start, -1))]


def find_repeated_substrings(
    data: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray, length: int
) -> np.ndarray:
    """Flag starts of repeated ``length``-byte substrings, weighting texts by ``copy_counts``."""
    text_lengths = np.diff(offsets)
    suffix_lengths = np.repeat(offsets[1:], text_lengths) - np.arange(len(data))
    pointers = compute_bucket_pointers(data, suffix_lengths, length)
    in_bounds = suffix_lengths >= length
    occurrences = np.bincount(
        pointers, np.repeat(copy_counts, text_lengths) * in_bounds
    )
    return in_bounds & (occurrences[pointers] > 1)


def compute_minimizers(
    data: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum ``gram``-byte hash in each ``length``-byte window.

    Also returns a mask of the windows that start with their minimizer.
    """
    width = min(QGRAM_SIZE, gram)
    hashes = _prefix_sort_keys(data, width)[: len(data) - width + 1]
    while width < gram:
        step = min(width, gram - width)
        mixed = hashes[:-step] * GOLDEN_GAMMA
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes, width = mixed, width + step
    hashes = mix64(hashes)
    minimizers, n_grams = hashes, 1
    while n_grams < length - gram + 1:
        step = min(n_grams, length - gram + 1 - n_grams)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_grams = n_grams + step
    return minimizers, minimizers == hashes[: len(minimizers)]


def _prefix_sort_keys(data: np.ndarray, n_bytes: int) -> np.ndarray:
    """Encode the first ``n_bytes`` bytes of each suffix as an order-preserving integer key."""
    padded = np.concatenate([data, np.zeros(QGRAM_SIZE, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1) >> np.uint64(
        8 * (QGRAM_SIZE - n_bytes)
    )
