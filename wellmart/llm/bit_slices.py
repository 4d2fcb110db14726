"""Arithmetic on bit-sliced numbers (Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic").

A column of non-negative integers is stored as a stack of bitmaps, least significant first, where
bit r of slice s is bit s of row r. The first array axis indexes the slices, and the last holds the
rows, packed 64 per word.
"""

from __future__ import annotations

import numpy as np


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into bitmaps of 64-bit words."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    packed = np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack bitmaps into booleans, including the padding bits of the last word."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def to_bit_slices(values: np.ndarray) -> np.ndarray:
    """Convert a non-negative ``(row, column)`` matrix to ``(slice, column, word)`` bit slices."""
    num_slices = max(int(values.max()).bit_length(), 1)
    return np.stack([pack_bits(values.T >> bit & 1) for bit in range(num_slices)])


def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add two bit-sliced arrays element-wise using a ripple-carry adder on whole bitmaps."""
    a, b = sorted((a, b), key=len, reverse=True)
    total = np.empty((len(a) + 1, *a.shape[1:]), np.uint64)
    carry = zero = np.zeros_like(a[0])
    for bit, x in enumerate(a):
        y = b[bit] if bit < len(b) else zero
        half_sum = x ^ y
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry = x & y | half_sum & carry
    total[-1] = carry
    return total if carry.any() else total[:-1]


def weighted_sums(
    columns: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a weighted sum of the columns for each query's row of integer weights.

    Returns the sums as ``(slice, query, word)`` and a per-query offset that must be added to them.
    Negative weights use the column's complement, which keeps the bit-sliced sums non-negative.
    """
    num_slices, num_columns, num_words = columns.shape
    operands = np.concatenate(
        [columns, ~columns, np.zeros_like(columns[:, :1])], axis=1
    )
    operand_indices = np.arange(num_columns) + num_columns * (weights < 0)
    magnitudes = np.abs(weights)
    sums = np.zeros((1, len(weights), num_words), np.uint64)
    for bit in reversed(range(int(magnitudes.max()).bit_length())):
        weight_bits = magnitudes >> bit & 1
        selected_indices = np.sort(
            np.where(weight_bits, operand_indices, 2 * num_columns)
        )[:, : max(weight_bits.sum(1).max(), 1)]
        doubled = np.concatenate([np.zeros_like(sums[:1]), sums])
        sums = add(doubled, _tree_sum(operands.take(selected_indices.T, axis=1)))
    return sums, np.minimum(weights, 0).sum(1) * (2**num_slices - 1)


def _tree_sum(terms: np.ndarray) -> np.ndarray:
    """Sum along the second axis using a pairwise tree reduction."""
    while terms.shape[1] > 1:
        if terms.shape[1] % 2:
            terms = np.concatenate([terms, np.zeros_like(terms[:, :1])], axis=1)
        terms = add(*np.split(terms, 2, axis=1))
    return terms[:, 0]


def top_k_rows(
    sums: np.ndarray, candidate_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the ``k`` largest candidate sums for each query.

    Scans from the most significant slice, tracking rows confirmed in the top k and rows tied at the
    cutoff. Rows still tied at the end are exactly equal and fill the remaining slots in row order.
    """
    confirmed = np.zeros_like(candidate_mask)
    tied = candidate_mask
    for bitmap in sums[::-1]:
        tentative = confirmed | tied & bitmap
        exceeds_k = _popcount(tentative) > k
        confirmed = np.where(exceeds_k, confirmed, tentative)
        tied = tied & np.where(exceeds_k, bitmap, ~bitmap)
    is_tied = unpack_bits(tied)
    return np.nonzero(
        unpack_bits(confirmed)
        | is_tied & (is_tied.cumsum(1) <= k - _popcount(confirmed))
    )


def values_at(
    sums: np.ndarray, query_indices: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Decode the sums at the given query and row indices as integers, modulo 2^64."""
    bits = sums[:64, query_indices, row_indices // 64] >> (row_indices % 64).astype(
        np.uint64
    ) & np.uint64(1)
    return (
        (bits << np.arange(len(bits), dtype=np.uint64)[:, None]).sum(0).view(np.int64)
    )


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(-1, np.int64, keepdims=True)
