"""Vectorised 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wellmart.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    source = string.ascii_uppercase + separators
    return bytes.maketrans(
        source.encode(), string.ascii_lowercase.ljust(len(source)).encode()
    )


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def hash_whitespace_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return token hashes and per-text offsets."""
    return _hash_words(texts, _WHITESPACE_TABLE)


def hash_normalised_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_whitespace_tokens``, with Unicode lowercasing and punctuation as a separator."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return _hash_words(normalised, _PUNCTUATION_TABLE)


def _hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    delimited = b" ".join([b"", *np.split(data, offsets[1:-1]), b" " * 8]).translate(
        translation_table
    )
    in_word = np.frombuffer(delimited, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(delimited) - 7, "<u8", delimited, strides=1)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        block = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(block + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    if len(long_words := np.flatnonzero(lengths > 8)):
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_blocks)
        block_hashes = hash_blocks(
            starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(block_hashes, lengths_to_offsets(n_extra_blocks)[:-1])
        )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def build_shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes, and per-text offsets.

    A text with fewer than ``width`` words produces one shingle; a text with no words produces none.
    """
    word_counts = np.diff(offsets)
    # Zero-pad each text to complete short shingles and keep them from spanning two texts.
    starts = offsets[:-1] + np.arange(len(word_counts)) * width
    padded = np.zeros(len(word_hashes) + (len(word_counts) + 1) * width, np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes
    rolling_hashes = padded[:-width].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[step : step - width]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = mix64(rolling_hashes[concat_ranges(starts, shingle_counts)])
    shingle_offsets = lengths_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, shingle_offsets[1:-1]):
        text_shingles.sort()
    is_distinct = run_start_mask(shingles)
    is_distinct[shingle_offsets[:-1][shingle_counts > 0]] = True
    distinct_idx = np.flatnonzero(is_distinct)
    return shingles[distinct_idx], np.searchsorted(distinct_idx, shingle_offsets)
