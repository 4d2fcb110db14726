"""Simple-8b encoding of uint32 ids (Anh and Moffat, "Index compression using 64-bit words").

The top four bits of each little-endian word select how many equal-width values are packed into the
other 60 bits, least significant first. An id below ``ESCAPE_THRESHOLD`` is encoded as id + 1. A
larger id would widen every value in its word, so it is encoded as the escape code 0, and its excess
over the threshold is stored after the last block of ids. Each block of ``BLOCK_SIZE`` values starts
a new word and can be decoded from its offset.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wellmart.llm.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_SIZE = 480
ESCAPE_THRESHOLD = 2**15 - 1

_BLOCKS_PER_BATCH = 512
_SELECTOR_SHIFT = np.uint64(60)


@dataclass(frozen=True)
class PackedIds:
    """``count`` ids packed into ``words``, with each block's word offset and a final end offset."""

    count: int
    words: np.ndarray
    block_offsets: np.ndarray


def encode(ids: np.ndarray) -> PackedIds:
    """Pack ids of type ``uint32``."""
    escaped = ids >= ESCAPE_THRESHOLD
    parts = ((ids + 1) * ~escaped, ids[escaped] - ESCAPE_THRESHOLD)
    blocks = np.concatenate(
        [np.pad(part, (0, -len(part) % BLOCK_SIZE)) for part in parts]
    )
    blocks = blocks.reshape(-1, BLOCK_SIZE)
    batches = np.split(blocks, range(_BLOCKS_PER_BATCH, len(blocks), _BLOCKS_PER_BATCH))
    words, lengths = map(np.concatenate, zip(*map(_pack_blocks, batches)))
    return PackedIds(len(ids), words, lengths_to_offsets(lengths))


def decode(packed: PackedIds) -> np.ndarray:
    """Unpack the original ids. Raises ``ValueError`` if the words and offsets are inconsistent."""
    n_blocks = len(packed.block_offsets) - 1
    values = np.empty(n_blocks * BLOCK_SIZE, np.uint32)
    for start in range(0, n_blocks, _BLOCKS_PER_BATCH):
        end = min(start + _BLOCKS_PER_BATCH, n_blocks)
        words = packed.words[packed.block_offsets[start] : packed.block_offsets[end]]
        _unpack_words(words, values[start * BLOCK_SIZE : end * BLOCK_SIZE])
    codes = values[: packed.count]
    excess = values[packed.count + -packed.count % BLOCK_SIZE :]
    escaped = np.flatnonzero(codes == 0)
    ids = codes - 1
    ids[escaped] = excess[: len(escaped)] + ESCAPE_THRESHOLD
    return ids


def _pack_blocks(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed words and the word count per block. Packing is vectorised across blocks."""
    values = blocks.ravel()
    best_selectors = _choose_selectors(blocks).ravel()
    is_word_start = np.zeros(len(values), bool)
    cursors = np.arange(0, len(values), BLOCK_SIZE)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + VALUES_PER_WORD[best_selectors[cursors]]
        cursors = cursors[cursors % BLOCK_SIZE > 0]
    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = selectors.astype("<u8") << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        offsets, packed = starts[indices], words[indices]
        for i in range(VALUES_PER_WORD[selector]):
            packed |= values[offsets + i].astype(np.uint64) << np.uint64(
                i * BIT_WIDTHS[selector]
            )
        words[indices] = packed
    return words, is_word_start.reshape(-1, BLOCK_SIZE).sum(1)


def _choose_selectors(blocks: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values within the block."""
    selectors = np.full(blocks.shape, len(VALUES_PER_WORD) - 1, np.uint8)
    window_max = blocks
    for selector in reversed(range(len(VALUES_PER_WORD) - 1)):
        n_extra = VALUES_PER_WORD[selector] - VALUES_PER_WORD[selector + 1]
        window_max = np.maximum(window_max[:, :-n_extra], window_max[:, n_extra:])
        fits = window_max < 1 << int(BIT_WIDTHS[selector])
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors


def _unpack_words(words: np.ndarray, values: np.ndarray) -> None:
    selectors = (words >> _SELECTOR_SHIFT).astype(np.int64)
    starts = lengths_to_offsets(VALUES_PER_WORD[selectors])
    if starts[-1] != len(values):
        raise ValueError(
            f"Damaged blocks: they hold {starts[-1]} values, not {len(values)}"
        )
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        offsets = starts[indices]
        packed = words[indices]
        width = int(BIT_WIDTHS[selector])
        for i in range(VALUES_PER_WORD[selector]):
            values[offsets + i] = packed & (1 << width) - 1
            packed >>= width
