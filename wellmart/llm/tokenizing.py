"""Batch tokenization with a ``tokenizers`` vocabulary, encoding each distinct word only once."""

from __future__ import annotations

import itertools
import json
import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wellmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

Encoder = Callable[[Tokenizer, pa.Array], tuple[np.ndarray, np.ndarray]]

# Latin, Greek and Cyrillic letters, which all Unicode versions in use classify the same way.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_SINGLE_WORD_PATTERN = f"^ ?[{_LETTERS}]+$"
# Any punctuation ends a word, but characters used in special tokens are excluded here.
_WORD_BOUNDARY_PUNCTUATION = "".join(
    char for char in string.punctuation if char not in "<|>[_]"
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 0x100 + np.arange(len(_NON_PRINTABLE_BYTES))

# This byte never occurs in UTF-8, so it can delimit words passed to the BPE model in one call.
_SEPARATOR = "\xff"
_WORDS_PER_SEQUENCE = 128
_SEQUENCES_PER_CALL = 256


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def choose_encoder(tokenizer: Tokenizer) -> Encoder:
    """Return the fastest encoder matching ``tokenizer.encode(text, add_special_tokens=False)``.

    An encoder takes the tokenizer and non-null texts. It returns the concatenated token ids and an
    array of each text's start offset followed by the final end offset.
    """
    can_split = _is_plain_byte_level_bpe(json.loads(tokenizer.to_str()))
    return encode_by_pieces if can_split else encode_whole


def encode_whole(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text directly, without splitting it first."""
    ids, lengths = _encode_individually(tokenizer, texts.to_pylist())
    return ids, lengths_to_offsets(lengths)


def encode_by_pieces(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts where byte-level BPE cannot merge, and encode each distinct piece once."""
    data, offsets = flatten_bytes(texts)
    if not len(data):
        return encode_whole(tokenizer, texts)
    split_offsets = _find_safe_split_offsets(data, offsets)
    pieces = binary_array(data, split_offsets).view(pa.string()).dictionary_encode()
    is_word = pc.match_substring_regex(pieces.dictionary, _SINGLE_WORD_PATTERN)
    encoded_words = _encode_words(tokenizer, pieces.dictionary.filter(is_word))
    encoded_non_words = _encode_individually(
        tokenizer, pieces.dictionary.filter(pc.invert(is_word)).to_pylist()
    )
    ids, lengths = map(np.concatenate, zip(encoded_words, encoded_non_words))
    words_first_order = np.argsort(
        ~is_word.to_numpy(zero_copy_only=False), kind="stable"
    )
    piece_indices = np.argsort(words_first_order)[pieces.indices.to_numpy()]
    starts = lengths_to_offsets(lengths)[piece_indices]
    lengths = lengths[piece_indices]
    return (
        ids[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[np.searchsorted(split_offsets, offsets)],
    )


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and counts for single words, bypassing the expensive pre-tokenizer."""
    data, offsets = flatten_bytes(words)
    delimited = np.insert(data, offsets[1:], ord(_SEPARATOR))
    symbols = _BYTE_TO_UNICODE[delimited].tobytes().decode("utf-16-le")
    bounds = [*(offsets + np.arange(len(offsets)))[::_WORDS_PER_SEQUENCE], len(symbols)]
    sequences = [symbols[start:end] for start, end in itertools.pairwise(bounds)]
    ids, _ = _encode_individually(Tokenizer(tokenizer.model), sequences)
    is_separator = ids == tokenizer.token_to_id(_SEPARATOR)
    return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1


def _encode_individually(
    tokenizer: Tokenizer, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    id_arrays, lengths = [np.empty(0, np.uint32)], []
    for start in range(0, len(texts), _SEQUENCES_PER_CALL):
        batch = texts[start : start + _SEQUENCES_PER_CALL]
        ids = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        id_arrays.append(np.fromiter(itertools.chain.from_iterable(ids), np.uint32))
        lengths += map(len, ids)
    return np.concatenate(id_arrays), np.array(lengths, np.int64)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE.

    If so, splitting with ``_find_safe_split_offsets`` does not change the token ids.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]

    def is_split_safe(token: dict) -> bool:
        is_one_piece = (
            len(_find_safe_split_offsets(*flatten_bytes(pa.array([token["content"]]))))
            == 2
        )
        return is_one_piece and not any(
            map(token.get, ("lstrip", "rstrip", "single_word"))
        )

    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if _SEPARATOR in token] == [_SEPARATOR]
        and all(map(is_split_safe, config.get("added_tokens", ())))
    )


def _build_letter_end_table() -> np.ndarray:
    """Build a lookup table flagging big-endian byte pairs whose second byte ends a letter."""
    table = np.zeros((256, 256), bool)
    for *lead, last in map(str.encode, _LETTERS):
        table[lead or slice(None), last] = True
    return table.ravel()


_LETTER_END_TABLE = _build_letter_end_table()


def _find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return text boundaries plus the offsets where the byte-level regex splits in any context."""

    def match_chars(characters: str) -> np.ndarray:
        table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(data.tobytes().translate(table), bool)

    byte_pairs = np.ndarray(
        len(data), ">u2", np.concatenate([np.zeros(1, np.uint8), data]), strides=1
    )
    is_letter_end = _LETTER_END_TABLE[byte_pairs]
    is_visible = is_letter_end | match_chars(string.digits + string.punctuation)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        is_visible[:-1] & match_chars(" \n")[1:]
        | is_letter_end[:-1] & match_chars(_WORD_BOUNDARY_PUNCTUATION)[1:]
    )
    is_split[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    is_split[offsets] = True
    return np.flatnonzero(is_split)
