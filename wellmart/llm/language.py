"""Language identification using hyperdimensional computing.

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by binding: its letter
vectors are rotated by position and multiplied elementwise. A text profile bundles (sums) its
trigram vectors, and a language prototype does the same over all texts in that language. The
prediction is the language whose prototype has the highest cosine similarity to the text profile
(Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016).

Trigrams are weighted by the rounded square root of their count so repeated words do not dominate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wellmart.llm.arrays import chunks, mix64, random_uint64, text_or_empty

DIMENSIONS = 2048
UNDETERMINED = "und"

# A trigram packs three code points into one integer. Runs of non-letters collapse to one space.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_TRIGRAM_BATCH_SIZE = 512
_CHUNK_BYTES = 256 * 1024
_CHUNK_ROWS = 128


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with sorted ``languages`` and one L2-normalised ``prototypes`` row for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, lang_pred, score`` for each row, based only on its full text.

        The score is the cosine similarity clipped at 0, and ties go to the first language. Texts
        that are null or have no letters get ``und`` with score 0, as do all if the model is empty.
        """
        return documents.select(col("doc_id").cast("long"), text_or_empty()).mapInArrow(
            partial(_prediction_batches, model=self),
            "doc_id long, lang_pred string, score double",
        )


def train_language_model(
    documents: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageModel:
    """Train on all rows with a non-null ``lang`` and letters in ``text``, including duplicates.

    Trigram counting and bundling stay distributed even if the data is skewed towards one language.
    Only the prototypes are collected: ``dimensions`` values (a multiple of 64) per language.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("The number of dimensions must be a multiple of 64")
    profile_sums = (
        documents.filter(col("lang").isNotNull())
        .select(col("lang").cast("string"), text_or_empty())
        .mapInArrow(_count_batches, "lang string, trigram long, n long")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(
            partial(_bundle_batches, dimensions=dimensions),
            "lang string, place long, value long",
        )
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )
    prototypes = profile_sums["value"].to_numpy().reshape(-1, dimensions).astype(float)
    return LanguageModel(
        tuple(profile_sums["lang"].unique().to_pylist()), _unit_rows(prototypes)
    )


def count_trigrams(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return ``(trigrams, groups, counts)`` for lowercased texts, sorted by trigram, then group."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    unique_points = np.flatnonzero(np.bincount(code_points))
    normalised = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, unique_points)
    ]
    # Dictionary-encode the letters, with space as 0, so a trigram and its group fit in one integer.
    alphabet, letter_ids = np.unique(normalised, return_inverse=True)
    letter_id_lookup = np.zeros(unique_points[-1] + 1, np.int64)
    letter_id_lookup[unique_points] = letter_ids
    letters = letter_id_lookup[code_points]

    text_ends = np.cumsum(list(map(len, padded)))
    keep_mask = letters > 0
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[0] = keep_mask[text_ends[:-1]] = True
    keep_idx = np.flatnonzero(keep_mask)
    letters = letters[keep_idx]
    group_ids = np.repeat(
        groups, np.diff(np.searchsorted(keep_idx, text_ends), prepend=0)
    )

    bits = len(alphabet).bit_length()
    group_bits = int(groups.max()).bit_length()
    keys = (
        (letters[:-2] << bits | letters[1:-1]) << bits | letters[2:]
    ) << group_bits | group_ids[2:]
    # Consecutive spaces occur only at boundaries between texts.
    within_text = (letters[:-1] | letters[1:]) > 0
    keys, counts = np.unique(
        keys[within_text[:-1] & within_text[1:]], return_counts=True
    )
    trigrams = sum(
        alphabet[keys >> group_bits + pos * bits & 2**bits - 1]
        << pos * _CODE_POINT_BITS
        for pos in range(3)
    )
    return trigrams, keys & 2**group_bits - 1, counts


def bundle(
    trigrams: np.ndarray,
    groups: np.ndarray,
    counts: np.ndarray,
    n_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Return the weighted sum of trigram vectors for each group. ``trigrams`` must be sorted."""
    unique_trigrams, first_idx, column_idx = np.unique(
        trigrams, return_index=True, return_inverse=True
    )
    weights = np.rint(np.sqrt(counts))
    offsets = np.append(first_idx, len(trigrams))
    vectors = _bind(unique_trigrams, dimensions)
    negative_weights = np.zeros((n_groups, dimensions))
    for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
        sign_bits = np.unpackbits(
            vectors[start : start + _TRIGRAM_BATCH_SIZE], axis=1
        ).astype(np.float32)
        batch_slice = slice(offsets[start], offsets[start + len(sign_bits)])
        weight_matrix = np.zeros((n_groups, len(sign_bits)), np.float32)
        weight_matrix[groups[batch_slice], column_idx[batch_slice] - start] = weights[
            batch_slice
        ]
        negative_weights += weight_matrix @ sign_bits
    return np.bincount(groups, weights, n_groups)[:, None] - 2 * negative_weights


def letter_bits(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each code point's random vector as sign bits, where a set bit represents -1."""
    hashes = mix64(
        code_points.astype(np.uint64)[:, None] + random_uint64(dimensions // 64, seed=0)
    )
    return np.unpackbits(hashes.astype("<u8").view(np.uint8), axis=1)


def _bind(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as packed sign bits, using XOR for elementwise multiplication."""
    vectors = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for pos in range(3):
        code_points = trigrams >> pos * _CODE_POINT_BITS & 2**_CODE_POINT_BITS - 1
        letters, inverse = np.unique(code_points, return_inverse=True)
        rotated = np.roll(letter_bits(letters, dimensions), pos, axis=1)
        vectors ^= np.packbits(rotated, axis=1)[inverse]
    return vectors


def _unit_rows(profiles: np.ndarray) -> np.ndarray:
    """L2-normalise integer-valued rows, leaving all-zero rows unchanged."""
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        langs = chunk["lang"].dictionary_encode()
        trigrams, groups, counts = count_trigrams(
            chunk["text"], langs.indices.to_numpy()
        )
        yield pa.record_batch(
            {"lang": langs.dictionary.take(groups), "trigram": trigrams, "n": counts}
        )


def _bundle_batches(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    for unsorted_batch in batches:
        batch = unsorted_batch.sort_by("trigram")
        langs = batch["lang"].dictionary_encode()
        trigram_counts = (
            batch["trigram"].to_numpy(),
            langs.indices.to_numpy(),
            batch["n"].to_numpy(),
        )
        profiles = bundle(*trigram_counts, len(langs.dictionary), dimensions)
        lang_idx, dim_idx = np.indices(profiles.shape).reshape(2, -1)
        lang = langs.dictionary.take(lang_idx)
        value = profiles.ravel().astype(np.int64)
        yield pa.record_batch({"lang": lang, "place": dim_idx, "value": value})


def _prediction_batches(
    batches: Iterable[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*model.languages, UNDETERMINED])
    prototypes = model.prototypes
    for chunk in chunks(batches, _CHUNK_BYTES, _CHUNK_ROWS):
        trigram_counts = count_trigrams(chunk["text"], np.arange(len(chunk)))
        profiles = bundle(*trigram_counts, len(chunk), prototypes.shape[1])
        similarities = np.einsum("td,ld->tl", _unit_rows(profiles), prototypes)
        has_letters = profiles.any(1)
        best_idx = np.column_stack(
            [similarities, np.where(has_letters, -np.inf, np.inf)]
        ).argmax(1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels.take(best_idx),
                "score": np.minimum(similarities.max(1, initial=0), 1),
            }
        )
