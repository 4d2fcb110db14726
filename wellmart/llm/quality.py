"""Document quality scoring with a factorisation machine.

Features are hashed words, structural statistics and hashed metadata. Pairwise feature interactions
let the model learn, for example, that digits matter less in a short text than in a long one. The
model is trained on a bounded sample of labelled documents, and scoring requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    lit,
    struct,
    xxhash64,
)

from wellmart.llm.arrays import (
    chunks,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    text_or_empty,
)
from wellmart.llm.factorization import FactorizationMachine, SparseRows, fit
from wellmart.llm.words import build_shingle_sets, hash_whitespace_tokens
from wellmart.sources.scratch import materialize

# Byte classes whose frequencies are used as features. All other bytes fall into one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_OF_BYTE = bytes(
    next((n for n, members in enumerate(_BYTE_CLASSES, 1) if chr(byte) in members), 0)
    for byte in range(256)
)
# Each statistic is interpolated between its two nearest knots, so its effect can be non-linear.
_KNOTS = 12


@dataclass(frozen=True)
class QualitySettings:
    """Feature and training settings for the quality classifier.

    Attributes:
        metadata: SQL expressions that produce categorical features. The defaults are log-scale
            buckets of the byte and line counts; a column such as ``source`` can be added.
        feature_bits: Features are hashed into ``2**feature_bits`` slots.
        rank: Number of latent factors per feature.
        sample_rows: Maximum number of labelled documents to collect, sampled by hash.
        steps: Number of mini-batch gradient steps.
    """

    metadata: tuple[str, ...] = (
        "floor(log2(1 + coalesce(octet_length(text), 0)))",
        r"floor(log2(size(split(coalesce(text, ''), '\n'))))",
    )
    feature_bits: int = 16
    rank: int = 8
    sample_rows: int = 10_000
    steps: int = 400
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality model. Its size depends only on the settings: 4.7 MB with the defaults."""

    settings: QualitySettings
    machine: FactorizationMachine

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability (0 to 1) of a document being labelled good.

        Each row is scored independently on its full text. Null text is treated as empty, and null
        metadata is treated as a separate category.
        """
        return documents.withColumn("score", self._scores())

    def keep_good(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return documents.filter(self._scores() >= threshold)

    def _scores(self) -> Column:
        model = self.machine
        bits = self.settings.feature_bits

        @arrow_udf("double")
        def quality_score(text: pa.Array, metadata: pa.Array) -> pa.Array:
            batch = pa.record_batch({"text": text, "metadata": metadata})
            scores = [
                model.probabilities(_extract_features(chunk, bits))
                for chunk in chunks([batch])
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return quality_score(text_or_empty(), _metadata_hashes(self.settings))


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityClassifier:
    """Train a classifier on ``labels`` with columns ``doc_id`` and ``quality`` (1 good, 0 bad).

    Null labels, other values and labels with no matching document are ignored. Labels are
    deduplicated by id, and conflicts resolve to bad. Unless both classes are present, every
    document is scored with the smoothed positive rate, which is 0.5 if there are no labels.
    """
    sample = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(settings.seed)), "doc_id")
        .limit(settings.sample_rows)
    )
    examples = (
        documents.select(
            col("doc_id").cast("long"), text_or_empty(), _metadata_hashes(settings)
        )
        .join(broadcast(materialize(sample)), "doc_id")
        .mapInArrow(
            partial(_example_batches, bits=settings.feature_bits),
            "doc_id long, label int, features array<int>, values array<float>",
        )
        .groupBy("doc_id")
        .agg(F.min(struct("label", "features", "values")).alias("example"))
        .select("doc_id", "example.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features, offsets = flatten_lists(examples["features"].combine_chunks())
    values, _ = flatten_lists(examples["values"].combine_chunks())
    model = fit(
        SparseRows(features, values, offsets),
        examples["label"].to_numpy(),
        2**settings.feature_bits,
        settings.rank,
        settings.steps,
        settings.seed,
    )
    return QualityClassifier(settings, model)


def _metadata_hashes(settings: QualitySettings) -> Column:
    hashes = [
        xxhash64(lit(i), F.expr(expr)) for i, expr in enumerate(settings.metadata)
    ]
    return array(*hashes).cast("array<long>").alias("metadata")


def _example_batches(
    batches: Iterable[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        rows = _extract_features(chunk, bits)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "label": chunk["label"],
                "features": list_array(rows.features, rows.offsets),
                "values": list_array(rows.values, rows.offsets),
            }
        )


def _extract_features(chunk: pa.RecordBatch, bits: int) -> SparseRows:
    """Build sparse features. Knots use the first slots; words and metadata hash into the rest."""
    words, word_offsets = hash_whitespace_tokens(chunk["text"])
    statistics = _structural_features(chunk["text"], words, word_offsets) * (_KNOTS - 1)
    reserved = statistics.shape[1] * _KNOTS
    slots = 2**bits - reserved

    pairs = parent_indices(word_offsets) << bits | (words % np.uint64(slots)).view(
        np.int64
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    word_rows = pairs >> bits
    word_values = np.sqrt(counts / np.diff(word_offsets)[word_rows])

    lower = np.minimum(statistics.astype(np.int64), _KNOTS - 2)
    knots = (lower + np.arange(0, reserved, _KNOTS)).ravel()
    weights = (statistics - lower).ravel()
    knot_rows = np.repeat(np.arange(len(chunk)), statistics.shape[1])
    metadata, metadata_offsets = flatten_lists(chunk["metadata"])

    entries = (
        (word_rows, reserved + (pairs & 2**bits - 1), word_values),
        (knot_rows, knots, 1 - weights),
        (knot_rows, knots + 1, weights),
        (
            parent_indices(metadata_offsets),
            reserved + metadata % slots,
            np.ones(len(metadata)),
        ),
    )
    rows, features, values = map(np.concatenate, zip(*entries))
    order = np.argsort(rows, kind="stable")
    offsets = lengths_to_offsets(np.bincount(rows))
    return SparseRows(
        features[order].astype(np.int32), values[order].astype(np.float32), offsets
    )


def _structural_features(
    texts: pa.Array, words: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Compute byte-class, length, word-length and repetition features per text, in [0, 1]."""
    data, offsets = flatten_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    class_counts = [
        np.bincount(text_classes, minlength=len(_BYTE_CLASSES) + 1)
        for text_classes in np.split(classes, offsets[1:-1])
    ]
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(np.diff(word_offsets), 1)
    distinct_ratios = [
        np.diff(build_shingle_sets(words, word_offsets, width)[1])
        / np.maximum(n_words - width + 1, 1)
        for width in (1, 3)
    ]
    row = parent_indices(word_offsets)
    adjacent_repeats = np.bincount(
        row[~(run_start_mask(words) | run_start_mask(row))], minlength=len(texts)
    )
    statistics = [
        np.sqrt(np.stack(class_counts) / n_bytes[:, None]),
        np.log2(n_words) / 12,
        np.log2(n_bytes / n_words) / 5,
        np.sqrt(adjacent_repeats / n_words),
        *distinct_ratios,
    ]
    return np.clip(np.column_stack(statistics), 0, 1)
