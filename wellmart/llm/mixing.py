"""Temperature-based source mixing: each source is weighted by its token share raised to an exponent.

An exponent of 1 preserves the original proportions, and 0 weights all sources equally. A source's
quota is its weight times the token budget. The quota is filled by iterating over the source in
epochs, reshuffling its blocks each time. A source of n documents is split into about sqrt(n) blocks
of sqrt(n) documents, so no task has to sort an entire source.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sqrt,
    xxhash64,
)

from wellmart.functions.text import quoted
from wellmart.llm.arrays import text_or_empty
from wellmart.llm.grouping import deduplicate_by_key, with_copy_numbers
from wellmart.operators.joins import join_null_safe
from wellmart.sources.scratch import materialize

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixtureSettings:
    """Sampling settings. The exponent is lowered until the target entropy or epoch limit is reached.

    Attributes:
        budget: Number of tokens to sample, as a multiple of the total token count.
        flattening: Target entropy of the weights, interpolated between the original distribution
            (0) and the uniform distribution (1).
        max_epochs: Maximum number of passes over any source.
    """

    budget: float = 1.0
    flattening: float = 0.75
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.budget <= self.max_epochs and 0 <= self.flattening <= 1):
            raise ValueError(f"No weights can satisfy {self}")

    def exponent(self, token_counts: np.ndarray, source_counts: np.ndarray) -> float:
        """Find the exponent by bisection, given source sizes and the number of sources per size."""

        def weights(exponent: float) -> np.ndarray:
            return token_counts**exponent / (source_counts @ token_counts**exponent)

        def entropy(exponent: float) -> float:
            return -source_counts @ (weights(exponent) * np.log2(weights(exponent)))

        def required_epochs(exponent: float) -> float:
            return self.budget * (weights(exponent) / weights(1.0)).max()

        if len(token_counts) < 2:
            return 1.0
        target_entropy = entropy(1.0) + self.flattening * (entropy(0.0) - entropy(1.0))
        low, high = 0.0, 1.0
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            exceeds_limits = (
                entropy(mid) > target_entropy or required_epochs(mid) > self.max_epochs
            )
            low, high = (mid, high) if exceeds_limits else (low, mid)
        return high


def word_token_count() -> Column:
    """Count a document's whitespace-separated words, plus one end-of-document token."""
    return regexp_count(text_or_empty(), lit(r"\S+")) + 1


def compute_source_quotas(
    doc_sizes: DataFrame, mixture: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Return ``source, n_documents, source_tokens, exponent, weight, quota`` for each source.

    ``doc_sizes`` must have ``source`` and a positive ``n_tokens``. Only distinct source sizes are
    collected: fewer than sqrt(2 T) for T total tokens, regardless of the number of sources.
    """
    source_totals = materialize(
        doc_sizes.groupBy("source").agg(
            count("*").alias("n_documents"), F.sum("n_tokens").alias("source_tokens")
        )
    )
    size_histogram = (
        source_totals.groupBy("source_tokens")
        .count()
        .toArrow()
        .sort_by("source_tokens")
    )
    token_counts, source_counts = (
        column.to_numpy().astype(float) for column in size_histogram.columns
    )
    exponent = mixture.exponent(token_counts, source_counts)
    weight = F.pow("source_tokens", lit(exponent)) / float(
        source_counts @ token_counts**exponent
    )
    quota = least(
        F.round(weight * float(mixture.budget * (source_counts @ token_counts))).cast(
            "long"
        ),
        floor(col("source_tokens") * mixture.max_epochs),
    )
    return source_totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def plan_draws(
    documents: DataFrame,
    mixture: MixtureSettings = MixtureSettings(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return ``doc_id, source, n_tokens, epoch, block, token_offset, progress, weight`` per draw.

    A document is sampled in every epoch where its midpoint falls within the quota, so quotas are
    met to within half a document. ``token_offset`` is its position in the source's token stream.
    Sorting by ``progress`` (0 to 1) interleaves the sources in proportion to their weights.

    ``token_count`` defaults to ``word_token_count``. Every row counts, including duplicates and
    null ids, and has at least one token, even if its text is null or empty. A null source is treated
    as its own source. Duplicate rows are spread across blocks. The result is deterministic for a
    given seed and input, regardless of row order or partitioning.
    """
    doc_sizes = materialize(
        with_copy_numbers(documents.select("doc_id", "source", _n_tokens(token_count)))
    )
    quotas = compute_source_quotas(doc_sizes, mixture)

    def seeded_hash(*columns: str) -> Column:
        return xxhash64(lit(mixture.seed), *columns)

    def exclusive_cumsum(
        value_col: str, partition_by: list[str], *order_by: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return F.sum(value_col).over(cumulative_window) - col(value_col)

    block = pmod(seeded_hash("doc_id", "n_tokens", "copy"), ceil(sqrt("n_documents")))
    doc_blocks = materialize(
        join_null_safe(doc_sizes, quotas, ["source"]).withColumn("block", block)
    )
    offset_in_epoch = exclusive_cumsum(
        "block_tokens",
        ["source", "epoch"],
        seeded_hash("source", "epoch", "block"),
        "block",
    )
    sampled_blocks = (
        doc_blocks.groupBy("source", "block", "source_tokens", "quota")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn("epoch", expr("explode(sequence(0, int(quota DIV source_tokens)))"))
        .withColumn(
            "block_offset", col("epoch") * col("source_tokens") + offset_in_epoch
        )
        .filter("block_offset < quota")
        .select("source", "block", "epoch", "block_offset")
    )
    offset_in_block = exclusive_cumsum(
        "n_tokens",
        ["source", "block", "epoch"],
        seeded_hash("epoch", "doc_id"),
        "doc_id",
        "n_tokens",
    )
    return (
        join_null_safe(doc_blocks, sampled_blocks, ["source", "block"])
        .withColumn("token_offset", col("block_offset") + offset_in_block)
        .withColumn("progress", expr("try_divide(token_offset + n_tokens / 2, quota)"))
        .filter("progress <= 1")
        .select(
            "doc_id",
            "source",
            "n_tokens",
            "epoch",
            "block",
            "token_offset",
            "progress",
            "weight",
        )
    )


def mix_documents(
    documents: DataFrame,
    mixture: MixtureSettings = MixtureSettings(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return the full document row for each draw from ``plan_draws`` with a non-null id.

    Input rows are deduplicated by id, keeping one with the fewest tokens.
    """
    draws = materialize(plan_draws(documents, mixture, token_count).select("doc_id"))
    sampled_docs = deduplicate_by_key(documents, "doc_id", _n_tokens(token_count)).join(
        draws, "doc_id"
    )
    return sampled_docs.select(*map(quoted, documents.columns))


def _n_tokens(token_count: Column | None) -> Column:
    count_expr = word_token_count() if token_count is None else token_count
    return greatest(count_expr, lit(1)).cast("long").alias("n_tokens")
