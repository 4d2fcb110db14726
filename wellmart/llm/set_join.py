"""Exact Jaccard set similarity join that avoids all-pairs comparison within large groups.

Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008): with shingles sorted by ascending frequency, two similar sets must
share a shingle in a short prefix. Passages common to many documents sort last, so they generate no
candidate pairs.

Set DataFrames have the columns ``doc_id`` and ``shingles``. Pairs use id columns ``a`` and ``b``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    posexplode,
    sort_array,
    struct,
)

from wellmart.llm.grouping import filter_duplicate_keys, with_group_aggregates

_PARITY_WORDS = 16


def verify_jaccard_pairs(
    pairs: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return distinct pairs with exact Jaccard similarity of at least ``threshold_pct`` percent."""
    return (
        pairs.withColumns({"a": greatest("a", "b"), "b": least("a", "b")})
        .distinct()
        .join(sets.toDF("a", "of_a"), "a")
        .join(sets.toDF("b", "of_b"), "b")
        .filter(
            F.size(array_intersect("of_a", "of_b")).cast("long") * (100 + threshold_pct)
            >= (F.size("of_a").cast("long") + F.size("of_b")) * threshold_pct
        )
        .select(pairs.columns)
    )


def build_prefix_postings(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Build a posting for each shingle in a set's prefix that also occurs in another set.

    If ``shingle`` is the first that two sets share, their overlap is limited to it and later ones.
    ``reach`` is the largest size of another set for which that overlap still meets the threshold.
    Each posting also has the set's ``doc_id`` and ``size``, its count of ``unique`` shingles found
    in no other set, and a ``parity`` bitmap in which each remaining shingle flips one bit.
    """
    size = F.size("shingles").cast("long").alias("size")
    exploded = sets.select("doc_id", size, "shingles").withColumn(
        "shingle", explode("shingles")
    )
    rarest_first = sort_array(collect_list(struct("occurrences", "shingle")))["shingle"]
    parity_exprs = (
        f"bit_xor(shiftleft(bigint(pmod(shingle >> 6, {_PARITY_WORDS}) = {word}), shingle & 63))"
        for word in range(_PARITY_WORDS)
    )
    return (
        filter_duplicate_keys(exploded.drop("shingles"), "shingle")
        .groupBy("doc_id", "size")
        .agg(
            rarest_first.alias("shared"),
            (col("size") - count("*")).alias("unique"),
            array(*map(expr, parity_exprs)).alias("parity"),
        )
        .select("*", posexplode("shared").alias("place", "shingle"))
        .withColumn("rest", expr("size - unique - place"))
        .filter(f"100 * rest >= {threshold_pct} * size")
        .withColumn(
            "reach", expr(f"rest * {100 + threshold_pct} DIV {threshold_pct} - size")
        )
        .select("shingle", "doc_id", "size", "reach", "unique", "parity")
    )


def generate_leader_pairs(postings: DataFrame) -> DataFrame:
    """Pair each posting with its shingle's leader, the posting with the highest ``reach``.

    Among near-duplicates the leader is the least edited document, so one pair per posting connects
    nearly all of them.
    """
    return (
        with_group_aggregates(
            postings, "shingle", expr("max((reach, size, doc_id)) AS leader")
        )
        .filter(
            "doc_id != leader.doc_id AND size <= leader.reach AND leader.size <= reach"
        )
        .selectExpr("doc_id AS a", "leader.doc_id AS b")
    )


def generate_cross_component_pairs(
    postings: DataFrame, threshold_pct: int
) -> DataFrame:
    """Generate all candidate pairs that could connect a ``component`` to an ``other_component``.

    Only postings outside their leader's component probe for matches, and they filter by set size
    before the join. This avoids pairwise comparisons within a large connected component and with
    outliers that cannot match. Sets that are all just below the threshold are still joined, but the
    parity bitmap filter prunes them before any pair is emitted.
    """
    best_per_size = postings.groupBy("shingle", "size").agg(
        expr("max((reach, size, doc_id, component)) AS best")
    )
    leader_component = F.max("best")["component"].alias("leading")
    sizes = expr(
        "collect_list((size AS other_size, best.reach AS best_reach)) AS offers"
    )
    other_postings = postings.selectExpr(
        "shingle",
        "size AS other_size",
        "(doc_id, reach, unique, parity, component) AS other",
    )
    # Unique shingles plus the bitmaps' Hamming distance is a lower bound on symmetric difference.
    bit_diffs = (
        f"bit_count(parity[{word}] ^ other.parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    min_diff = " + ".join(["unique", "other.unique", *bit_diffs])
    return (
        with_group_aggregates(
            postings, "shingle", leader_component, sizes, of=best_per_size
        )
        .filter("component != leading")
        .select(*postings.columns, inline("offers"))
        .filter("other_size <= reach AND size <= best_reach")
        .join(other_postings, ["shingle", "other_size"])
        .filter("size <= other.reach AND component != other.component")
        .filter(
            f"({min_diff}) * {100 + threshold_pct} <= (size + other_size) * {100 - threshold_pct}"
        )
        .selectExpr(
            "doc_id AS a",
            "other.doc_id AS b",
            "component",
            "other.component AS other_component",
        )
    )
