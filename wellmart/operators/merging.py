"""Deduplication to one row per key, aggregating measures and selecting attribute values.

The top-ranked row is selected with ``min`` over a struct instead of a window. ``min`` supports
partial aggregation before the shuffle, so even a skewed key with a third of all rows shuffles only
one row per task, and the measures come from the same aggregation without a join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, count, expr, struct, xxhash64

from wellmart.operators.key_filter import KeyBloomFilter
from wellmart.operators.reshape import stack_columns
from wellmart.sources.scratch import materialize


@dataclass(frozen=True)
class MergeRule:
    """A specification for merging rows, written in SQL expressions so it can also define a view.

    Attributes:
        keys: The columns that identify a merged row. Null is treated as a distinct key value.
        measures: A mapping from output column name to aggregate expression.
        preference: Ascending sort expressions that put the best row first; nulls sort first.
        attributes: The descriptive columns. They break ties in ``preference`` in the order given,
            ascending with nulls last, so the result does not depend on input row order.
    """

    keys: tuple[str, ...]
    measures: Mapping[str, str]
    preference: tuple[str, ...]
    attributes: tuple[str, ...]

    def needing(self, required_cols: Sequence[str]) -> MergeRule:
        """Return a copy without the attributes that follow the last required one.

        Those attributes only break later ties, so they cannot affect the required values.
        """
        prefix_length = max(
            (self.attributes.index(name) + 1 for name in required_cols), default=0
        )
        return replace(self, attributes=self.attributes[:prefix_length])

    @property
    def rank(self) -> str:
        """SQL for a sort key struct that orders the best row first and includes the attributes."""
        tie_breakers = (f"{name} IS NULL, {name}" for name in self.attributes)
        return f"struct({', '.join([*self.preference, *tie_breakers])})"

    @property
    def has_key(self) -> str:
        """A SQL predicate that is true when all key columns are non-null."""
        return " AND ".join(f"{key} IS NOT NULL" for key in self.keys)

    @property
    def measure_columns(self) -> list[str]:
        """The aggregate expression for each measure, aliased to its output name."""
        return [f"{aggregate} AS {name}" for name, aggregate in self.measures.items()]

    @property
    def aggregates(self) -> list[str]:
        """The measure aggregates, plus the top-ranked row's sort key as ``best``."""
        return [
            *self.measure_columns,
            f"min({self.rank}) FILTER (WHERE {self.has_key}) AS best",
        ]

    @property
    def outputs(self) -> list[str]:
        """The projection over ``aggregates``: keys, measures and the top-ranked row's attributes."""
        return [
            *self.keys,
            *self.measures,
            *(f"best.{name} AS {name}" for name in self.attributes),
        ]


def merge_ranked(rows: DataFrame, rule: MergeRule) -> DataFrame:
    """Aggregate measures by key, keeping the ``best`` sort key for comparison with later rows."""
    return rows.groupBy(*rule.keys).agg(*map(expr, rule.aggregates))


def merge_best_row(rows: DataFrame, rule: MergeRule) -> DataFrame:
    """Deduplicate by key, taking all attributes from the top-ranked row, including its nulls.

    Groups with a null key get null attributes.
    """
    return merge_ranked(rows, rule).selectExpr(*rule.outputs)


def merge_sparse_duplicates(
    rows: DataFrame, rule: MergeRule, single_row_measures: Mapping[str, str]
) -> DataFrame:
    """Deduplicate like ``merge_best_row``, optimized for input whose keys are mostly unique.

    Duplicate keys are found by shuffling key hashes, so only candidate duplicates are shuffled in
    full. ``single_row_measures`` gives each measure's expression for a key with one row. The input
    is scanned three times and should be materialized.
    """
    hashed = rows.withColumn("key_hash", xxhash64(*rule.keys))
    duplicate_filter = KeyBloomFilter(
        hashed.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    unique_df = duplicate_filter.others(hashed).selectExpr(
        *rule.keys,
        *(f"{single_row_measures[name]} AS {name}" for name in rule.measures),
        *(f"if({rule.has_key}, {name}, NULL) AS {name}" for name in rule.attributes),
    )
    return unique_df.union(merge_best_row(duplicate_filter.candidates(hashed), rule))


def merge_measures_first(rows: DataFrame, rule: MergeRule) -> DataFrame:
    """Deduplicate like ``merge_best_row`` when rows are too scattered for partial aggregation.

    The first scan aggregates the measures and each key's minimum preference, without the
    attributes. A second scan reads the attributes from only the rows that may match that
    preference. The input should be materialized.
    """
    keys = list(rule.keys)
    ranked = rows.withColumn(
        "preference", expr(f"struct({', '.join(rule.preference)})")
    )
    min_preference = F.min("preference").alias("preference")
    measures_df = materialize(
        ranked.groupBy(keys).agg(*map(expr, rule.measure_columns), min_preference)
    )
    candidates = KeyBloomFilter(measures_df.select(*keys, "preference")).candidates(
        ranked
    )
    best_df = merge_ranked(candidates, replace(rule, measures={}))
    return measures_df.join(best_df, keys, "left").selectExpr(*rule.outputs)


def merge_best_row_query(source: str, rule: MergeRule) -> str:
    """Build the SQL query equivalent to ``merge_best_row``."""
    keys = ", ".join(rule.keys)
    subquery = (
        f"SELECT {keys}, {', '.join(rule.aggregates)} FROM {source} GROUP BY {keys}"
    )
    return f"SELECT {', '.join(rule.outputs)} FROM ({subquery})"


def merge_first_non_null(rows: DataFrame, rule: MergeRule) -> DataFrame:
    """Deduplicate by key, taking each attribute's first non-null value in rank order.

    Rows with a null key are dropped.
    """
    attribute_aggs = {
        name: f"(min({rule.needing([name]).rank}) FILTER (WHERE {name} IS NOT NULL)).{name}"
        for name in rule.attributes
    }
    return _merge_with_aggregates(rows, rule, lambda df: df, attribute_aggs)


def merge_most_frequent(rows: DataFrame, rule: MergeRule, weight: str) -> DataFrame:
    """Deduplicate by key, taking each attribute's most frequent non-null value.

    Ties are broken by the highest integer ``weight``, then by the smallest value. Rows with a null
    key are dropped.
    """

    def count_values(duplicates_df: DataFrame) -> DataFrame:
        unpivoted = stack_columns(
            duplicates_df, rule.attributes, keep=[*rule.keys, weight]
        )
        return unpivoted.groupBy(*rule.keys, "column_name", "value").agg(
            expr(
                f"struct(-count(*), max({weight}) IS NULL, ~max({weight}), value) AS standing"
            )
        )

    attribute_aggs = {
        name: f"(min(standing) FILTER (WHERE column_name = '{name}')).value"
        for name in rule.attributes
    }
    return _merge_with_aggregates(rows, rule, count_values, attribute_aggs)


def _merge_with_aggregates(
    rows: DataFrame,
    rule: MergeRule,
    build_candidates: Callable[[DataFrame], DataFrame],
    attribute_aggs: Mapping[str, str],
) -> DataFrame:
    """Deduplicate with one aggregate per attribute over the output of ``build_candidates``.

    Per-attribute aggregation is expensive and unnecessary for most keys, which have a single row.
    A first aggregation resolves those keys and identifies the duplicate keys. Only the rows of
    duplicate keys are then read again and passed to ``build_candidates``.
    """
    keys = list(rule.keys)
    keyed_df = rows.filter(rule.has_key)
    merged = materialize(
        keyed_df.groupBy(keys).agg(
            *map(expr, rule.measure_columns),
            any_value(struct(*rule.attributes)).alias("best"),
            (count("*") > 1).alias("repeats"),
        )
    )
    duplicate_keys = materialize(merged.filter("repeats").drop("best"))
    fields = ", ".join(
        f"{aggregate} AS {name}" for name, aggregate in attribute_aggs.items()
    )
    # Grouping by a struct avoids reusing the join's partitioning, so the join can split skewed keys.
    attributes_df = (
        build_candidates(keyed_df.join(duplicate_keys, keys, "left_semi"))
        .groupBy(struct(*keys).alias("key"))
        .agg(expr(f"struct({fields}) AS best"))
    )
    resolved = duplicate_keys.join(attributes_df.select("key.*", "best"), keys, "left")
    return merged.filter("NOT repeats").unionByName(resolved).selectExpr(*rule.outputs)


def get_latest_non_null(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return each column's latest non-null value per key, ordered by ``order_cols``."""
    sort_key = (
        f"struct({', '.join(order_cols)})" if len(order_cols) > 1 else order_cols[0]
    )
    latest_exprs = (
        f"max_by({name}, {sort_key}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in columns
    )
    return rows.groupBy(*keys).agg(*map(expr, latest_exprs))
