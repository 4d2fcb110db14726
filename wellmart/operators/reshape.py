"""Helpers for unpivoting columns into rows, so one table scan can process many columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from wellmart.functions.text import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column that emits one row per mapping. Values are columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))


def stack_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_col: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``(*keep, column_name, value_col)`` rows, dropping null values."""
    unpivoted = df.unpivot(
        list(keep), [quoted(name) for name in columns], "column_name", value_col
    )
    return unpivoted.filter(col(value_col).isNotNull())


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Apply the same aggregates to each column in one scan, always returning one row per column."""
    return df.agg(
        explode_records(
            {"column_name": name, **build_aggs(col(quoted(name)))} for name in columns
        )
    )
