"""Declarative data quality checks with configurable severity.

A suite is a plain list of checks. For a custom check, use ``RowCheck`` for a row-level condition
and ``QueryCheck`` for anything else. Nulls count as violations only in the two null checks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import date
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
)

from wellmart.functions.text import quoted
from wellmart.operators.reshape import explode_records, union_all

Severity = Literal["warn", "error"]


@dataclass(frozen=True)
class Check:
    """Base class for a check with a name, a target column and a severity."""

    name: str
    column: str
    _: KW_ONLY
    severity: Severity = "error"

    def __post_init__(self) -> None:
        if self.severity not in get_args(Severity):
            raise ValueError(f"A severity is 'warn' or 'error', not {self.severity!r}")

    def violations(self, rows: DataFrame) -> DataFrame:
        """Return the violations, or an empty DataFrame if the check passes."""
        raise NotImplementedError

    def failures(self) -> Column:
        """Return a failure count aggregate over all rows, or over a query check's violations."""
        raise NotImplementedError

    @property
    def labels(self) -> dict[str, str]:
        """The columns that identify the check in a report."""
        return {
            "check_name": self.name,
            "column_name": self.column,
            "severity": self.severity,
        }


@dataclass(frozen=True)
class RowCheck(Check):
    """Counts one failure per row for which ``offends`` is true."""

    offends: Column

    def violations(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.offends)

    def failures(self) -> Column:
        return count_if(self.offends)


@dataclass(frozen=True)
class NullShareCheck(Check):
    """Counts one failure if the null ratio is strictly above ``limit``. Empty input passes."""

    limit: float

    def violations(self, rows: DataFrame) -> DataFrame:
        return compute_null_ratios(rows, [self.column]).filter(
            col("null_ratio") > self.limit
        )

    def failures(self) -> Column:
        null_ratio = try_divide(count_if(isnull(self.column)), count("*"))
        return when(null_ratio > self.limit, 1).otherwise(0).cast("bigint")


@dataclass(frozen=True)
class ValueCheck(Check):
    """Counts one failure per distinct column value for which ``offends`` is true."""

    offends: Column

    def violations(self, rows: DataFrame) -> DataFrame:
        return _value_counts(rows.filter(self.offends), self.column)

    def failures(self) -> Column:
        return count_distinct(when(self.offends, col(self.column)))


@dataclass(frozen=True)
class QueryCheck(Check):
    """Counts one failure per row returned by ``query``, or sums the ``weight`` column if set."""

    query: Callable[[DataFrame], DataFrame]
    weight: str | None = None

    def violations(self, rows: DataFrame) -> DataFrame:
        return self.query(rows)

    def failures(self) -> Column:
        return coalesce(F.sum(self.weight), lit(0)) if self.weight else count("*")


def not_null(column: str, severity: Severity = "error") -> Check:
    """Build a check that fails for each row where the column is null."""
    return RowCheck("not_null", column, isnull(column), severity=severity)


def non_negative(column: str, severity: Severity = "error") -> Check:
    """Build a check that fails for each row with a negative value."""
    return RowCheck("non_negative", column, col(column) < 0, severity=severity)


def between_inclusive(
    column: str, low: float, high: float, severity: Severity = "error"
) -> Check:
    """Build a check that fails for each row with a value outside the inclusive range."""
    out_of_range = ~col(column).between(low, high)
    return RowCheck("between_inclusive", column, out_of_range, severity=severity)


def non_future_year(column: str, as_of: date, severity: Severity = "error") -> Check:
    """Build a check that fails for each row with a year later than ``as_of.year``."""
    return RowCheck(
        "non_future_year", column, col(column) > as_of.year, severity=severity
    )


def max_null_proportion(
    column: str, limit: float, severity: Severity = "error"
) -> Check:
    """Build a check that fails once if the column's null ratio exceeds ``limit``."""
    return NullShareCheck("max_null_proportion", column, limit, severity=severity)


def unique(column: str, severity: Severity = "error") -> Check:
    """Build a check that fails once per duplicated value. Violations list values and counts."""

    def find_duplicates(rows: DataFrame) -> DataFrame:
        return _value_counts(rows.dropna(subset=column), column).filter("n > 1")

    return QueryCheck("unique", column, find_duplicates, severity=severity)


def unique_combination(columns: Sequence[str], severity: Severity = "error") -> Check:
    """Build a check that fails once per duplicated combination, treating nulls as equal."""

    def find_duplicates(rows: DataFrame) -> DataFrame:
        return _value_counts(rows, *columns).filter("n > 1")

    return QueryCheck(
        "unique_combination", ",".join(columns), find_duplicates, severity=severity
    )


def accepted_values(
    column: str, values: Sequence[str], severity: Severity = "error"
) -> Check:
    """Build a check that fails once per distinct unlisted value. Violations include counts."""
    return ValueCheck(
        "accepted_values", column, ~col(column).isin(*values), severity=severity
    )


def relationships(
    column: str, parent: DataFrame, field: str, severity: Severity = "error"
) -> Check:
    """Build a referential integrity check that fails for each row with no match in ``parent``.

    Violations list the unmatched values and their counts. Both sides are reduced to distinct
    values before the join, so either may be large or skewed.
    """

    def find_orphans(rows: DataFrame) -> DataFrame:
        keys_df = parent.select(col(field).alias(column)).distinct()
        return _value_counts(rows.dropna(subset=column), column).join(
            keys_df, column, "left_anti"
        )

    return QueryCheck(
        "relationships", column, find_orphans, weight="n", severity=severity
    )


def check_report(relation: str, rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with its ``failures`` and a ``status`` of ``pass`` or its severity.

    All checks except query checks share a single scan.
    """

    def count_failures(df: DataFrame, check_group: Iterable[Check]) -> DataFrame:
        return df.agg(
            explode_records(
                {**check.labels, "failures": check.failures()} for check in check_group
            )
        )

    single_scan_checks = [
        check for check in checks if not isinstance(check, QueryCheck)
    ]
    query_checks = [check for check in checks if isinstance(check, QueryCheck)]
    result_dfs = (
        [count_failures(rows, single_scan_checks)] if single_scan_checks else []
    )
    result_dfs += [
        count_failures(check.violations(rows), [check]) for check in query_checks
    ]
    return union_all(result_dfs).select(
        lit(relation).alias("relation"),
        "column_name",
        "check_name",
        "severity",
        "failures",
        expr("if(failures = 0, 'pass', severity) AS status"),
    )


def build_check_error_report(
    spark: SparkSession, relation: str, check: Check
) -> DataFrame:
    """Build an ``error`` report row with null ``failures`` for a check that could not run."""
    return spark.createDataFrame(
        [(relation, check.column, check.name, check.severity, None, "error")],
        "relation string, column_name string, check_name string, severity string, "
        "failures bigint, status string",
    )


def find_failing_rows(
    rows: DataFrame, checks: Sequence[Check], columns: Sequence[str]
) -> DataFrame:
    """Return each row's ``columns`` once per row check it fails, using a single scan."""
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    fails_any = greatest(lit(False), *(check.offends for check in row_checks))
    results = explode_records(
        {**check.labels, "fails": check.offends} for check in row_checks
    )
    return (
        rows.filter(fails_any).select(results, *columns).filter("fails").drop("fails")
    )


def compute_null_ratios(
    rows: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total_rows``, ``null_rows`` and ``null_ratio`` for each group and column."""
    total_rows = count("*")
    counts = explode_records(
        {
            "column_name": name,
            "total_rows": total_rows,
            "null_rows": total_rows - count(quoted(name)),
        }
        for name in columns
    )
    counts_df = rows.groupBy(*group_by).agg(counts)
    return counts_df.withColumn("null_ratio", try_divide("null_rows", "total_rows"))


def _value_counts(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy(*columns).agg(count("*").alias("n"))
