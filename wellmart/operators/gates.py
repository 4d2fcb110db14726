"""Validate records and files against a column contract before loading."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, expr, isnull, lit, when

from wellmart.contract import ColumnContract
from wellmart.functions.numbers import not_whole, total
from wellmart.operators.reshape import explode_records

ACCEPTING_VERDICTS = ("pass", "warn")
REJECTING_VERDICTS = ("malformed", "null_key", "negative")


def validate_files(
    files_df: DataFrame, cleaned_df: DataFrame, contract: ColumnContract
) -> DataFrame:
    """Add violation counts and a ``verdict`` to each file in a single scan.

    The verdict is the first match among ``empty``, ``malformed`` (a record has extra fields),
    ``null_key``, ``negative``, ``warn`` (duplicate keys within the file) and ``pass``.
    The counts are ``records``, ``long_records``, ``duplicate_rows`` and, for each column with
    the corresponding rule, ``null_<column>``, ``negative_<column>`` and ``not_whole_<column>``.
    """
    conditions = {
        "records": lit(True),
        "long_records": F.col("too_long"),
        **{f"null_{name}": isnull(name) for name in contract.non_null},
        **{f"negative_{name}": F.col(name) < 0 for name in contract.non_negative},
        **{f"not_whole_{name}": not_whole(F.col(name)) for name in contract.numeric},
    }
    duplicate_count = expr("if(records > 1, records, 0L)" if contract.key else "0L")
    file_counts_df = (
        cleaned_df.groupBy("file_id", *contract.key)
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .groupBy("file_id")
        .agg(*map(total, conditions), F.sum(duplicate_count).alias("duplicate_rows"))
    )
    verdict_sql = """
        CASE WHEN records = 0 THEN 'empty'
             WHEN long_records > 0 THEN 'malformed'
             WHEN null_column IS NOT NULL THEN 'null_key'
             WHEN negative_column IS NOT NULL THEN 'negative'
             WHEN duplicate_rows > 0 THEN 'warn'
             ELSE 'pass' END"""
    return (
        files_df.join(file_counts_df, "file_id", "left")
        .fillna(0, [*conditions, "duplicate_rows"])
        .withColumn("null_column", _first_failing_column("null", contract.non_null))
        .withColumn(
            "negative_column", _first_failing_column("negative", contract.non_negative)
        )
        .withColumn("verdict", expr(verdict_sql))
    )


def build_rule_report(verdicts_df: DataFrame, contract: ColumnContract) -> DataFrame:
    """Aggregate ``validate_files`` output to one row per contract rule, including passing rules."""
    rules = [("non_null", name, f"null_{name}", "error") for name in contract.non_null]
    rules += [
        ("non_negative", name, f"negative_{name}", "error")
        for name in contract.non_negative
    ]
    unique_severity = "error" if contract.enforce_unique else "warn"
    rules.append(
        ("unique_key", ",".join(contract.key), "duplicate_rows", unique_severity)
    )
    error_cols = [
        "long_records",
        *(col for _, _, col, severity in rules if severity == "error"),
    ]
    return verdicts_df.agg(
        explode_records(
            {
                "rule": rule,
                "column_name": column,
                "violations": expr(f"coalesce(sum({count_col}), 0)"),
                "status": expr(f"if(sum({count_col}) > 0, '{severity}', 'pass')"),
            }
            for rule, column, count_col, severity in rules
        ),
        expr("coalesce(sum(records), 0) AS total_rows"),
        expr(f"count_if({' + '.join(error_cols)} > 0) = 0 AS would_load"),
    )


def classify_row(
    cleaned_values: Mapping[str, Column],
    contract: ColumnContract,
    null_reasons: Mapping[str, str],
) -> Column:
    """Return the first rule a raw row violates, given its ``cleaned_values``, or ``loaded``.

    A null is reported as ``null_<column>`` unless ``null_reasons`` overrides that label.
    """
    return coalesce(
        *(
            when(cleaned_values[name].isNull(), null_reasons.get(name, f"null_{name}"))
            for name in contract.non_null
        ),
        # Check for a minus sign first to skip numeric parsing for nearly all values.
        *(
            when(F.col(name).contains("-") & (cleaned_values[name] < 0), "negative")
            for name in contract.non_negative
        ),
        lit("loaded"),
    )


def _first_failing_column(rule: str, columns: tuple[str, ...]) -> Column:
    failing_cols = (when(F.col(f"{rule}_{name}") > 0, name) for name in columns)
    return coalesce(*failing_cols, lit(None).cast("string"))
