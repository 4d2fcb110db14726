"""Clean string columns according to a column contract and audit the results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    map_from_arrays,
    upper,
    when,
)

from wellmart.contract import DEFAULT_NULL_MARKERS, ColumnContract
from wellmart.functions import fields
from wellmart.functions.numbers import not_whole
from wellmart.functions.text import ascii_upper, quoted
from wellmart.operators.reshape import aggregate_per_column, stack_columns


def map_headers(
    df: DataFrame, header_map: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Rename string columns in one projection, using exact, case-sensitive matching.

    Missing columns are filled with null. Columns that are neither mapped nor kept go into the
    ``unmapped`` map, since an unexpected top-level ``COUNTY`` would collide with ``county``.
    """
    source_cols = [name for name in df.columns if name not in keep]
    unmapped_cols = [name for name in source_cols if name not in header_map]
    unmapped = map_from_arrays(lit(unmapped_cols), array(*map(quoted, unmapped_cols)))
    return df.select(
        *keep,
        *(
            expr(
                f"string({quoted(header) if header in source_cols else 'NULL'})"
            ).alias(name)
            for header, name in header_map.items()
        ),
        unmapped.cast("map<string,string>").alias("unmapped"),
    )


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*(name.lower() for name in df.columns))


def replace_markers_with_null(
    df: DataFrame, columns: Sequence[str], markers: Sequence[str] = DEFAULT_NULL_MARKERS
) -> DataFrame:
    """Replace values that exactly match a null marker with null, before any trimming."""
    return df.withColumns(
        {name: _null_if_marker(quoted(name), markers, quoted(name)) for name in columns}
    )


def build_cleaning_expressions(contract: ColumnContract) -> dict[str, Column]:
    """Build a cleaning expression for each string column in the contract.

    Null markers are matched before trimming, so a padded `` UNK `` is kept as ``UNK`` and a
    whitespace-only value becomes an empty string.
    """

    def clean_column(name: str) -> Column:
        value_sql = raw_sql = quoted(name)
        if name in contract.stripped:
            value_sql = fields.stripped(value_sql)
        if name in contract.upper_cased:
            value_sql = f"upper({value_sql})"
        if name in contract.numeric:
            value_sql = fields.number(raw_sql)
        return _null_if_marker(raw_sql, contract.all_markers, value_sql)

    return {name: clean_column(name) for name in contract.columns}


def clean(df: DataFrame, contract: ColumnContract) -> DataFrame:
    """Replace the contract's columns with cleaned values. Numeric columns become doubles."""
    return clean_unmapped(
        df.withColumns(build_cleaning_expressions(contract)), contract
    )


def clean_unmapped(df: DataFrame, contract: ColumnContract) -> DataFrame:
    """Replace null markers with null in the ``unmapped`` map, if present. Keep other values."""
    if "unmapped" not in df.columns:
        return df
    value_sql = (
        f"if({fields.is_null_marker('field', contract.all_markers)}, NULL, field)"
    )
    return df.withColumn(
        "unmapped", expr(f"transform_values(unmapped, (_, field) -> {value_sql})")
    )


def numeric_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each double column's range and whether all its values fit in a bigint."""
    profile_df = aggregate_per_column(
        df,
        columns,
        lambda value: {
            "non_null": count(value),
            "not_whole": count_if(not_whole(value)),
            "min_value": F.min(value),
            "max_value": F.max(value),
        },
    )
    return profile_df.selectExpr(
        "column_name",
        "non_null",
        "not_whole",
        "if(not_whole = 0, 'bigint', 'double') AS chosen_type",
        "min_value",
        "max_value",
    )


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given data types."""
    return df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
    )


def count_cleaning_losses(df: DataFrame, contract: ColumnContract) -> DataFrame:
    """Count raw values that cleaning converts to null or that nearly match a null marker.

    The ``cause`` is ``marker``, ``not_a_number`` or ``near_marker``. A ``near_marker`` value
    differs from a marker only in padding or ASCII case and stays non-null after cleaning.
    """
    raw_text = col("raw_text")
    trimmed = expr(fields.stripped("raw_text"))
    markers = [lit(marker) for marker in contract.all_markers]
    # The first predicate is a fast prefilter that rejects nearly all values. The second is exact.
    is_near_marker = upper(trimmed).isin(*map(upper, markers))
    is_near_marker &= ascii_upper(trimmed).isin(*map(ascii_upper, markers))
    is_numeric = col("column_name").isin(*contract.numeric)
    cause = (
        when(raw_text.isin(markers), "marker")
        .when(
            is_numeric, when(expr(fields.number("raw_text")).isNull(), "not_a_number")
        )
        .when(is_near_marker, "near_marker")
    )
    return (
        stack_columns(df, contract.columns, "raw_text")
        .filter(cause.isNotNull())
        .groupBy("column_name", "raw_text")
        .agg(count("*").alias("n"))
        .select("column_name", "raw_text", cause.alias("cause"), "n")
    )


def _null_if_marker(raw_sql: str, markers: Sequence[str], value_sql: str) -> Column:
    return expr(
        f"CASE WHEN NOT {fields.is_null_marker(raw_sql, markers)} THEN {value_sql} END"
    )
