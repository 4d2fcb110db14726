"""Profile CSV files before loading. ``files_df`` has columns ``(file_id, file_name, content)``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    nullif,
    posexplode,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from wellmart.contract import DEFAULT_NULL_MARKERS
from wellmart.functions import csv_text
from wellmart.functions.binding import let
from wellmart.functions.fields import number, stripped
from wellmart.operators.checks import compute_null_ratios
from wellmart.operators.cleaning import replace_markers_with_null
from wellmart.operators.partitioning import repartition_small_scan
from wellmart.operators.reshape import stack_columns
from wellmart.sources.csv_files import split_into_blocks, add_header_columns

HEAD_RECORDS = 5_000
PREVIEW_RECORDS = 10
SNIFF_SAMPLE_CHARS = 65_536
# Minimum fraction of values that must parse as numbers for the rest to be treated as invalid.
MIN_NUMERIC_SHARE = 0.9

_CODE_PATTERN = r"\A(?:0[0-9]++|[0-9]{10,}+)\z"


def detect_delimiters(
    files_df: DataFrame, max_chars: int | None = SNIFF_SAMPLE_CHARS
) -> DataFrame:
    """Infer each file's delimiter as the candidate with the same count on the most lines.

    Ties are broken by most occurrences per line, then by candidate order. Defaults to a comma if
    no candidate occurs. Samples the first ``max_chars`` characters, or the whole file if None.
    """
    text = csv_text.strip_byte_order_mark(coalesce("content", lit("")))
    if max_chars is not None:
        text = substring(text, 1, max_chars)
    counts = array(
        *(csv_text.count_occurrences(col("line"), c) for c in csv_text.DELIMITERS)
    )
    frequencies_df = (
        repartition_small_scan(files_df, "file_id")
        .select(
            "file_id", explode(split(csv_text.mask_quoted(text), "\n")).alias("line")
        )
        .select("*", posexplode(counts).alias("candidate", "per_line"))
        .groupBy("file_id", "candidate", "per_line")
        .agg(F.count_if(~col("line").isin("", "\r")).alias("lines"))
    )
    best_candidates_df = frequencies_df.groupBy("file_id").agg(
        expr(
            "max(struct(lines, per_line, -candidate, candidate)) FILTER (WHERE per_line > 0)"
        ).alias("winner"),
        expr("sum(lines) FILTER (WHERE candidate = 0) AS sampled_lines"),
    )
    delimiter = get(
        lit(list(csv_text.DELIMITERS)), expr("coalesce(winner.candidate, 0)")
    )
    return best_candidates_df.select(
        "file_id",
        delimiter.alias("delimiter"),
        expr("coalesce(winner.per_line, 0L) AS per_line"),
        expr("coalesce(winner.lines, 0L) AS agreeing_lines"),
        "sampled_lines",
    )


def profile_blocks(
    files_df: DataFrame, delimiter: str | None = None, head_records: int = HEAD_RECORDS
) -> DataFrame:
    """Split files into blocks and profile them with ``summarise_blocks``."""
    return summarise_blocks(split_into_blocks(files_df, delimiter), head_records)


def summarise_blocks(
    blocks_df: DataFrame, head_records: int = HEAD_RECORDS
) -> DataFrame:
    """Parse every record once and aggregate each block into one row of counts.

    ``summarise_files`` and ``null_counts`` aggregate these rows per file.
    """
    column_count = size("header")
    head_count = expr(
        f"int(least(greatest({head_records} - records_before, 0), size(records)))"
    )

    def count_if(records: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(records, predicate))

    def summarise(records: Column) -> Column:
        def count_column_nulls(name: Column, index: Column) -> Column:
            def is_missing(fields: Column) -> Column:
                return coalesce(get(fields, index), lit("")).isin(*DEFAULT_NULL_MARKERS)

            return struct(
                (index + 1).alias("column_position"),
                name.alias("header_name"),
                count_if(F.slice(records, lit(1), head_count), is_missing).alias(
                    "head_nulls"
                ),
                count_if(records, is_missing).alias("null_count"),
            )

        preview = when(col("records_before") == 0, F.slice(records, 1, PREVIEW_RECORDS))
        return struct(
            size(records).alias("record_count"),
            head_count.alias("head_records"),
            count_if(records, lambda fields: size(fields) < column_count).alias(
                "short_records"
            ),
            count_if(records, lambda fields: size(fields) > column_count).alias(
                "long_records"
            ),
            length(array_join(flatten(records), "")).alias("characters"),
            transform("header", count_column_nulls).alias("columns"),
            preview.alias("preview"),
        )

    parsed = transform(
        "records", lambda record: csv_text.split_fields(record, col("delimiter"))
    )
    # Use a generator so the summary is evaluated once even if a downstream filter references it.
    summary = inline(array(let(parsed, summarise)))
    return blocks_df.select("file_id", "file_name", "delimiter", "header", summary)


def summarise_files(blocks_df: DataFrame) -> DataFrame:
    """Return each file's delimiter, header, exact counts and ``preview`` of its first records."""
    count_cols = ("record_count", "short_records", "long_records", "characters")
    return blocks_df.groupBy(
        "file_id",
        "file_name",
        "delimiter",
        array_join("header", "|").alias("header_names"),
        expr("coalesce(array_size(header), 0L) AS column_count"),
    ).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        any_value("preview", True).alias("preview"),
    )


def null_counts(blocks_df: DataFrame) -> DataFrame:
    """Count missing fields and default null markers per file and header column.

    Counts are reported for both the head sample and the whole file.
    """
    return (
        blocks_df.select("file_id", "head_records", "record_count", inline("columns"))
        .groupBy("file_id", "column_position", "header_name")
        .agg(
            F.sum("head_records").alias("head_records"),
            F.sum("head_nulls").alias("head_nulls"),
            F.sum("record_count").alias("records"),
            F.sum("null_count").alias("null_count"),
        )
    )


def field_null_counts(
    records_df: DataFrame,
    order_by: Sequence[str],
    head_records: int = HEAD_RECORDS,
    leading: DataFrame | None = None,
) -> DataFrame:
    """Compute ``null_counts`` for one export of any size, already parsed into string columns.

    To avoid an extra full scan, pass a subset known to contain the head sample as ``leading``.
    """
    columns = [name for name in records_df.columns if name not in order_by]
    leading = records_df if leading is None else leading

    def count_nulls(df: DataFrame, *aliases: str) -> DataFrame:
        ratios_df = compute_null_ratios(replace_markers_with_null(df, columns), columns)
        return ratios_df.drop("null_ratio").toDF("column_name", *aliases)

    head_df = count_nulls(
        leading.orderBy(*order_by).limit(head_records), "head_records", "head_nulls"
    )
    position = array_position(lit(columns), col("column_name")).cast("int")
    return head_df.join(
        count_nulls(records_df, "records", "null_count"), "column_name"
    ).select(position.alias("column_position"), "*")


def infer_column_types(
    df: DataFrame, columns: Sequence[str], markers: Sequence[str] = DEFAULT_NULL_MARKERS
) -> DataFrame:
    """Classify each string column as ``numeric``, ``code``, ``text`` or ``empty``.

    Null markers are ignored, and numbers are parsed with the loader's rules. A code column looks
    numeric, but over 10% of its values have a leading zero or at least ten digits, so casting it
    to a number would lose information.
    """
    value = col("value")
    counts_df = (
        stack_columns(df, columns)
        .filter(~value.isin(*markers))
        .groupBy("column_name")
        .agg(
            count("*").alias("filled"),
            count(expr(number("value"))).alias("number_like"),
            F.count_if(expr(stripped("value")).rlike(_CODE_PATTERN)).alias("code_like"),
            F.max(length(value)).alias("max_length"),
        )
    )
    suggested_type = (
        when(col("filled") == 0, "empty")
        .when(col("number_like") < col("filled") * MIN_NUMERIC_SHARE, "text")
        .when(col("code_like") * 10 > col("filled"), "code")
        .otherwise("numeric")
    )
    names_df = df.sparkSession.tvf.explode(lit(list(columns))).toDF("column_name")
    profile_df = names_df.join(counts_df, "column_name", "left").fillna(0)
    return profile_df.withColumn("suggested_type", suggested_type)


def detect_header_drift(
    files_df: DataFrame, expected_headers: Sequence[str]
) -> DataFrame:
    """Return the header names that are ``missing``, ``extra`` or ``moved`` in each file."""

    def locate(names: Column) -> Column:
        return nullif(array_position(names, col("header_name")), lit(0)).cast("int")

    expected = lit(list(expected_headers))
    found = coalesce("header", array())
    return (
        add_header_columns(files_df)
        .select(
            "file_id",
            "header",
            explode(array_union(expected, found)).alias("header_name"),
        )
        .withColumns(
            {"expected_position": locate(expected), "found_position": locate(found)}
        )
        .filter("expected_position IS DISTINCT FROM found_position")
        .selectExpr(
            "file_id",
            "header_name",
            """CASE WHEN found_position IS NULL THEN 'missing'
                    WHEN expected_position IS NULL THEN 'extra'
                    ELSE 'moved' END AS issue""",
            "expected_position",
            "found_position",
        )
    )
