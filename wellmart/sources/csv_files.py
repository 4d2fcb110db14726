"""Parse many submitted CSV files, each with its own delimiter and header.

The input is a table of files, ``(file_id, file_name, content)``, which is read once. Large files
are split into blocks of records, and all blocks are repartitioned before fields are parsed, so that
one oversized file does not create a straggler task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_substr,
    size,
    transform,
    when,
)

from wellmart.functions import csv_text

BLOCK_RECORDS = 1_000
_SINGLE_BLOCK_BYTES = 128 * 1024


def add_header_columns(files: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Add each file's ``header_line``, its ``delimiter`` and its ``header`` names, if any."""
    candidates = get_delimiter_candidates(delimiter)
    detected_delimiter = csv_text.detect_header_delimiter(
        col("header_line"), candidates
    )
    return split_header(_add_header_line(files, candidates), detected_delimiter)


def split_into_blocks(files: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Replace ``content`` with blocks of unparsed ``records``, with at least one block per file.

    ``records_before`` counts the file's records in preceding blocks. Every block also has the
    columns added by ``add_header_columns``.
    """
    candidates = get_delimiter_candidates(delimiter)
    pattern = csv_text.record_pattern(candidates)
    block_pattern = lit(rf"(?:{pattern}(?:\r?\n)*+){{1,{BLOCK_RECORDS}}}+")
    single_block = when(
        octet_length("content") <= _SINGLE_BLOCK_BYTES, array("content")
    )
    chunks = single_block.otherwise(regexp_extract_all("content", block_pattern, 0))
    header_df = _add_header_line(files, candidates)
    blocks = header_df.select(
        *header_df.drop("content").columns,
        posexplode_outer(chunks).alias("block_no", "content"),
    ).repartition("file_id", "block_no")
    after_header = expr(
        "substr(content, instr(content, header_line) + length(header_line))"
    )
    body = when(col("block_no") > 0, col("content")).otherwise(after_header)
    return (
        split_header(
            blocks, csv_text.detect_header_delimiter(col("header_line"), candidates)
        )
        .select(
            "*",
            expr(f"greatest(block_no * {BLOCK_RECORDS}L - 1, 0L) AS records_before"),
            regexp_extract_all(coalesce(body, lit("")), lit(pattern), 0).alias(
                "records"
            ),
        )
        .drop("block_no", "content")
    )


def split_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per record with ``record_no``, ``fields`` and ``field_count``."""
    # Wrap the split in a generator so it is evaluated once. Spark would inline a plain column into
    # downstream filters, repeating the split for every field reference.
    fields = explode(array(csv_text.split_fields(col("record"), col("delimiter"))))
    return (
        blocks.select("*", posexplode_outer("records").alias("place", "record"))
        .filter("record IS NOT NULL")
        .withColumn("fields", fields)
        .selectExpr(
            "*",
            "records_before + place + 1 AS record_no",
            "bigint(size(fields)) AS field_count",
        )
    )


def scan_files(
    files: DataFrame, header_mapping: Mapping[str, str], delimiter: str | None = None
) -> DataFrame:
    """Split a table of files into blocks and parse them with ``scan_blocks``."""
    return scan_blocks(
        split_into_blocks(files.select("file_id", "content"), delimiter), header_mapping
    )


def scan_blocks(blocks: DataFrame, header_mapping: Mapping[str, str]) -> DataFrame:
    """Return one row per record, with a raw string column for each entry in ``header_mapping``.

    Missing or empty fields are null. Each row also has ``file_id``, ``record_no``, ``field_count``,
    a ``too_long`` flag (more fields than the header) and an ``unmapped`` map of all other columns.
    For duplicate header names, the first occurrence is used.
    """
    known_headers = lit(list(header_mapping))

    def get_positions(names: Column | str) -> Column:
        return transform(
            names, lambda name: (array_position("header", name) - 1).cast("int")
        )

    records = split_records(
        blocks.withColumn("other_names", array_except("header", known_headers)).select(
            "file_id",
            "delimiter",
            "records_before",
            "other_names",
            size("header").alias("width"),
            get_positions(known_headers).alias("positions"),
            get_positions("other_names").alias("other_positions"),
            "records",
        )
    )
    return records.selectExpr(
        "file_id",
        "record_no",
        "field_count",
        "size(fields) > width AS too_long",
        *(
            f"nullif(get(fields, positions[{index}]), '') AS {name}"
            for index, name in enumerate(header_mapping.values())
        ),
        "map_from_arrays(other_names, transform(other_positions, p -> nullif(get(fields, p), '')))"
        " AS unmapped",
    )


def _add_header_line(files: DataFrame, candidates: Sequence[str]) -> DataFrame:
    without_bom = files.withColumn(
        "content", csv_text.strip_byte_order_mark(col("content"))
    )
    first_record = regexp_substr("content", lit(csv_text.record_pattern(candidates)))
    return without_bom.withColumn("header_line", first_record)


def split_header(df: DataFrame, delimiter: Column) -> DataFrame:
    """Add the ``delimiter`` column and use it to split ``header_line`` into ``header`` names."""
    names = csv_text.split_fields(col("header_line"), col("delimiter"))
    return df.withColumn("delimiter", delimiter).withColumn("header", names)


def get_delimiter_candidates(delimiter: str | None) -> tuple[str, ...]:
    """Return the validated ``delimiter`` as the only candidate, or the defaults if it is None."""
    if delimiter is None:
        return csv_text.DELIMITERS
    if len(delimiter) != 1 or delimiter.isalnum() or delimiter in '"\r\n':
        raise ValueError(f"Not a usable delimiter: {delimiter!r}")
    return (delimiter,)
