"""Read CSV files of any size and dialect from storage, with every field as a string."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from wellmart.functions import csv_text
from wellmart.sources import csv_files
from wellmart.sources.csv_lines import read_lines, read_chunks, reassemble_records

FILE_ORDER = ("file_name", "record_no")
POSITION_COLUMNS = (*FILE_ORDER, "field_count")

_MAX_UTF8_BYTES = 4


class CsvFolder:
    """The CSV files at a folder, glob or single path, read lazily and only once.

    Each file has its own header and, unless ``delimiter`` is specified, its own delimiter.
    """

    def __init__(self, spark: SparkSession, path: str, delimiter: str | None = None):
        self._spark, self._path = spark, path
        self._candidates = csv_files.get_delimiter_candidates(delimiter)

    @cached_property
    def files(self) -> DataFrame:
        """The ``file_id`` and ``file_name`` of every file, including zero-byte files."""
        file_names = pa.array(_list_file_names(self._spark, self._path), pa.string())
        return _add_file_id(
            self._spark.createDataFrame(pa.table({"file_name": file_names}))
        )

    def heads(self, num_chars: int) -> DataFrame:
        """Return ``files`` with at least their first ``num_chars`` characters as ``content``."""
        sorted_chunks = sort_array(collect_list(struct("position", "text")))
        head_chunks = self._pieces.filter(
            col("position") <= _MAX_UTF8_BYTES * (num_chars + 1)
        )
        content = array_join(sorted_chunks["text"], "").alias("content")
        return self.files.join(
            head_chunks.groupBy("file_name").agg(content), "file_name", "left"
        )

    def blocks(self, delimiters: DataFrame | None = None) -> DataFrame:
        """Return the records in the block layout of ``csv_files.split_into_blocks``.

        ``delimiters`` optionally maps each ``file_id`` to a ``delimiter`` to use instead of the one
        detected from its header.
        """
        empty_files = self.files.join(
            self._pieces, "file_name", "left_anti"
        ).selectExpr(
            "file_name",
            "NULL AS header_line",
            "0L AS records_before",
            "array() AS records",
        )
        blocks = _add_file_id(
            reassemble_records(self._pieces, self._candidates).union(empty_files)
        )
        if delimiters is None:
            delimiter = csv_text.detect_header_delimiter(
                col("header_line"), self._candidates
            )
            return csv_files.split_header(blocks, delimiter)
        blocks_with_delimiter = blocks.join(
            delimiters.select("file_id", "delimiter"), "file_id"
        )
        return csv_files.split_header(blocks_with_delimiter, col("delimiter"))

    @cached_property
    def _pieces(self) -> DataFrame:
        return read_chunks(self._spark, self._path, self._candidates)


def scan_csv(spark: SparkSession, path: str, delimiter: str | None = None) -> DataFrame:
    """Read files that share a header as one export. See ``parse_blocks_to_columns`` for columns."""
    return parse_blocks_to_columns(CsvFolder(spark, path, delimiter).blocks())


def scan_head(
    spark: SparkSession, path: str, limit: int, delimiter: str | None = None
) -> DataFrame:
    """Return the first ``limit`` rows of ``scan_csv``, reading only the lines needed."""
    pattern = re.compile(
        csv_text.record_pattern(csv_files.get_delimiter_candidates(delimiter))
    )
    file_heads, remaining = [], limit
    for file_name in _list_file_names(spark, path):
        records = _read_first_records(spark, file_name, pattern, remaining + 1)
        file_heads.append((file_name, "\r\n".join(records)))
        remaining -= len(records[1:])
        if records and not remaining:
            break
    files = _add_file_id(
        spark.createDataFrame(file_heads, "file_name string, content string")
    )
    return parse_blocks_to_columns(csv_files.split_into_blocks(files, delimiter))


def parse_blocks_to_columns(blocks: DataFrame) -> DataFrame:
    """Return one row per record: ``POSITION_COLUMNS``, then a string column per header name.

    Missing or empty fields are null. Duplicate header names (case-insensitive) get a suffix after
    their first occurrence. Raises ``ValueError`` if the files have different headers.
    """
    headers = [
        row.header for row in blocks.select("header").dropna().distinct().take(2)
    ]
    if len(headers) > 1:
        raise ValueError(f"One CSV header does not conform to another: {headers}")
    names = _deduplicate_column_names(headers[0] if headers else ())
    return csv_files.split_records(blocks).select(
        *POSITION_COLUMNS,
        *(
            expr(f"nullif(get(fields, {i}), '')").alias(name)
            for i, name in enumerate(names)
        ),
    )


def _list_file_names(spark: SparkSession, path: str) -> list[str]:
    """List file paths in the format a scan reports, including the zero-byte files a scan skips."""
    return sorted(
        name.replace(":///", ":/", 1) for name in read_lines(spark, path).inputFiles()
    )


def _read_first_records(
    spark: SparkSession, file_name: str, pattern: re.Pattern, limit: int
) -> list[str]:
    """Read a growing prefix of a file until ``limit`` records are complete or the file ends."""
    lines_df = read_lines(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_name))
    )
    num_lines = 2 * limit
    while True:
        lines = [row.value for row in lines_df.take(num_lines)]
        records = pattern.findall("\n".join([*lines, ""]))
        if len(records) > limit or len(lines) < num_lines:
            return records[:limit]
        num_lines *= 4


def _add_file_id(files: DataFrame) -> DataFrame:
    return files.select(xxhash64("file_name").alias("file_id"), "*")


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    counts, names = Counter(POSITION_COLUMNS), []
    for name in (name or "unnamed" for name in header):
        counts[name.lower()] += 1
        names.append(
            name if counts[name.lower()] == 1 else f"{name} ({counts[name.lower()]})"
        )
    return names
