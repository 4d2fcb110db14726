"""Distributed, quote-aware record boundary detection for CSV files of any size.

Files are read as lines, which makes them splittable, and the lines are grouped into chunks. A chunk
starts either at a record boundary or inside a quoted field. Each chunk is summarized for both
cases, and a single pass over these small summaries resolves its actual start state. Only the
continuation of a record that spans chunks is moved between them. Every file therefore reads as if
it were parsed sequentially, and an unbalanced quote cannot affect other files.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    last,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    substr,
    when,
)

from wellmart.functions import csv_text
from wellmart.operators.partitioning import repartition_small_scan
from wellmart.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 256 * 1024
# A quote left open beyond this limit is treated as unbalanced and closed at the end of its chunk.
MAX_RECORD_BYTES = 64 * 1024**2

_CHUNK_KEY = ["file_name", "position"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files into a ``value`` column, preserving carriage returns."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def read_chunks(spark: SparkSession, path: str, delimiters: Sequence[str]) -> DataFrame:
    """Read the files once and materialize ``file_name, position, text`` and a summary per chunk.

    ``text`` contains complete lines. ``position`` increases within a file and never exceeds the
    byte offset.
    """
    lines = read_lines(spark, path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "make_valid_utf8(value) AS line",
    )
    chunks = lines.mapInArrow(
        _group_lines_into_chunks, "file_name string, position bigint, text string"
    )
    parsed = chunks.withColumns(
        {
            "outside": _extract_records(col("text"), delimiters),
            "inside": _extract_records(concat(lit('"'), "text"), delimiters),
        }
    )
    # A record includes the trailing newline only if it ends in an unclosed quoted field.
    return materialize(
        parsed.selectExpr(
            *chunks.columns,
            "octet_length(text) AS bytes",
            "get(outside, 0) AS first_record",
            "size(outside) AS starts_if_outside",
            "size(inside) - 1 AS starts_if_inside",
            r"endswith(try_element_at(outside, -1), '\n') IS TRUE AS open_if_outside",
            r"endswith(element_at(inside, -1), '\n') AS open_if_inside",
        )
    )


def reassemble_records(chunks: DataFrame, delimiters: Sequence[str]) -> DataFrame:
    """Return ``file_name, header_line, records_before, records`` per chunk from ``read_chunks``.

    ``records`` contains the unparsed records that start in the chunk, excluding the header.
    """
    states = materialize(_resolve_start_states(chunks))
    fragment = substr(_extract_records(concat(lit('"'), "text"), delimiters)[0], lit(2))
    sorted_fragments = sort_array(
        collect_list(struct("position", fragment.alias("rest")))
    )
    continuations = (
        chunks.join(states.filter("starts_inside"), _CHUNK_KEY)
        .groupBy("file_name", "owner")
        .agg(array_join(sorted_fragments["rest"], "").alias("continuation"))
        .withColumnRenamed("owner", "position")
    )
    boundaries = materialize(states.join(continuations, _CHUNK_KEY, "left"))
    headers = boundaries.filter("header_start IS NOT NULL").selectExpr(
        "file_name",
        r"concat_ws('', header_start, if(endswith(header_start, '\n'), continuation, ''))"
        " AS header_line",
    )
    text = concat_ws("", when(col("starts_inside"), '"'), "text", "continuation")
    skip_count = expr("int(starts_inside OR header_start IS NOT NULL)")
    records = F.filter(
        _extract_records(text, delimiters), lambda _, index: index >= skip_count
    )
    return (
        repartition_small_scan(chunks, *_CHUNK_KEY)
        .join(boundaries, _CHUNK_KEY)
        .join(headers, "file_name", "left")
        .select("file_name", "header_line", "records_before", records.alias("records"))
    )


def _extract_records(text: Column, delimiters: Sequence[str]) -> Column:
    return regexp_extract_all(text, lit(csv_text.record_pattern(delimiters)), 0)


def _resolve_start_states(chunks: DataFrame) -> DataFrame:
    """Resolve each chunk's initial quote state and count the records that precede it.

    ``starts_inside`` marks a chunk that continues a record from an earlier ``owner`` chunk. A chunk
    either resets the state (ends the same way however it starts), preserves it or flips it. The
    start state is therefore the state after the last reset, toggled once per subsequent flip.
    """
    window = Window.partitionBy("file_name").orderBy("position")
    window = window.rowsBetween(Window.unboundedPreceding, -1)

    def get_last_match(condition: str, value: str) -> Column:
        return last(when(expr(condition), expr(value)), ignorenulls=True).over(window)

    reset_state = get_last_match(
        "open_if_outside = open_if_inside", "flips + int(open_if_outside)"
    )
    span_bytes = F.sum(when(col("inside"), col("bytes")))
    span_bytes = span_bytes.over(Window.partitionBy("file_name", "owner"))
    record_starts = expr("if(starts_inside, starts_if_inside, starts_if_outside)")
    flip_count = expr("count_if(open_if_outside AND NOT open_if_inside)").over(window)
    return (
        chunks.withColumn("flips", flip_count)
        .withColumn("inside", (col("flips") + coalesce(reset_state, lit(0))) % 2 == 1)
        .withColumn(
            "owner", get_last_match("NOT inside OR starts_if_inside > 0", "position")
        )
        .withColumn("starts_inside", col("inside") & (span_bytes <= MAX_RECORD_BYTES))
        .withColumn("started", coalesce(F.sum(record_starts).over(window), lit(0)))
        .selectExpr(
            *_CHUNK_KEY,
            "starts_inside",
            "owner",
            "greatest(started - 1, 0) AS records_before",
            "if(started = 0, first_record, NULL) AS header_start",
        )
    )


def _group_lines_into_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate scanned lines into chunks. Lines arrive in order within each input split."""
    offsets: dict[tuple[str, int], int] = {}
    for batch in batches:
        names, splits, lines = batch.columns
        ends = np.cumsum(pc.binary_length(lines).to_numpy() + 1)
        keys = np.column_stack(
            [names.dictionary_encode().indices, splits, ends // CHUNK_BYTES]
        )
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        chunks = []
        for start, end in itertools.pairwise([0, *boundaries, len(lines)]):
            name, offset = split = names[start].as_py(), splits[start].as_py()
            text = "\n".join([*lines[start:end].to_pylist(), ""])
            chunks.append(
                {
                    "file_name": name,
                    "position": offsets.get(split, offset),
                    "text": text,
                }
            )
            offsets[split] = chunks[-1]["position"] + len(text)
        yield pa.RecordBatch.from_pylist(chunks)
