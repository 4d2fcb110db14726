"""Validate a folder of CSV files before loading."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
)

from wellmart.contract import ColumnContract
from wellmart.operators import csv_profile, gates
from wellmart.operators.cleaning import clean
from wellmart.operators.partitioning import repartition_small_scan
from wellmart.plans import relations
from wellmart.plans.profiles import (
    SAMPLE_RECORDS,
    publish_profiles,
    read_sniffed_blocks,
)
from wellmart.session import run_concurrently
from wellmart.sources.csv_files import scan_blocks
from wellmart.sources.csv_scan import CsvFolder
from wellmart.sources.scratch import materialize
from wellmart.sources.warehouse import Warehouse

# URL-decoded base name of a file URI. Escape "+", since it means a space only in query strings.
_BASE_NAME_EXPR = "url_decode(replace(substring_index(file_name, '/', -1), '+', '%2B'))"


def validate_folder(
    warehouse: Warehouse,
    path: str,
    contract: ColumnContract,
    sample_records: int = SAMPLE_RECORDS,
    delimiter: str | None = None,
) -> DataFrame:
    """Profile and sample each file, then dry-run the loader on the sample and the full file.

    Returns ``file_name``, ``delimiter``, ``column_count``, ``records``, ``characters``,
    ``missing_fields``, ``verdict`` and ``sample_verdict`` for every file, including empty ones. If
    the verdicts differ, a trial load of the sample would be misleading. Profiles are written to the
    audit layer, and samples of files longer than ``sample_records`` to a new folder under
    ``exports/trial_samples``. Raw tables are not modified.
    """
    folder = CsvFolder(warehouse.spark, path, delimiter)
    blocks = materialize(folder.blocks() if delimiter else read_sniffed_blocks(folder))
    blocks = repartition_small_scan(blocks, "file_id", "records_before")
    slice_length = expr(f"int(least({sample_records} - records_before, size(records)))")
    sample_blocks = blocks.filter(col("records_before") < sample_records)
    sample_blocks = sample_blocks.withColumn(
        "records", F.slice("records", lit(1), slice_length)
    )

    def validate_blocks(df: DataFrame, output_column: str) -> DataFrame:
        cleaned = clean(scan_blocks(df, contract.headers), contract)
        results = gates.validate_files(folder.files, cleaned, contract)
        return materialize(
            results.select("file_id", col("verdict").alias(output_column))
        )

    file_profiles, file_results, sample_results = run_concurrently(
        warehouse.spark,
        partial(publish_profiles, warehouse, csv_profile.summarise_blocks(blocks)),
        partial(validate_blocks, blocks, "verdict"),
        partial(validate_blocks, sample_blocks, "sample_verdict"),
    )
    large_files = file_profiles.filter(col("record_count") > sample_records)
    _write_samples(warehouse, sample_blocks.join(large_files, "file_id", "left_semi"))
    null_counts = (
        warehouse.read(relations.FILE_NULL_COUNTS).groupBy("file_id").sum("null_count")
    )
    return (
        file_profiles.join(file_results, "file_id")
        .join(sample_results, "file_id")
        .join(null_counts.toDF("file_id", "nulls"), "file_id", "left")
        .selectExpr(
            f"{_BASE_NAME_EXPR} AS file_name",
            "delimiter",
            "column_count",
            "record_count AS records",
            "characters",
            "coalesce(nulls, 0) AS missing_fields",
            "verdict",
            "sample_verdict",
        )
    )


def _write_samples(warehouse: Warehouse, sample_blocks: DataFrame) -> None:
    """Write one sample file per source file, preserving its header, CSV dialect and raw records."""
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:6]}"
    sorted_blocks = sort_array(collect_list(struct("records_before", "records")))
    (
        sample_blocks.groupBy(
            expr(f"{_BASE_NAME_EXPR} AS source"), "file_id", "header_line"
        )
        .agg(concat_ws("\n", "header_line", flatten(sorted_blocks["records"])))
        .drop("header_line")
        .write.partitionBy("source", "file_id")
        .text(warehouse.export_path(f"trial_samples/{run_id}"))
    )
