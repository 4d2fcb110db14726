"""Profile incoming CSV files as a basis for writing a column contract."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wellmart.operators import csv_profile
from wellmart.operators.sampling import head_sample
from wellmart.plans import relations
from wellmart.session import run_concurrently
from wellmart.sources.csv_export import write_csv_file
from wellmart.sources.csv_scan import (
    FILE_ORDER,
    CsvFolder,
    parse_blocks_to_columns,
    scan_head,
)
from wellmart.sources.scratch import materialize
from wellmart.sources.warehouse import Warehouse

SAMPLE_RECORDS = 2_000


def read_sniffed_blocks(folder: CsvFolder) -> DataFrame:
    """Read a folder as blocks, detecting each file's delimiter from its first lines."""
    delimiters = csv_profile.detect_delimiters(
        folder.heads(csv_profile.SNIFF_SAMPLE_CHARS)
    )
    return folder.blocks(materialize(delimiters))


def publish_folder_profiles(
    warehouse: Warehouse, path: str, delimiter: str | None = None
) -> DataFrame:
    """Profile each file under ``path`` separately and publish the results, for any file size."""
    blocks = _read_blocks(warehouse.spark, path, delimiter)
    return publish_profiles(warehouse, csv_profile.summarise_blocks(blocks))


def publish_profiles(warehouse: Warehouse, summaries: DataFrame) -> DataFrame:
    """Write per-file profiles and null counts from block summaries, and return the profiles."""
    blocks = materialize(summaries)
    file_profiles, _ = run_concurrently(
        warehouse.spark,
        partial(
            warehouse.write,
            relations.FILE_PROFILES,
            csv_profile.summarise_files(blocks),
        ),
        partial(
            warehouse.write, relations.FILE_NULL_COUNTS, csv_profile.null_counts(blocks)
        ),
    )
    return file_profiles


@dataclass(frozen=True)
class ExportProfile:
    """An export's delimiter, preview records, and per-column record and null counts."""

    delimiter: str
    preview: DataFrame
    null_counts: DataFrame


def publish_export_profile(
    warehouse: Warehouse, path: str, delimiter: str | None = None
) -> ExportProfile:
    """Profile CSV files of any size that share a header as one export, and write the counts."""
    blocks = _read_blocks(warehouse.spark, path, delimiter)
    head_blocks = materialize(
        blocks.filter(f"records_before < {csv_profile.HEAD_RECORDS}")
    )
    (delimiter,) = head_blocks.selectExpr("coalesce(mode(delimiter), ',')").first()
    records, head = (
        parse_blocks_to_columns(df).drop("field_count") for df in (blocks, head_blocks)
    )
    preview = (
        head.orderBy(*FILE_ORDER).limit(csv_profile.PREVIEW_RECORDS).drop(*FILE_ORDER)
    )
    null_counts = csv_profile.field_null_counts(records, FILE_ORDER, leading=head)
    published_counts = warehouse.write(relations.EXPORT_NULL_COUNTS, null_counts)
    return ExportProfile(
        delimiter, preview, published_counts.orderBy("column_position")
    )


def write_head_sample(
    spark: SparkSession,
    path: str,
    output_path: str,
    num_records: int = SAMPLE_RECORDS,
    delimiter: str | None = None,
) -> None:
    """Write an export's header and first ``num_records`` records to one comma-separated file."""
    records = scan_head(spark, path, num_records, delimiter).drop("field_count")
    write_csv_file(
        head_sample(records, FILE_ORDER, num_records).drop(*FILE_ORDER), output_path
    )


def _read_blocks(spark: SparkSession, path: str, delimiter: str | None) -> DataFrame:
    folder = CsvFolder(spark, path, delimiter)
    return folder.blocks() if delimiter else read_sniffed_blocks(folder)
