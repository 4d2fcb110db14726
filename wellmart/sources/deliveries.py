"""Read a delivery in any source format into the common schema that the loader expects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wellmart.contract import ColumnContract, SourceFormat
from wellmart.operators.cleaning import map_headers
from wellmart.sources import csv_files
from wellmart.sources.csv_scan import CsvFolder

RECORD_ORDER = ("file_id", "record_no")


@dataclass(frozen=True)
class Delivery:
    """A set of submitted source files and their raw records.

    Attributes:
        files: The ``file_id`` and ``file_name`` of every file, including files with no records.
        records: ``file_id``, ``record_no``, the contract's columns as raw strings, an ``unmapped``
            map of the other columns, and a ``too_long`` flag for records with extra fields.
    """

    files: DataFrame
    records: DataFrame


def read_delivery(
    spark: SparkSession, contract: ColumnContract, path: str | None
) -> Delivery:
    """Read the delivery at ``path``, defaulting to the contract's source."""
    path = path or contract.source
    if not path:
        raise ValueError(
            f"The contract for {contract.table} names no source, so pass a path"
        )
    match contract.source_format:
        case SourceFormat.CSV | SourceFormat.MIXED_CSV:
            folder = CsvFolder(spark, path, contract.delimiter)
            return _delivery_from_blocks(folder.files, folder.blocks(), contract)
        case SourceFormat.FILE_TABLE:
            return delivery_from_file_table(spark.read.parquet(path), contract)
        case SourceFormat.FIELD_TABLE:
            return _delivery_from_fields(spark, contract, path)
    raise ValueError(f"Unknown source format: {contract.source_format!r}")


def delivery_from_file_table(files: DataFrame, contract: ColumnContract) -> Delivery:
    """Build a delivery from a DataFrame of ``(file_id, file_name, content)`` rows."""
    blocks = csv_files.split_into_blocks(
        files.select("file_id", "content"), contract.delimiter
    )
    return _delivery_from_blocks(files, blocks, contract)


def _delivery_from_blocks(
    files: DataFrame, blocks: DataFrame, contract: ColumnContract
) -> Delivery:
    records = csv_files.scan_blocks(blocks, contract.headers)
    return Delivery(files.select("file_id", "file_name"), records.drop("field_count"))


def _delivery_from_fields(
    spark: SparkSession, contract: ColumnContract, path: str
) -> Delivery:
    identity_map = {name: name for name in contract.columns}
    fields = map_headers(spark.read.parquet(path), identity_map, keep=["row_no"])
    return Delivery(
        spark.range(1).select(col("id").alias("file_id"), lit(path).alias("file_name")),
        fields.selectExpr(
            "0L AS file_id",
            "row_no AS record_no",
            "false AS too_long",
            *identity_map,
            "unmapped",
        ),
    )
