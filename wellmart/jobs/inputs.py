"""The input tables that jobs read, each stored as ``<data_dir>/<table>.parquet``.

- ``annual_production``: the raw filings, typed but not fully cleaned; may have duplicate well-years.
- ``production_export``: one bulk export, split into string fields and numbered by ``row_no``.
- ``production_files``: source CSV files, one per row, each with its own CSV dialect.
- ``late_reports``: filings, corrections and withdrawals that arrived after the raw table was loaded.
- ``well_status_codes`` and ``well_type_codes``: manually maintained lookups of code descriptions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wellmart.contract import SourceFormat
from wellmart.filings import ATTRIBUTES, FILING_CONTRACT, MONTHS, VOLUMES, YEAR
from wellmart.plans import descriptions, relations
from wellmart.plans.lookups import CODE_LOOKUPS, CodeLookup
from wellmart.plans.staging import publish_staging, build_staging
from wellmart.plans.well_years import merge_filings, publish_well_years
from wellmart.sources.warehouse import Warehouse

RAW_TABLE = "annual_production"
EXPORT_TABLE = "production_export"
FILES_TABLE = "production_files"
REPORTS_TABLE = "late_reports"

_COLUMN_TYPES = {MONTHS: "bigint", YEAR: "bigint", **dict.fromkeys(VOLUMES, "double")}
_TYPED_FILING_SCHEMA = ", ".join(
    f"{name} {_COLUMN_TYPES.get(name, 'string')}" for name in FILING_CONTRACT.columns
)
_TEXT_FILING_SCHEMA = ", ".join(f"{name} string" for name in FILING_CONTRACT.columns)
_REPORT_SCHEMA = (
    "report_id bigint, report_kind string, filed_at timestamp, received_at timestamp"
)

SCHEMAS = {
    RAW_TABLE: _TYPED_FILING_SCHEMA,
    EXPORT_TABLE: f"row_no bigint, {_TEXT_FILING_SCHEMA}",
    FILES_TABLE: "file_id bigint, file_name string, content string",
    REPORTS_TABLE: f"{_REPORT_SCHEMA}, {_TYPED_FILING_SCHEMA}",
    **{lookup.name: lookup.schema for lookup in CODE_LOOKUPS},
}

FILES_CONTRACT = replace(FILING_CONTRACT, source_format=SourceFormat.FILE_TABLE)
EXPORT_CONTRACT = replace(FILING_CONTRACT, source_format=SourceFormat.FIELD_TABLE)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with an explicit schema, so no file is opened for schema inference."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_lookups(spark: SparkSession, data_dir: str) -> dict[CodeLookup, DataFrame]:
    """Return a mapping from each code lookup to its DataFrame."""
    return {lookup: read_table(spark, data_dir, lookup.name) for lookup in CODE_LOOKUPS}


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging DataFrame without publishing the view."""
    return build_staging(read_table(spark, data_dir, RAW_TABLE))


def well_years(
    spark: SparkSession, data_dir: str, needing: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Build the merged well-years with at least the attributes in ``needing``, without publishing."""
    return merge_filings(read_staging(spark, data_dir), needing)


def publish_staging_layer(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    lookups: Sequence[CodeLookup] = (),
) -> Warehouse:
    """Register the raw table and the given lookups in place, and publish the staging view."""
    warehouse = warehouse or Warehouse.trial(spark)
    warehouse.attach(
        relations.RAW,
        table_path(data_dir, RAW_TABLE),
        SCHEMAS[RAW_TABLE],
        descriptions.RAW,
    )
    for lookup in lookups:
        description = descriptions.describe_code_lookup(lookup.kind)
        warehouse.attach(
            lookup.relation,
            table_path(data_dir, lookup.name),
            lookup.schema,
            description,
        )
    publish_staging(warehouse)
    return warehouse


def publish_well_year_layer(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    lookups: Sequence[CodeLookup] = (),
) -> Warehouse:
    """Run ``publish_staging_layer``, then publish the well-year view."""
    warehouse = publish_staging_layer(spark, data_dir, warehouse, lookups)
    publish_well_years(warehouse)
    return warehouse
