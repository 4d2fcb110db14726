"""Jobs that ingest filings and code lookups into the warehouse."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exists, lit

from wellmart.filings import FILING_CONTRACT, KEY, NUMERIC_COLUMNS
from wellmart.jobs import inputs
from wellmart.jobs.inputs import (
    EXPORT_TABLE,
    EXPORT_CONTRACT,
    FILES_TABLE,
    FILES_CONTRACT,
)
from wellmart.operators import cleaning, gates
from wellmart.operators.reshape import union_all
from wellmart.plans import loading, relations
from wellmart.plans.appending import AppendOnlyRawTable
from wellmart.plans.lookups import CODE_LOOKUPS
from wellmart.plans.refresh import refresh
from wellmart.session import run_concurrently
from wellmart.sources.csv_export import write_csv_file
from wellmart.sources.csv_files import add_header_columns
from wellmart.sources.deliveries import (
    RECORD_ORDER,
    delivery_from_file_table,
    read_delivery,
)
from wellmart.sources.scratch import materialize
from wellmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest_csv_to_raw(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the source files that satisfy the data contract, and return the new raw table.

    A file with extra fields, a null well or year, or a negative measure is rejected entirely; see
    ``loading.load``. Integer-valued columns are stored as integers but returned as doubles, so
    that the output schema does not depend on the data.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    path = inputs.table_path(data_dir, FILES_TABLE)
    result = loading.load(warehouse, FILES_CONTRACT, path, allow_empty=True)
    raw = warehouse.read(result.relation).selectExpr(
        *RECORD_ORDER, *FILING_CONTRACT.columns
    )
    return cleaning.cast_columns(raw, dict.fromkeys(NUMERIC_COLUMNS, "double"))


def append_with_new_columns(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the files with known headers, then append the rest with schema evolution.

    Each new header becomes a column that, unlike the ``unmapped`` map, can be queried and pruned like
    any other. The result lists each record's value for every extra header in its file.
    """
    table = AppendOnlyRawTable(warehouse or Warehouse.trial(spark), FILES_CONTRACT)
    files = add_header_columns(inputs.read_table(spark, data_dir, FILES_TABLE))
    has_extra_headers = exists(
        "header", lambda name: ~name.isin(*FILES_CONTRACT.headers)
    )
    for batch_filter in (~has_extra_headers, has_extra_headers):
        table.append(
            delivery_from_file_table(files.filter(batch_filter), FILES_CONTRACT)
        )
    return table.extra_values()


def ingest_dry_run_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Dry-run the loader on the bulk export, and report the result of each validation rule.

    The export is treated as one file, so a single error makes ``would_load`` false. Duplicate
    well-years only produce a warning, and the duplicate sample is still written.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    path = inputs.table_path(data_dir, EXPORT_TABLE)
    result = loading.load(warehouse, EXPORT_CONTRACT, path, dry_run=True)
    return gates.build_rule_report(result.verdicts, EXPORT_CONTRACT)


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the export's valid rows, quarantine the rest, and return all rows with their outcome.

    One invalid row should not block a large export. Rows with a null well or year or a negative
    measure are quarantined as raw text, so they can be corrected and resubmitted.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    export = inputs.read_table(spark, data_dir, EXPORT_TABLE)
    return loading.load_with_quarantine(warehouse, export, FILING_CONTRACT)


def strict_unique_gate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the export only if well-years are unique; otherwise return the first five duplicates.

    Intended for sources that guarantee one filing per well and year. No other rule applies. A
    rejected load leaves the raw table unchanged, and an empty result means the export was loaded.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    contract = replace(
        EXPORT_CONTRACT, enforce_unique=True, non_null=(), non_negative=()
    )
    try:
        loading.load(
            warehouse,
            contract,
            inputs.table_path(data_dir, EXPORT_TABLE),
            allow_empty=True,
        )
    except loading.LoadRefused as error:
        log.warning("The export was not loaded: %s", error)
        return error.evidence.selectExpr(
            "record_no AS row_no", *KEY, "key_rows", "repeated_keys"
        )
    return spark.createDataFrame(
        [],
        "row_no bigint, api_well_number string, reporting_year double, "
        "key_rows bigint, repeated_keys bigint",
    )


def duplicate_sample_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Warn of duplicate well-years in the export, and write and return the first 200 such rows.

    Merging sums duplicate filings, so they should be reviewed. Keys are compared after
    cleaning, and ``duplicate_rows`` counts all such rows in the export.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    delivery = read_delivery(
        spark, EXPORT_CONTRACT, inputs.table_path(data_dir, EXPORT_TABLE)
    )
    cleaned = cleaning.clean(delivery.records, EXPORT_CONTRACT)
    duplicates = loading.warn_of_duplicates(warehouse, cleaned, EXPORT_CONTRACT)
    return duplicates.sample.selectExpr(
        "record_no AS row_no",
        *FILING_CONTRACT.columns,
        f"{duplicates.rows}L AS duplicate_rows",
    )


def csv_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the loader would accept each source file, and count its rule violations.

    Intended as feedback for the data provider. Only files with the verdict ``pass`` or ``warn`` would
    be loaded.
    """
    delivery = read_delivery(
        spark, FILES_CONTRACT, inputs.table_path(data_dir, FILES_TABLE)
    )
    cleaned = cleaning.clean(delivery.records, FILES_CONTRACT)
    return gates.validate_files(delivery.files, cleaned, FILES_CONTRACT).selectExpr(
        "file_id",
        "records",
        "long_records",
        "null_api_well_number AS null_wells",
        "null_reporting_year AS null_years",
        "negative_column",
        "duplicate_rows",
        "verdict",
    )


def infer_numeric_types(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Infer bigint or double for each numeric column of the export, and write the typed table.

    All values are scanned, because even one fractional value would be truncated in an integer column.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    cleaned = cleaning.clean(
        inputs.read_table(spark, data_dir, EXPORT_TABLE), FILING_CONTRACT
    )
    inferred_types = materialize(cleaning.numeric_types(cleaned, NUMERIC_COLUMNS))
    type_by_column = dict(inferred_types.select("column_name", "chosen_type").collect())
    warehouse.write(
        relations.TYPED_EXPORT, cleaning.cast_columns(cleaned, type_by_column)
    )
    return inferred_types


def load_code_lookups(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the status and type code lookups from CSV into the marts, and return their union.

    The lookups are maintained manually as CSV, so both input tables are first exported in that
    format. Strings are loaded verbatim, and rows without a code are dropped.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    lookup_dir = _export_code_lists(data_dir, warehouse)
    tables = run_concurrently(
        spark, *(partial(lookup.load, warehouse, lookup_dir) for lookup in CODE_LOOKUPS)
    )
    return union_all(
        table.select(lit(lookup.kind), "*").toDF("lookup", "code", "description")
        for lookup, table in zip(CODE_LOOKUPS, tables, strict=True)
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild and validate the warehouse from the source files, and summarise each relation.

    This is the scheduled run: load, lookups, views, dimensions, 34 checks and the catalog. Oil totals
    must reconcile from the raw table to the well dimension. Failed checks are reported in ``status``
    and do not roll back the build.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    path = inputs.table_path(data_dir, FILES_TABLE)
    lookup_dir = _export_code_lists(data_dir, warehouse)
    return refresh(warehouse, FILES_CONTRACT, path, lookup_dir, as_of, allow_empty=True)


def _export_code_lists(data_dir: str, warehouse: Warehouse) -> str:
    """Export both code lookups as editable CSV files, and return the output directory."""
    lookup_dir = warehouse.export_path("code_lists")
    run_concurrently(
        warehouse.spark,
        *(
            partial(write_csv_file, df, f"{lookup_dir}/{lookup.name}.csv")
            for lookup, df in inputs.read_lookups(warehouse.spark, data_dir).items()
        ),
    )
    return lookup_dir
