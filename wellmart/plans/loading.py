"""Load deliveries into the raw layer, enforcing a column contract."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from wellmart.contract import ColumnContract, SourceFormat
from wellmart.filings import WELL, YEAR
from wellmart.operators import gates
from wellmart.operators.cleaning import (
    cast_columns,
    clean,
    clean_unmapped,
    build_cleaning_expressions,
)
from wellmart.operators.duplicates import DuplicateSummary, summarise_duplicates
from wellmart.plans import descriptions, relations
from wellmart.plans.staging import publish_staging
from wellmart.session import run_concurrently
from wellmart.sources.csv_export import write_csv_file
from wellmart.sources.deliveries import RECORD_ORDER, read_delivery
from wellmart.sources.scratch import materialize
from wellmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DUPLICATE_SAMPLE_ROWS = 200
REJECTION_SAMPLE_ROWS = 5
MAX_LOGGED_REJECTIONS = 10

_NULL_REASONS = {WELL: "null_well", YEAR: "null_year"}
_REJECTION_COLUMNS = (
    "file_name",
    "verdict",
    "records",
    "long_records",
    "null_column",
    "negative_column",
)


class LoadRefused(ValueError):
    """The delivery was rejected and the raw table is unchanged; ``evidence`` holds the details."""

    def __init__(self, message: str, evidence: DataFrame):
        super().__init__(message)
        self.evidence = evidence


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a load, or the expected outcome for a dry run.

    Attributes:
        relation: The name of the raw table.
        rows: The number of records in the accepted files.
        refused_files: The number of files that failed validation.
        numeric_types: The storage type of each numeric column.
        verdicts: One row per file, as returned by ``validate_files``.
        duplicates: A summary of duplicate keys; None if the contract has no key.
        refusal: For a dry run, the error that a real load would raise, if any.
    """

    relation: str
    rows: int
    refused_files: int
    numeric_types: dict[str, str]
    verdicts: DataFrame
    duplicates: DuplicateSummary | None
    refusal: LoadRefused | None


def load(
    warehouse: Warehouse,
    contract: ColumnContract,
    path: str | None = None,
    dry_run: bool = False,
    allow_empty: bool = False,
) -> LoadResult:
    """Read, clean and validate a delivery, then overwrite the raw table with its accepted files.

    Each file is accepted or rejected as a whole, and verdicts are written to
    ``audit.<table>_verdicts``. Duplicate keys produce a warning and a CSV sample in the
    warehouse's exports. The load is idempotent, so a failed run can safely be retried.

    Args:
        warehouse: The target warehouse.
        contract: The rules for reading, cleaning and validating the delivery.
        path: The delivery location; defaults to the contract's source.
        dry_run: Validate and write the duplicate sample without modifying tables or raising.
        allow_empty: Overwrite the table even if no file was accepted.

    Raises:
        LoadRefused: No file was accepted, or duplicate keys violate the contract.
    """
    delivery = read_delivery(warehouse.spark, contract, path)
    cleaned = clean(delivery.records, contract)
    if contract.source_format != SourceFormat.FIELD_TABLE:
        # Materialize to parse only once; validation then reads just the columns it needs.
        cleaned = materialize(cleaned)
    verdicts = gates.validate_files(delivery.files, cleaned, contract)
    if dry_run:
        verdicts = materialize(verdicts)
    else:
        verdicts = warehouse.write(f"audit.{contract.table}_verdicts", verdicts)

    row_count, rejected_file_count, numeric_types = _summarise_verdicts(
        verdicts, contract
    )
    rejected_files = verdicts.filter(col("verdict").isin(*gates.REJECTING_VERDICTS))
    accepted = cleaned
    if rejected_file_count:
        log.warning(
            "Refused %d file(s), among them %s",
            rejected_file_count,
            _format_rejected_files(rejected_files),
        )
        accepted = cleaned.join(
            rejected_files.select("file_id"), "file_id", "left_anti"
        )
    # Check for duplicates even if nothing was accepted, so the sender sees all errors at once.
    duplicates = warn_of_duplicates(
        warehouse, accepted if row_count else cleaned, contract
    )

    relation, error = f"raw.{contract.table}", None
    if not (row_count or allow_empty):
        error = LoadRefused(
            f"No file for {relation} was accepted", verdicts.select(*_REJECTION_COLUMNS)
        )
    elif contract.enforce_unique and duplicates and duplicates.keys:
        error = _duplicate_key_error(duplicates, contract)

    if dry_run:
        log.info(
            "Dry run: %s", error or f"{row_count} rows would be loaded into {relation}"
        )
    elif error:
        raise error
    else:
        output = accepted.select(*RECORD_ORDER, *contract.columns, "unmapped")
        _overwrite_raw_table(warehouse, relation, cast_columns(output, numeric_types))
        log.info(
            "Loaded %d rows into %s with types %s", row_count, relation, numeric_types
        )
    return LoadResult(
        relation,
        row_count,
        rejected_file_count,
        numeric_types,
        verdicts,
        duplicates,
        error,
    )


def duplicate_sample_path(warehouse: Warehouse, contract: ColumnContract) -> str:
    """Return the path of the CSV sample written by ``warn_of_duplicates``."""
    return warehouse.export_path(f"{contract.table}_duplicates.csv")


def warn_of_duplicates(
    warehouse: Warehouse, cleaned: DataFrame, contract: ColumnContract
) -> DuplicateSummary | None:
    """If there are duplicate keys, log their row count and export the first rows as CSV."""
    if not contract.key:
        return None
    columns = [*RECORD_ORDER, *contract.columns]
    duplicates = summarise_duplicates(
        cleaned.select(columns), contract.key, RECORD_ORDER, DUPLICATE_SAMPLE_ROWS
    )
    if duplicates.rows:
        path = duplicate_sample_path(warehouse, contract)
        write_csv_file(duplicates.sample.select(columns), path)
        log.warning(
            "%d rows share their %s; the first are in %s",
            duplicates.rows,
            contract.key,
            path,
        )
    return duplicates


class RecordRouter:
    """Splits string-typed records into valid and quarantined sets; reuse it across batches."""

    def __init__(self, contract: ColumnContract):
        self._contract = contract
        self._cleaned = build_cleaning_expressions(contract)
        self._outcome = gates.classify_row(self._cleaned, contract, _NULL_REASONS)

    def split(self, records: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the cleaned valid records, and the invalid ones as raw text with a ``reason``."""
        outcome = self._outcome
        if "too_long" in records.columns:
            outcome = when(col("too_long"), "malformed").otherwise(outcome)
        classified = records.withColumn("reason", outcome).drop("too_long")
        valid = classified.filter("reason = 'loaded'").drop("reason")
        return self._clean(valid), classified.filter("reason != 'loaded'")

    def reunite(self, loaded: DataFrame, quarantined: DataFrame) -> DataFrame:
        """Union both outputs of ``split``, with every record cleaned and given an ``outcome``."""
        cleaned_quarantined = self._clean(quarantined).withColumnRenamed(
            "reason", "outcome"
        )
        return loaded.withColumn("outcome", lit("loaded")).unionByName(
            cleaned_quarantined
        )

    def _clean(self, records: DataFrame) -> DataFrame:
        return clean_unmapped(records.withColumns(self._cleaned), self._contract)


def load_with_quarantine(
    warehouse: Warehouse, records: DataFrame, contract: ColumnContract
) -> DataFrame:
    """Overwrite the raw table with valid records and ``<table>_quarantine`` with invalid ones.

    Returns every record, cleaned, with its ``outcome``.
    """
    router = RecordRouter(contract)
    valid, invalid = router.split(records)
    loaded, quarantined = run_concurrently(
        warehouse.spark,
        partial(_overwrite_raw_table, warehouse, f"raw.{contract.table}", valid),
        partial(warehouse.write, f"raw.{contract.table}_quarantine", invalid),
    )
    return router.reunite(loaded, quarantined)


def _overwrite_raw_table(
    warehouse: Warehouse, relation: str, rows: DataFrame
) -> DataFrame:
    """Overwrite a raw table. For filings, refresh the staging view, which depends on its schema."""
    if relation != relations.RAW:
        return warehouse.write(relation, rows)
    raw_table = warehouse.write(relation, rows, about=descriptions.RAW)
    if warehouse.exists(relations.STAGING):
        publish_staging(warehouse)
    return raw_table


def _summarise_verdicts(
    verdicts: DataFrame, contract: ColumnContract
) -> tuple[int, int, dict[str, str]]:
    """Return the accepted row count, rejected file count and narrowest safe numeric types."""
    verdict = col("verdict")
    count_columns = ["records", *(f"not_whole_{name}" for name in contract.numeric)]
    rejected_file_count, row_count, *non_integer_counts = verdicts.agg(
        count_if(verdict.isin(*gates.REJECTING_VERDICTS)),
        *(
            F.sum(when(verdict.isin(*gates.ACCEPTING_VERDICTS), col(name)))
            for name in count_columns
        ),
    ).first()
    numeric_types = {
        name: "double" if count else "bigint"
        for name, count in zip(contract.numeric, non_integer_counts, strict=True)
    }
    return row_count or 0, rejected_file_count, numeric_types


def _format_rejected_files(rejected_files: DataFrame) -> str:
    sample = (
        rejected_files.orderBy("file_name")
        .select("file_name", "verdict")
        .take(MAX_LOGGED_REJECTIONS)
    )
    return ", ".join(f"{name} ({verdict})" for name, verdict in sample)


def _duplicate_key_error(
    duplicates: DuplicateSummary, contract: ColumnContract
) -> LoadRefused:
    evidence = duplicates.sample.limit(REJECTION_SAMPLE_ROWS).selectExpr(
        *RECORD_ORDER, *contract.key, "key_rows", f"{duplicates.keys}L AS repeated_keys"
    )
    sample_keys = [tuple(row) for row in evidence.select(*contract.key).collect()]
    return LoadRefused(
        f"{duplicates.keys} values of the key ({', '.join(contract.key)}) repeat, first {sample_keys}",
        evidence,
    )
