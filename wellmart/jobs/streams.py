"""Jobs that replay an input table as a stream and return the contents of the sink.

When rerun with the same warehouse, a job resumes from its checkpoint.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wellmart.filings import (
    FILING_CONTRACT,
    KEY,
    MEASURES,
    REPORT_COLUMNS,
    VOLUMES,
    YEAR,
)
from wellmart.functions.dates import date_or_today
from wellmart.functions.numbers import total
from wellmart.jobs import inputs
from wellmart.jobs.inputs import EXPORT_TABLE, RAW_TABLE, REPORTS_TABLE
from wellmart.plans.lookups import STATUS_LOOKUP
from wellmart.sources.warehouse import Warehouse
from wellmart.streaming import filings, reports
from wellmart.streaming.runner import replay_table

_REPORTED_MEASURES = (*REPORT_COLUMNS, *KEY, *MEASURES)


def stream_ingest_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the export into the raw and quarantine tables, and aggregate both by outcome and year.

    Records are cleaned and routed as in ``ingest_with_quarantine``, but appended as they arrive.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    stream = filings.build_ingestion_stream(
        warehouse, _replay_as_stream(warehouse, data_dir, EXPORT_TABLE), FILING_CONTRACT
    )
    by_outcome = stream.catch_up().groupBy("outcome", YEAR)
    return by_outcome.agg(
        count("*").alias("n"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
        *map(total, VOLUMES),
    )


def stream_merge_well_years(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the raw filings and maintain the merged measures per well and year.

    Years are never finalized, so late filings are always included. Each micro-batch upserts the
    well-years that it changed.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    stream_df = _replay_as_stream(warehouse, data_dir, RAW_TABLE, [*KEY, *MEASURES])
    return filings.build_well_years_stream(warehouse, stream_df).catch_up()


def stream_drop_resent_reports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the report feed into a table that contains each report exactly once.

    The feed has at-least-once delivery. Reports are deduplicated by ID, no matter how late a
    duplicate arrives.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    return reports.build_deduplicated_reports_stream(
        warehouse, _replay_as_stream(warehouse, data_dir, REPORTS_TABLE)
    ).catch_up()


def stream_latest_well_status(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Stream the report feed and maintain each well's current status and company.

    Reports arrive out of order, so the latest reporting year wins, then the latest filing time.
    Withdrawals and reports for future years are ignored.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    stream_df = _replay_as_stream(warehouse, data_dir, REPORTS_TABLE)
    status_codes = inputs.read_table(spark, data_dir, STATUS_LOOKUP.name)
    return reports.build_well_status_stream(
        warehouse, stream_df, status_codes, date_or_today(as_of)
    ).catch_up()


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Stream the report feed and maintain counts of invalid and late reports per filing date.

    Each report is counted once, on its UTC filing date. It is late if it took over 24 hours to
    arrive. The daily ``status`` uses the same severities as the staging checks.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    stream_df = _replay_as_stream(
        warehouse, data_dir, REPORTS_TABLE, _REPORTED_MEASURES
    )
    return reports.build_daily_quality_stream(
        warehouse, stream_df, date_or_today(as_of)
    ).catch_up()


def stream_oil_jump_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the report feed and alert when oil is over double or under half its baseline.

    This catches unit errors before they reach the marts. The baseline is the well's most recent
    prior year in the raw table, never another report. Each report raises at most one alert.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    stream_df = _replay_as_stream(
        warehouse, data_dir, REPORTS_TABLE, _REPORTED_MEASURES
    )
    history = inputs.well_years(spark, data_dir, needing=())
    return reports.build_oil_jump_alerts_stream(
        warehouse, stream_df, history
    ).catch_up()


def _replay_as_stream(
    warehouse: Warehouse, data_dir: str, table: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Stream selected columns of an input table, using one landing directory per projection."""
    schema = (
        inputs.read_table(warehouse.spark, data_dir, table)
        .select(*columns)
        .schema.toDDL()
    )
    landing_dir = (
        f"{warehouse.root}/streams/landing/{table}_{zlib.crc32(schema.encode()):08x}"
    )
    return replay_table(
        warehouse.spark, inputs.table_path(data_dir, table), schema, landing_dir
    )
