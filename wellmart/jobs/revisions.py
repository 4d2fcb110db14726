"""Jobs that write a mart and then update it from late-arriving reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_micros

from wellmart.filings import COUNTY
from wellmart.jobs import inputs
from wellmart.jobs.inputs import REPORTS_TABLE
from wellmart.plans import exploration, increments, revisions, star
from wellmart.plans.lookups import CODE_LOOKUPS
from wellmart.plans.well_years import (
    merge_filings,
    publish_stored_well_years,
    get_well_years_table,
)
from wellmart.sources.warehouse import Warehouse


def upsert_fact_corrections(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the fact table partitioned by year, then upsert corrections and delete withdrawn rows.

    The most recently filed report wins regardless of arrival order, and only changed partitions
    are rewritten. ``report_id`` is null for rows that still reflect the original filings.
    """
    applier = revisions.FactCorrectionApplier(warehouse or Warehouse.trial(spark))
    applier.create(inputs.well_years(spark, data_dir, [COUNTY]))
    applier.apply(inputs.read_table(spark, data_dir, REPORTS_TABLE))
    return applier.read()


def merge_late_reports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the well-years, then merge in the late filings in two batches, in arrival order.

    The result matches a full rebuild, but each batch writes only the affected well-years.
    Redelivered reports are deduplicated.
    """
    well_years_table = revisions.StoredWellYears(warehouse or Warehouse.trial(spark))
    well_years_table.create(inputs.read_staging(spark, data_dir))
    for batch in _split_by_arrival(inputs.read_table(spark, data_dir, REPORTS_TABLE)):
        well_years_table.add(batch)
    return well_years_table.read()


def upsert_dim_well(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the well dimension, then update company and status from reports and insert new wells.

    Nulls in a report do not overwrite existing values. ``change`` records the outcome for each
    well, and no history is kept (SCD Type 1).
    """
    warehouse = inputs.publish_well_year_layer(spark, data_dir, warehouse, CODE_LOOKUPS)
    star.publish_dim_well(warehouse)
    updater = revisions.WellDimensionUpdater(warehouse)
    updater.apply(inputs.read_table(spark, data_dir, REPORTS_TABLE))
    return updater.read()


def restated_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's restated oil total after each month of incoming corrections.

    This explains why a previously published figure differs from the current one. A report takes
    effect in the UTC month it was received, unless a more recently filed one has already arrived.
    """
    well_years = inputs.well_years(spark, data_dir, needing=())
    return revisions.compute_restated_totals(
        well_years, inputs.read_table(spark, data_dir, REPORTS_TABLE)
    )


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish the star schema, then incrementally refresh it and its KPI views from the reports.

    The result matches a full rebuild from the effective filings. Each fact row is returned with
    its related dimension and view values to show that they are consistent.
    """
    warehouse = inputs.publish_staging_layer(spark, data_dir, warehouse, CODE_LOOKUPS)
    star_schema = increments.IncrementalStarSchema(warehouse, as_of)
    star_schema.publish()
    for batch in _split_by_arrival(inputs.read_table(spark, data_dir, REPORTS_TABLE)):
        star_schema.apply(batch)
    return star_schema.overview()


def snapshot_change_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save the offline snapshot, apply all reports to the mart, and diff the two.

    This shows analysts working offline which well-years were added, removed or changed.
    """
    warehouse = inputs.publish_well_year_layer(spark, data_dir, warehouse)
    exploration.load_well_years(warehouse)
    reports = inputs.read_table(spark, data_dir, REPORTS_TABLE)
    effective_filings = increments.apply_reports(
        inputs.read_staging(spark, data_dir), reports, stored=True
    )
    get_well_years_table(warehouse).create(
        merge_filings(effective_filings, stored=True), rebalance=False
    )
    mart = publish_stored_well_years(warehouse)
    return exploration.diff_against_snapshot(exploration.read_snapshot(warehouse), mart)


def _split_by_arrival(reports: DataFrame) -> list[DataFrame]:
    """Split the reports into two batches at the approximate median arrival time."""
    arrival_micros = unix_micros("received_at")
    median_micros = reports.agg(percentile_approx(arrival_micros, 0.5, 100)).first()[0]
    return [
        reports.filter(arrival_micros <= median_micros),
        reports.filter(arrival_micros > median_micros),
    ]
