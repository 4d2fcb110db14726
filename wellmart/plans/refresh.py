"""Full refresh pipeline, from source filings to validated and documented marts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from wellmart.contract import ColumnContract
from wellmart.filings import OIL
from wellmart.functions.numbers import total
from wellmart.operators.reshape import union_all
from wellmart.plans import kpis, quality, relations, star
from wellmart.plans.catalog import write_catalog, write_data_dictionary
from wellmart.plans.loading import load
from wellmart.plans.lookups import CODE_LOOKUPS
from wellmart.plans.staging import publish_staging
from wellmart.plans.well_years import publish_well_years
from wellmart.session import run_concurrently
from wellmart.sources.scratch import materialize
from wellmart.sources.warehouse import Warehouse

CORE_RELATIONS = {
    "raw": relations.RAW,
    "staging": relations.STAGING,
    "well_years": relations.WELL_YEARS,
    "dim_well": relations.DIM_WELL,
    "dim_year": relations.DIM_YEAR,
    "well_status_codes": relations.STATUS_CODES,
    "well_type_codes": relations.TYPE_CODES,
}


def refresh(
    warehouse: Warehouse,
    contract: ColumnContract,
    path: str | None = None,
    lookup_dir: str | None = None,
    as_of: date | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Load, model, validate and document the filings, and return one summary row per relation.

    Every step is idempotent and overwrites its output, so an interrupted refresh can be rerun.
    Failed checks appear in the summary's ``status`` and do not roll back the build. Late reports
    applied to the previous marts are discarded.

    Args:
        warehouse: Target warehouse.
        contract: Rules for reading, cleaning and validating the filings.
        path: Input path of the filings. Defaults to the contract's source.
        lookup_dir: Directory containing ``well_status_codes.csv`` and ``well_type_codes.csv``.
            If omitted, the standard code lists are used.
        as_of: Reference date that determines the current year. Defaults to today.
        allow_empty: Continue with empty tables if no file was accepted.
    """
    spark = warehouse.spark
    as_of = as_of or date.today()
    load_result, *_ = run_concurrently(
        spark,
        partial(load, warehouse, contract, path, allow_empty=allow_empty),
        *(partial(lookup.load, warehouse, lookup_dir) for lookup in CODE_LOOKUPS),
    )
    warehouse.empty(relations.REPORT_LOG)
    publish_views(warehouse, load_result.relation)
    well_years = publish_dimensions(warehouse, as_of)
    relations_by_label = {**CORE_RELATIONS, "raw": load_result.relation}
    suites = [quality.staging_suite(as_of), *quality.mart_suites(warehouse, well_years)]
    check_report, _ = run_concurrently(
        spark,
        partial(quality.run_suites, warehouse, suites, relations.CHECK_REPORT),
        partial(write_catalog, warehouse, relations_by_label),
    )
    write_data_dictionary(warehouse, relations_by_label, check_report)
    dfs_by_label = {
        label: warehouse.read(relation)
        for label, relation in relations_by_label.items()
    }
    return _build_summary({**dfs_by_label, "well_years": well_years}, check_report)


def publish_views(warehouse: Warehouse, raw_table: str = relations.RAW) -> None:
    """Publish the staging and well-year views over a raw table."""
    publish_staging(warehouse, raw_table)
    publish_well_years(warehouse)


def publish_dimensions(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Rebuild both dimensions and return the well-years they were built from.

    The merge is the largest shuffle in a refresh, so its result is materialized for later steps.
    """
    well_years = materialize(warehouse.read(relations.WELL_YEARS))
    run_concurrently(
        warehouse.spark,
        partial(star.publish_dim_well, warehouse, well_years),
        partial(star.publish_dim_year, warehouse, as_of, well_years),
    )
    return well_years


def publish_dashboards(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Publish the fact table and three KPI views after a refresh; return the fact check report."""
    star.publish_fact(warehouse)
    kpis.publish_all(warehouse, as_of)
    return quality.run_suites(warehouse, [quality.fact_suite()], relations.FACT_REPORT)


def _build_summary(
    dfs_by_label: Mapping[str, DataFrame], check_report: DataFrame
) -> DataFrame:
    def compute_metrics(label: str, df: DataFrame) -> DataFrame:
        oil_columns = {OIL, star.LIFETIME_VOLUMES[OIL]}.intersection(df.columns)
        return df.agg(
            lit(label).alias("relation"),
            count("*").alias("row_count"),
            (total(*oil_columns) if oil_columns else lit(None))
            .cast("double")
            .alias("oil_bbl"),
        )

    metrics = union_all(
        compute_metrics(label, df) for label, df in dfs_by_label.items()
    )
    check_counts = check_report.groupBy("relation").agg(
        expr("count(*) AS checks"),
        expr("count_if(status = 'warn') AS warnings"),
        expr("count_if(status = 'error') AS errors"),
    )
    status_expr = "CASE WHEN errors > 0 THEN 'error' WHEN warnings > 0 THEN 'warn' ELSE 'pass' END"
    return (
        metrics.join(check_counts, "relation", "left")
        .fillna(0, ["checks", "warnings", "errors"])
        .withColumn("status", expr(status_expr))
    )
