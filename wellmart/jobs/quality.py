"""Jobs that run data quality checks on the published layers and trace failures back to filings."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wellmart.filings import COMPANY, KEY, STATUS, TYPE
from wellmart.functions.dates import date_or_today
from wellmart.jobs import inputs
from wellmart.jobs.inputs import RAW_TABLE, REPORTS_TABLE
from wellmart.operators.duplicates import find_duplicate_rows
from wellmart.operators.reshape import union_all
from wellmart.plans import audits, followups, quality, relations, star
from wellmart.plans.lookups import CODE_LOOKUPS
from wellmart.plans.refresh import publish_dimensions
from wellmart.session import run_concurrently
from wellmart.sources.warehouse import Warehouse


def staging_check_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Run the twelve checks on the staging view and write one row per check.

    A missing well or year and a future year are errors. Invalid months, negative or mostly null
    volumes and unknown codes are only warnings, because they do occur in real filings.
    """
    warehouse = inputs.publish_staging_layer(spark, data_dir, warehouse)
    return quality.run_suites(
        warehouse, [quality.staging_suite(as_of)], relations.STAGING_REPORT
    )


def mart_check_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Build the well-years and both dimensions, run their 22 checks and write one row per check.

    Dashboards read these relations, so key violations and out-of-range values are errors here.
    Only codes with no lookup match are treated as warnings.
    """
    warehouse = inputs.publish_well_year_layer(spark, data_dir, warehouse, CODE_LOOKUPS)
    suites = quality.mart_suites(warehouse, publish_dimensions(warehouse, as_of))
    return quality.run_suites(warehouse, suites, relations.MART_REPORT)


def fact_check_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the fact table, run its nine strict checks and write one row per check.

    The checks run on merged values, so a negative value offset by another filing passes.
    """
    warehouse = inputs.publish_staging_layer(spark, data_dir, warehouse)
    star.publish_fact(warehouse)
    return quality.run_suites(warehouse, [quality.fact_suite()], relations.FACT_REPORT)


def staging_failing_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write the filings that fail a staging check, for follow-up with their filers.

    A filing appears once per failed row-level check. Each run overwrites the table.
    """
    failed_df = audits.find_failing_filings(
        inputs.read_staging(spark, data_dir), date_or_today(as_of)
    )
    return (warehouse or Warehouse.trial(spark)).write(
        relations.FAILING_ROWS, failed_df
    )


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all raw filings with a duplicate (well, year) key, along with the duplicate count.

    These are the rows that the merge will sum. The first row of each group is included, and key
    comparison is null-safe.
    """
    return find_duplicate_rows(inputs.read_table(spark, data_dir, RAW_TABLE), KEY)


def repeated_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate well-years as exact copies or conflicts, and quantify double-counted oil.

    ``conflict`` is ``copies`` if all filings are identical, ``labels`` if they differ only in
    non-measure columns, and ``measures`` otherwise.
    """
    return audits.find_key_conflicts(inputs.read_table(spark, data_dir, RAW_TABLE))


def merge_policy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attributes that would change under a most-frequent or first-non-null merge.

    The marts use only the top-ranked filing because that is cheapest. This measures the trade-off.
    """
    return audits.compare_merge_strategies(inputs.read_staging(spark, data_dir))


def unaccepted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List status and type codes that trigger staging warnings, and whether each is in a lookup.

    An ``in_lookup`` code may just need adding to the accepted values; any other is new or a typo.
    """
    return audits.find_unaccepted_codes(
        inputs.read_staging(spark, data_dir), inputs.read_lookups(spark, data_dir)
    )


def orphan_code_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the wells whose status or type in the dimension has no matching lookup row.

    These wells trigger the dimension's referential integrity warnings. Dashboards show their code
    as unknown until it is added to the lookup.
    """
    attribute_cols = [STATUS, TYPE, COMPANY]
    wells = star.build_well_profiles(
        inputs.well_years(spark, data_dir, attribute_cols), attribute_cols
    )
    return audits.find_orphan_codes(wells, inputs.read_lookups(spark, data_dir))


def complete_code_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft updated lookups: all existing codes, plus a placeholder for each unmatched filed code.

    The ``filings`` count shows which new codes most need a description and which are unused.
    """
    staging_df = inputs.read_staging(spark, data_dir)
    lookups = inputs.read_lookups(spark, data_dir)
    return union_all(
        lookup.completed(staging_df, lookup_df) for lookup, lookup_df in lookups.items()
    )


def well_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed well numbers, which split a well's history, with their corrected values.

    All other jobs match well numbers exactly, so a padded, hyphenated or shortened number is
    treated as a separate well until the filing is corrected.
    """
    return followups.find_malformed_well_numbers(inputs.read_staging(spark, data_dir))


def missing_filings(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count open wells with no filing, per company and year.

    A missing filing looks like a production drop in every total. This shows which companies to
    remind and how much oil may be unreported.
    """
    well_years = inputs.well_years(spark, data_dir, [STATUS, COMPANY])
    return followups.find_missing_filings(well_years, date_or_today(as_of))


def null_share_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies and years in which a volume's null rate exceeds 60%.

    The staging null-rate check covers the whole table, which can mask a single filer's gaps.
    A filed 0 does not count as missing.
    """
    return audits.null_share_breaches(inputs.read_staging(spark, data_dir))


def late_report_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report feed's duplicate IDs, unknown report kinds and wells with no filings.

    Applies the generic checks to the feed and returns one row per failing value. Comparisons are
    exact, and nulls pass every check.
    """
    reports, raw_df = (
        inputs.read_table(spark, data_dir, table)
        for table in (REPORTS_TABLE, RAW_TABLE)
    )
    return audits.audit_report_feed(reports, raw_df)


def layer_totals_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the layers and reconcile their totals, which differ only by filings with null keys.

    Staging and the well-years must match exactly. The well dimension drops filings with no well,
    and the fact table also drops those with no year; ``lost_rows`` counts them.
    """
    warehouse = inputs.publish_well_year_layer(spark, data_dir, warehouse, CODE_LOOKUPS)
    run_concurrently(
        spark,
        partial(star.publish_fact, warehouse),
        partial(star.publish_dim_well, warehouse),
    )
    return audits.reconcile_layers(warehouse)
