"""Jobs that build the staging view, the merged well-years, the star schema and its KPI views."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wellmart.filings import COMPANY, COUNTY, STATUS, TYPE
from wellmart.jobs import inputs
from wellmart.plans import kpis, quality, relations, star, well_years
from wellmart.plans.catalog import write_catalog, write_data_dictionary
from wellmart.plans.lookups import CODE_LOOKUPS, STATUS_LOOKUP, TYPE_LOOKUP
from wellmart.plans.refresh import CORE_RELATIONS, publish_dimensions
from wellmart.session import run_concurrently
from wellmart.sources.warehouse import Warehouse


def stage_annual_production(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the staging view: all raw filings with types cast and attributes normalized.

    Every model builds on this view. Attributes are trimmed and codes are upper-cased, but no rows
    are dropped or merged, so data quality checks see the filings as submitted.
    """
    return inputs.publish_staging_layer(spark, data_dir, warehouse).read(
        relations.STAGING
    )


def merge_well_years(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one row per well and year: summed volumes and the top-ranked filing's attributes.

    Refilings and sales produce multiple filings per well-year. All are summed to preserve totals.
    Filings rank by most months, then highest volume. Filings missing a well or year keep their
    volumes under the null key and get no attributes.
    """
    return well_years.publish_well_years(
        inputs.publish_staging_layer(spark, data_dir, warehouse)
    )


def merge_by_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each well-year's filings using the most frequent value of each attribute.

    Unlike taking all attributes from one filing, this is robust to isolated typos. Ties go to the
    value filed with the most months. Filings missing a well or year are excluded.
    """
    return well_years.merge_by_vote(inputs.read_staging(spark, data_dir))


def merge_by_first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each well-year's filings using each attribute's first non-null value in rank order.

    This leaves fewer nulls than taking all attributes from one filing, but a row may mix values
    from several filings. Filings missing a well or year are excluded.
    """
    return well_years.merge_filling_gaps(inputs.read_staging(spark, data_dir))


def build_dim_well(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the well dimension: hash key, lifetime totals and the top-ranked year's attributes.

    Years rank by most months, then highest volume, so a plugged well keeps the attributes it had
    while producing. Codes with no lookup match get a default description.
    """
    return star.publish_dim_well(
        inputs.publish_well_year_layer(spark, data_dir, warehouse, CODE_LOOKUPS)
    )


def build_dim_year(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the year dimension with decades and recency flags; ``as_of`` defaults to today.

    It contains exactly the filed years, including implausible ones, so every fact row has a
    matching dimension row.
    """
    return star.publish_dim_year(
        inputs.publish_staging_layer(spark, data_dir, warehouse), as_of
    )


def build_fact_production(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the fact table of measures per well and year, partitioned by year.

    Well-years with a null key have no dimension row and are excluded. The county comes from the
    well-year, not from the well dimension.
    """
    return star.publish_fact(inputs.publish_staging_layer(spark, data_dir, warehouse))


def well_latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of every attribute for each well.

    The dimension shows a well's top-ranked year; this shows its current state. Each attribute comes
    from the latest year that has a value, and ``status_year`` is the year the status came from.
    """
    return star.get_latest_attributes(inputs.well_years(spark, data_dir))


def well_attribute_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each well's company, status and type.

    The dimension is overwritten, so use this table to look up a well's company in a given year.
    ``valid_to_year`` is exclusive and null for the current version.
    """
    history = star.build_attribute_history(
        inputs.well_years(spark, data_dir, [COMPANY, STATUS, TYPE])
    )
    return (warehouse or Warehouse.trial(spark)).write(relations.WELL_HISTORY, history)


def star_production_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table into a cube by decade, county and well type, for dashboards.

    The ``rolled_up`` bitmask distinguishes subtotals from null labels: 4 if decades are rolled up,
    2 for counties and 1 for types. Well counts are exact at every level.
    """
    type_codes = inputs.read_table(spark, data_dir, TYPE_LOOKUP.name)
    return star.build_production_cube(
        inputs.well_years(spark, data_dir, [TYPE, COUNTY]), type_codes
    )


def kpi_top_wells_by_oil(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish the top ten wells by oil per year; ``kpis.top_wells_of_year`` selects one year.

    The fact table and well dimension are rebuilt first, and the view joins them. Ties go to the
    lower well number.
    """
    warehouse = inputs.publish_well_year_layer(spark, data_dir, warehouse, CODE_LOOKUPS)
    run_concurrently(
        spark,
        partial(star.publish_fact, warehouse),
        partial(star.publish_dim_well, warehouse),
    )
    return kpis.publish_top_wells(warehouse, as_of)


def kpi_wells_by_status(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish well counts by status and year.

    This tracks wells going idle and being plugged over time, so it uses each year's status rather
    than the dimension's. Each well counts once per year, regardless of its number of filings.
    """
    warehouse = inputs.publish_well_year_layer(
        spark, data_dir, warehouse, [STATUS_LOOKUP]
    )
    return kpis.publish_wells_by_status(warehouse)


def kpi_non_productive_wells(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the wells that have a filing but no production for a year.

    A well qualifies if it has neither oil nor gas, or no months in production; ``reason`` records
    which. Water does not count as production.
    """
    warehouse = inputs.publish_staging_layer(spark, data_dir, warehouse)
    star.publish_fact(warehouse)
    return kpis.publish_non_productive_wells(warehouse)


def catalog_statistics(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish the seven core relations and document their columns, row counts and sizes.

    Returns one row per relation and column, also written to ``catalog.json``. The metadata comes
    from the catalog, so it cannot drift from the tables. Views have no row count or size.
    """
    warehouse = inputs.publish_well_year_layer(spark, data_dir, warehouse, CODE_LOOKUPS)
    publish_dimensions(warehouse, as_of)
    return write_catalog(warehouse, CORE_RELATIONS)


def publish_data_dictionary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish the core relations and document each column's description, lineage and checks.

    Descriptions are stored as catalog comments, so they are visible in any SQL client. The result
    is also written to ``data_dictionary.md``.
    """
    warehouse = inputs.publish_well_year_layer(spark, data_dir, warehouse, CODE_LOOKUPS)
    merged_df = publish_dimensions(warehouse, as_of)
    suites = [quality.staging_suite(as_of), *quality.mart_suites(warehouse, merged_df)]
    report = quality.run_suites(warehouse, suites, relations.CHECK_REPORT)
    return write_data_dictionary(warehouse, CORE_RELATIONS, report)
