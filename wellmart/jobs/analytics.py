"""Jobs that analyse operators, fields, locations and individual wells over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wellmart.filings import FIELD, LOCATION, STATUS
from wellmart.functions.dates import date_or_today
from wellmart.jobs import inputs
from wellmart.jobs.inputs import RAW_TABLE
from wellmart.plans import lifecycle, networks, performance, star


def operator_yearly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by annual oil production, with their share and prior-year rank.

    Production is attributed to the filing company, so a sold well counts for both seller and buyer.
    Companies with equal oil production share a rank.
    """
    return performance.rank_operators(inputs.read_staging(spark, data_dir))


def field_yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each field's wells, volumes, water cut, gas-oil ratio and cumulative oil by year.

    A rising water cut or gas-oil ratio usually indicates field depletion.
    """
    return performance.compute_field_performance(
        inputs.well_years(spark, data_dir, [FIELD])
    )


def map_grid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate annual production by quarter-degree grid cell for mapping.

    Each cell is keyed by its south-west corner. Filings without valid coordinates are grouped in a
    null cell, so each year's cells sum to the annual total.
    """
    return performance.aggregate_by_grid_cell(inputs.read_staging(spark, data_dir))


def well_dense_series(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Build a gap-filled oil time series per well, flagging and interpolating missing years.

    Charts and most time series tools need a row for every year. Interpolated values are kept in a
    separate column and excluded from the running total.
    """
    well_years = inputs.well_years(spark, data_dir, needing=())
    return lifecycle.build_dense_oil_series(well_years, date_or_today(as_of))


def well_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year well transitions for each pair of statuses.

    ``share`` is the fraction of wells in the source status that moved to the target status, such as
    idle wells that were reactivated. Transitions across a missing year are not counted.
    """
    return lifecycle.count_status_transitions(
        inputs.well_years(spark, data_dir, [STATUS])
    )


def well_idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each well's periods of consecutive idle years, and whether production resumed.

    Long ongoing idle periods indicate candidates for plugging. A year without a filing ends a period.
    """
    return lifecycle.find_idle_periods(inputs.well_years(spark, data_dir, needing=()))


def oil_change_bridge(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Break down annual oil change by new, reactivated, increasing, declining and stopped wells.

    A flat total can hide new wells offsetting the decline of older ones. The components sum to the
    year-over-year change; oil filed without a well number is a separate component.
    """
    return lifecycle.build_oil_bridge(
        inputs.well_years(spark, data_dir, needing=()), date_or_today(as_of)
    )


def vintage_decline_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare oil decline by well age for each vintage (first production year).

    This shows whether newer wells start higher or decline faster. Medians are exact, and
    ``median_retained`` is relative to each well's own first year.
    """
    return lifecycle.build_vintage_curves(
        inputs.well_years(spark, data_dir, needing=())
    )


def oil_outlier_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in each well's annual oil production, such as those caused by unit errors.

    An outlier is more than ten median absolute deviations from the well's median. Only oil-producing
    years are considered, and only for wells with at least five such years.
    """
    return lifecycle.find_oil_outliers(inputs.well_years(spark, data_dir, needing=()))


def operator_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company name variants that differ in case, punctuation or one typo.

    Variant spellings split a company's totals. Join on ``company_name`` to map each variant to
    ``canonical_name``, the most frequent spelling in its group.
    """
    return networks.canonicalise_company_names(
        inputs.read_table(spark, data_dir, RAW_TABLE)
    )


def operator_shared_well_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of companies that have filed for the same wells.

    Links are transitive, which reveals the groups of companies that trade wells. Each component is
    identified by its alphabetically first company.
    """
    return networks.build_company_networks(inputs.read_staging(spark, data_dir))


def well_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster wells within 100 metres into sites, and sum lifetime oil per site.

    A site is one inspection location, regardless of operator, and is identified by its lowest
    well number. Wells without valid coordinates are excluded.
    """
    wells = star.build_well_profiles(
        inputs.well_years(spark, data_dir, [LOCATION]), [LOCATION]
    )
    return networks.cluster_well_sites(wells)
