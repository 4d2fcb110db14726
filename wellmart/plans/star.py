"""Star schema: a fact table at well-year grain, with well and year dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, grouping_id, lit, row_number

from wellmart.filings import (
    ATTRIBUTES,
    COMPANY,
    COUNTY,
    FIRST_YEAR,
    GAS,
    HAS_KEY,
    KEY,
    MONTHS,
    OIL,
    STATUS,
    TYPE,
    VOLUMES,
    WATER,
    WELL,
    YEAR,
)
from wellmart.functions.dates import decade_label, decade_start
from wellmart.functions.numbers import total
from wellmart.functions.text import surrogate_key
from wellmart.operators import merging, series
from wellmart.plans import descriptions, relations
from wellmart.plans.lookups import STATUS_LOOKUP, TYPE_LOOKUP
from wellmart.plans.well_years import RECORDS_AGGREGATED, merge_filings
from wellmart.sources.upsert import UpsertTable
from wellmart.sources.warehouse import Warehouse

FACT_COLUMNS = ("well_sk", "year_sk", *VOLUMES, MONTHS, WELL, YEAR, COUNTY)

LIFETIME_VOLUMES = {
    OIL: "lifetime_oil_bbl",
    GAS: "lifetime_gas_mcf",
    WATER: "lifetime_water_bbl",
}

# Rank a well's years by months, then total volume, then year, all descending (null year first).
_WELL_MERGE_RULE = merging.MergeRule(
    keys=(WELL,),
    measures={
        "first_year": f"min({YEAR})",
        "last_year": f"max({YEAR})",
        **{alias: f"sum({name})" for name, alias in LIFETIME_VOLUMES.items()},
        "filings": f"sum({RECORDS_AGGREGATED})",
    },
    preference=(f"~{MONTHS}", f"-({OIL} + {GAS} + {WATER})", f"~{YEAR}"),
    attributes=ATTRIBUTES,
)


def build_well_profiles(
    well_years: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    measures: Mapping[str, str] = _WELL_MERGE_RULE.measures,
    by_year: bool = False,
) -> DataFrame:
    """Build one row per well with its surrogate key, year range, lifetime totals and attributes.

    Attributes come from the well's top-ranked year. Pass ``measures`` to use other SQL aggregates.
    Set ``by_year`` if the input is stored partitioned by year: it is then read twice, and only the
    top-ranked years' attributes are shuffled.
    """
    rule = replace(_WELL_MERGE_RULE, attributes=tuple(attributes), measures=measures)
    merge_fn = merging.merge_measures_first if by_year else merging.merge_best_row
    wells = merge_fn(well_years.filter(rule.has_key), rule)
    return wells.select(surrogate_key(col(WELL)).alias("well_sk"), "*")


def dim_well(
    well_years: DataFrame,
    status_codes: DataFrame,
    type_codes: DataFrame,
    by_year: bool = False,
) -> DataFrame:
    """Add code descriptions to well profiles. Status uses the top-ranked year, not the latest."""
    wells = STATUS_LOOKUP.describe(
        build_well_profiles(well_years, by_year=by_year), status_codes
    )
    return TYPE_LOOKUP.describe(wells, type_codes).selectExpr(
        "well_sk",
        WELL,
        "first_year",
        "last_year",
        *LIFETIME_VOLUMES.values(),
        STATUS,
        "well_status_desc",
        TYPE,
        "well_type_desc",
        *(name for name in ATTRIBUTES if name not in (STATUS, TYPE)),
    )


def dim_year(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build one row per distinct year, with flags relative to ``as_of`` (default: today)."""
    current_year = (as_of or date.today()).year
    year = col(YEAR)
    years = df.filter(year.isNotNull()).select(YEAR).distinct()
    return years.select(
        year.alias("year_sk"),
        year.alias("year"),
        (year == current_year).alias("is_current_year"),
        (year > current_year - 5).alias("is_last_5_years"),
        decade_start(year).alias("decade_start"),
        decade_label(year).alias("decade_label"),
        (year >= FIRST_YEAR).alias("is_2001_plus"),
    )


def build_fact_production(well_years: DataFrame) -> DataFrame:
    """Build fact rows from well-years with a non-null well and year.

    Dimension keys are computed directly, which avoids two joins.
    """
    dimension_keys = {"well_sk": surrogate_key(col(WELL)), "year_sk": col(YEAR)}
    return well_years.filter(HAS_KEY).withColumns(dimension_keys).select(*FACT_COLUMNS)


def get_fact_table(warehouse: Warehouse) -> UpsertTable:
    """Return the fact table, partitioned by year to allow partition pruning."""
    return UpsertTable(warehouse, relations.FACT, KEY, partition_by=YEAR)


def get_dim_well_table(warehouse: Warehouse) -> UpsertTable:
    """Return the well dimension table, partitioned by a hash of the well ID."""
    return UpsertTable(warehouse, relations.DIM_WELL, (WELL,))


def publish_dim_well(
    warehouse: Warehouse, well_years: DataFrame | None = None, by_year: bool = False
) -> DataFrame:
    """Overwrite the well dimension from ``well_years``, which defaults to the published view.

    No history is kept, and previously applied reports are discarded.
    """
    if well_years is None:
        well_years = warehouse.read(relations.WELL_YEARS)
    lookups = map(warehouse.read, (relations.STATUS_CODES, relations.TYPE_CODES))
    warehouse.empty(relations.REPORTED_WELLS)
    wells = dim_well(well_years, *lookups, by_year=by_year)
    return get_dim_well_table(warehouse).create(wells, descriptions.DIM_WELL)


def publish_dim_year(
    warehouse: Warehouse, as_of: date | None = None, well_years: DataFrame | None = None
) -> DataFrame:
    """Overwrite the year dimension, reading from staging by default to avoid merging filings."""
    source_df = warehouse.read(relations.STAGING) if well_years is None else well_years
    return warehouse.write(
        relations.DIM_YEAR, dim_year(source_df, as_of), about=descriptions.DIM_YEAR
    )


def publish_fact(
    warehouse: Warehouse, well_years: DataFrame | None = None, by_year: bool = False
) -> DataFrame:
    """Overwrite the fact table, from staging by default, discarding previously applied reports.

    Set ``by_year`` to skip the shuffle if the input is partitioned by year like the fact table.
    """
    if well_years is None:
        well_years = merge_filings(warehouse.read(relations.STAGING), needing=[COUNTY])
    warehouse.empty(relations.APPLIED_REPORTS)
    return get_fact_table(warehouse).create(
        build_fact_production(well_years), rebalance=not by_year
    )


def build_production_cube(well_years: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Build a cube of production totals by decade, county and the well dimension's type.

    ``rolled_up`` is the grouping ID bitmask: 4 for decade, 2 for county and 1 for type. A single
    shuffle by well resolves its type and flags one of its rows per subtotal, so distinct well
    counts can be computed as sums. Only the finest-grain aggregates are expanded into the cube.
    """
    cube_columns = ["decade_label", COUNTY, "well_type_desc"]
    top_ranked_year = F.min(expr(replace(_WELL_MERGE_RULE, attributes=(TYPE,)).rank))
    well_totals = (
        well_years.filter(_WELL_MERGE_RULE.has_key)
        .withColumn(TYPE, top_ranked_year.over(Window.partitionBy(WELL))[TYPE])
        .filter(HAS_KEY)
        .groupBy(WELL, TYPE, decade_label(col(YEAR)).alias("decade_label"), COUNTY)
        .agg(count("*").alias("well_years"), *map(total, VOLUMES))
    )
    # Order must match ``rolled_up div 2``. Type needs no flag because each well has only one.
    distinct_flags = {
        "wells_in_both": lit(1),
        "wells_in_decade": _flag_one_row_per_key(WELL, "decade_label"),
        "wells_in_county": _flag_one_row_per_key(WELL, COUNTY),
        "wells_in_all": _flag_one_row_per_key(WELL),
    }
    base_aggregates = (
        well_totals.withColumns(distinct_flags)
        .groupBy(TYPE, "decade_label", COUNTY)
        .agg(*map(total, ["well_years", *distinct_flags, *VOLUMES]))
    )
    return (
        TYPE_LOOKUP.describe(base_aggregates, type_codes)
        .cube(*cube_columns)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            array(*map(F.sum, distinct_flags)).alias("wells"),
            *map(total, ["well_years", *VOLUMES]),
        )
        .withColumn("wells", expr("wells[int(rolled_up div 2)]"))
        .select("rolled_up", *cube_columns, "well_years", "wells", *VOLUMES)
    )


def get_latest_attributes(well_years: DataFrame) -> DataFrame:
    """Return each well's latest non-null attribute values and the year its status came from."""
    with_years = well_years.filter(HAS_KEY).selectExpr(
        "*",
        f"{YEAR} AS last_year",
        f"if({STATUS} IS NULL, NULL, {YEAR}) AS status_year",
    )
    return merging.get_latest_non_null(
        with_years, [WELL], [YEAR], ["last_year", "status_year", *ATTRIBUTES]
    )


def build_attribute_history(well_years: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2) of each well's company, status and type."""
    tracked_columns = (COMPANY, STATUS, TYPE)
    versions = series.build_scd2_versions(
        well_years.filter(HAS_KEY), series.Timeline((WELL,), YEAR), tracked_columns
    )
    return versions.selectExpr(
        WELL,
        "version_no",
        "valid_from AS valid_from_year",
        "valid_to AS valid_to_year",
        "valid_to IS NULL AS is_current",
        "periods AS filed_years",
        *tracked_columns,
    )


def _flag_one_row_per_key(*keys: str) -> Column:
    """Return a column that is 1 for exactly one row per key and 0 for the rest."""
    return (row_number().over(Window.partitionBy(*keys).orderBy(*keys)) == 1).cast(
        "int"
    )
