"""Yearly production aggregates by operator, field and grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, try_divide, when

from wellmart.filings import (
    COMPANY,
    FIELD,
    GAS,
    HAS_KEY,
    LOCATION,
    OIL,
    VOLUMES,
    WATER,
    WELL,
    YEAR,
)
from wellmart.functions.geo import floor_to_grid, parse_position
from wellmart.functions.numbers import total
from wellmart.operators.ranking import rank_descending
from wellmart.operators.series import Timeline
from wellmart.sources.scratch import materialize

GRID_DEGREES = 0.25


def rank_operators(staged: DataFrame) -> DataFrame:
    """Compute each company's yearly volumes, oil share, oil rank and prior-year rank.

    Filings are attributed to the filing company, so a sold well counts for both seller and buyer.
    """
    totals = materialize(
        staged.filter(f"{COMPANY} != '' AND {YEAR} IS NOT NULL")
        .groupBy(COMPANY, YEAR)
        .agg(count_distinct(WELL).alias("wells"), total(OIL), total(GAS))
    )
    oil_by_year = totals.groupBy(YEAR).agg(F.sum(OIL).alias("year_oil"))
    ranked = rank_descending(totals, [YEAR], OIL, "oil_rank").join(oil_by_year, YEAR)
    timeline = Timeline((COMPANY,), YEAR)
    return ranked.select(
        *totals.columns,
        try_divide(OIL, "year_oil").alias("oil_share"),
        "oil_rank",
        when(timeline.continues(), timeline.previous("oil_rank")).alias(
            "prev_oil_rank"
        ),
    )


def compute_field_performance(well_years: DataFrame) -> DataFrame:
    """Compute yearly well counts, volumes, water cut, gas-oil ratio and cumulative oil by field."""
    totals = (
        well_years.filter(f"{HAS_KEY} AND {FIELD} != ''")
        .groupBy(FIELD, YEAR)
        .agg(
            count("*").alias("wells"),
            expr(f"count_if({OIL} > 0 OR {GAS} > 0) AS producing_wells"),
            *map(total, VOLUMES),
        )
    )
    return totals.select(
        "*",
        expr(
            f"CASE WHEN {WATER} + {OIL} > 0 THEN {WATER} / ({WATER} + {OIL}) END AS water_cut"
        ),
        expr(f"CASE WHEN {OIL} > 0 THEN {GAS} / {OIL} END AS gas_oil_ratio"),
        F.sum(OIL).over(Timeline((FIELD,), YEAR).so_far).alias("cumulative_oil_bbl"),
    )


def aggregate_by_grid_cell(
    staged: DataFrame, cell_degrees: float = GRID_DEGREES
) -> DataFrame:
    """Aggregate production by year and grid cell. Filings with no valid position get a null cell."""
    return (
        staged.filter(f"{YEAR} IS NOT NULL")
        .withColumn("position", parse_position(col(LOCATION)))
        .withColumn("cell_lat", floor_to_grid(col("position.latitude"), cell_degrees))
        .withColumn("cell_lon", floor_to_grid(col("position.longitude"), cell_degrees))
        .groupBy(YEAR, "cell_lat", "cell_lon")
        .agg(
            count("*").alias("filings"),
            count_distinct(WELL).alias("wells"),
            total(OIL),
            total(GAS),
        )
    )
