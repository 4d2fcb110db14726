"""Approximate distinct producing well counts from stored HLL sketches, without scanning filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, hll_sketch_estimate, hll_union_agg

from wellmart.filings import COUNTY, GAS, HAS_KEY, OIL, WELL, YEAR
from wellmart.functions.numbers import total
from wellmart.operators.sketches import distinct_sketch


def build_producing_well_sketches(staged: DataFrame) -> DataFrame:
    """Count filings with oil or gas and build an HLL sketch of their wells, per county and year."""
    return (
        staged.filter(f"{HAS_KEY} AND ({OIL} > 0 OR {GAS} > 0)")
        .groupBy(COUNTY, YEAR)
        .agg(count("*").alias("filings"), distinct_sketch(col(WELL)).alias("sketch"))
    )


def estimate_producing_wells(sketches: DataFrame) -> DataFrame:
    """Estimate distinct wells per county and year, including all subtotals and the grand total."""
    return (
        sketches.cube(COUNTY, YEAR)
        .agg(
            expr(
                "array('county_year', 'county', 'year', 'all')[int(grouping_id())] AS level"
            ),
            total("filings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_wells"),
        )
        .select("level", COUNTY, YEAR, "filings", "approx_wells")
    )
