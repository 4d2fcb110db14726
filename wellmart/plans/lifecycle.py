"""Per-well time series analysis: gaps, status transitions, idle periods, decline and outliers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, when

from wellmart.filings import FIRST_YEAR, HAS_KEY, IS_IDLE, KEY, OIL, STATUS, WELL, YEAR
from wellmart.functions.numbers import total
from wellmart.operators import series
from wellmart.operators.quantiles import exact_quantiles
from wellmart.operators.reshape import explode_records, stack_columns
from wellmart.sources.scratch import materialize

WELL_TIMELINE = series.Timeline((WELL,), YEAR)

OUTLIER_SCORE_THRESHOLD = 10
OUTLIER_MIN_YEARS = 5


def is_valid_year(as_of: date) -> str:
    """Return a SQL predicate for reporting years from ``FIRST_YEAR`` through ``as_of``."""
    return f"{YEAR} BETWEEN {FIRST_YEAR} AND {as_of.year}"


def filter_valid_years(df: DataFrame, as_of: date) -> DataFrame:
    """Keep rows with a non-null well and a valid year."""
    return df.filter(f"{WELL} IS NOT NULL AND {is_valid_year(as_of)}")


def build_dense_oil_series(well_years: DataFrame, as_of: date) -> DataFrame:
    """Return a row per year from each well's first valid year to its last, interpolating gaps."""
    dense = series.fill_gaps(filter_valid_years(well_years, as_of), WELL_TIMELINE, OIL)
    return dense.toDF(*KEY, "filed", OIL, "oil_filled_bbl", "cumulative_oil_bbl")


def count_status_transitions(well_years: DataFrame) -> DataFrame:
    """Count wells per status transition between consecutive years."""
    transitions = series.count_transitions(
        well_years.filter(HAS_KEY), WELL_TIMELINE, STATUS
    )
    return transitions.toDF(YEAR, "from_status", "to_status", "wells", "share")


def find_idle_periods(well_years: DataFrame) -> DataFrame:
    """Find each run of consecutive non-productive years and whether production resumed after it."""
    flagged = well_years.filter(HAS_KEY).selectExpr(*KEY, f"{IS_IDLE} AS idle")
    return series.find_consecutive_runs(flagged, WELL_TIMELINE, col("idle")).selectExpr(
        WELL,
        "first_period AS start_year",
        "last_period AS end_year",
        "last_period - first_period + 1 AS years",
        """CASE WHEN next_period IS NULL THEN 'open'
                WHEN next_period - 1 = last_period THEN 'resumed'
                ELSE 'gap' END AS ending""",
    )


def build_oil_bridge(well_years: DataFrame, as_of: date) -> DataFrame:
    """Break down each valid year's change in total oil into additive components by ``cause``.

    A well is ``new`` in its first year, ``returned`` after a gap, and ``stopped`` in the first
    year without a filing. Otherwise its oil ``rose``, ``fell`` or was ``steady``.
    Changes in oil from filings with a null well are attributed to ``no_well``.
    """
    year = col(YEAR)
    oil = col(OIL)
    timeline = WELL_TIMELINE
    year_over_year = well_years.filter(is_valid_year(as_of)).withColumns(
        {
            "is_first": timeline.previous(YEAR).isNull(),
            "before": when(timeline.continues(), timeline.previous(OIL)),
            "stops": ~timeline.following(YEAR).eqNullSafe(year + 1)
            & (year < as_of.year),
        }
    )
    previous_oil = col("before")
    cause = (
        when(col("is_first"), "new")
        .when(previous_oil.isNull(), "returned")
        .when(oil > previous_oil, "rose")
        .when(oil < previous_oil, "fell")
        .otherwise("steady")
    )
    contributions = [
        {
            YEAR: year,
            "cause": cause,
            "oil_change_bbl": oil - coalesce(previous_oil, lit(0.0)),
        },
        {
            YEAR: year + 1,
            "cause": when(col("stops"), "stopped"),
            "oil_change_bbl": -oil,
        },
    ]
    return (
        year_over_year.select(WELL, explode_records(contributions))
        .filter("cause IS NOT NULL")
        .groupBy(YEAR, expr(f"if({WELL} IS NULL, 'no_well', cause) AS cause"))
        .agg(count(WELL).alias("wells"), total("oil_change_bbl"))
    )


def build_vintage_curves(well_years: DataFrame) -> DataFrame:
    """Compute mean and median oil by vintage (first producing year) and years since then.

    ``median_retained`` is the median ratio of a well's oil to its first-year oil.
    """
    first_production = expr(
        f"min(CASE WHEN {OIL} > 0 THEN struct({YEAR} AS year, {OIL} AS oil) END)"
    )
    cohort_rows = materialize(
        well_years.filter(HAS_KEY)
        .select(YEAR, OIL, first_production.over(WELL_TIMELINE.whole).alias("first"))
        .filter(f"{YEAR} >= first.year")
        .selectExpr(
            "first.year AS vintage",
            f"try_subtract({YEAR}, first.year) AS age",
            f"{OIL} AS oil_bbl",
            f"{OIL} / first.oil AS retained",
        )
    )
    cohort_keys = ["vintage", "age"]
    measures = ["oil_bbl", "retained"]
    unpivoted = stack_columns(cohort_rows, measures, keep=cohort_keys)
    medians = (
        exact_quantiles(
            unpivoted, [*cohort_keys, "column_name"], "value", {"median": 0.5}
        )
        .groupBy(*cohort_keys)
        .agg(
            *(
                expr(
                    f"max(median) FILTER (WHERE column_name = '{name}') AS median_{name}"
                )
                for name in measures
            )
        )
    )
    means = cohort_rows.groupBy(*cohort_keys).agg(
        count("*").alias("wells"), avg("oil_bbl").alias("mean_oil_bbl")
    )
    return means.join(medians, cohort_keys)


def find_oil_outliers(
    well_years: DataFrame, threshold: float = OUTLIER_SCORE_THRESHOLD
) -> DataFrame:
    """Find outliers among each well's producing years using median absolute deviation (MAD)."""
    producing = well_years.filter(f"{HAS_KEY} AND {OIL} > 0").select(*KEY, OIL)
    scores = series.with_robust_scores(producing, WELL_TIMELINE, OIL, OUTLIER_MIN_YEARS)
    return scores.filter(F.abs("score") > threshold).withColumnsRenamed(
        {"median": "median_oil_bbl", "mad": "mad_bbl"}
    )
