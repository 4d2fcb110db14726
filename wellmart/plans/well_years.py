"""Merge filings into one row per well and year.

A well-year can have several filings: refilings, or one each from a seller and a buyer. Volumes are
summed across all filings, including exact duplicates, so merging preserves totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from wellmart.filings import (
    ATTRIBUTES,
    COMPANY,
    FIELD,
    FORMATION,
    KEY,
    MEASURES,
    MONTHS,
    VOLUMES,
    WELL,
    WELL_NAME,
    YEAR,
)
from wellmart.operators import merging
from wellmart.plans import descriptions, relations
from wellmart.sources.upsert import UpsertTable
from wellmart.sources.warehouse import Warehouse

RECORDS_AGGREGATED = "records_aggregated"
COLUMNS = (*KEY, *MEASURES, *ATTRIBUTES, RECORDS_AGGREGATED)
SCHEMA = ", ".join(
    [
        f"{WELL} string, {YEAR} bigint, {MONTHS} bigint",
        *(f"{name} double" for name in VOLUMES),
        *(f"{name} string" for name in ATTRIBUTES),
        f"{RECORDS_AGGREGATED} bigint",
    ]
)

# Rank filings by uncapped months, then total volume, then attribute completeness, all descending.
# ``~`` reverses the sort order of integers and, unlike ``-``, cannot overflow.
FILING_MERGE_RULE = merging.MergeRule(
    keys=KEY,
    measures={
        MONTHS: f"least(max(coalesce({MONTHS}, 0)), 12)",
        **{name: f"coalesce(sum({name}), 0D)" for name in VOLUMES},
        RECORDS_AGGREGATED: "count(*)",
    },
    preference=(
        f"{MONTHS} IS NULL",
        f"~{MONTHS}",
        "-(" + " + ".join(f"coalesce({name}, 0D)" for name in VOLUMES) + ")",
        *(f"{name} IS NULL" for name in (WELL_NAME, COMPANY, FIELD, FORMATION)),
    ),
    attributes=ATTRIBUTES,
)

# Row-level equivalents of the ``FILING_MERGE_RULE`` measures, for well-years with one filing.
_SINGLE_FILING_EXPRS = {
    MONTHS: f"least(coalesce({MONTHS}, 0), 12)",
    **{name: f"coalesce(0D + {name}, 0D)" for name in VOLUMES},
    RECORDS_AGGREGATED: "1L",
}

# ``merge_filling_gaps`` and ``merge_by_vote`` also clamp negative months to 0.
_BOUNDED_MERGE_RULE = replace(
    FILING_MERGE_RULE,
    measures={
        **FILING_MERGE_RULE.measures,
        MONTHS: f"greatest({FILING_MERGE_RULE.measures[MONTHS]}, 0)",
    },
)


def merge_filings(
    staged: DataFrame, needing: Sequence[str] = ATTRIBUTES, stored: bool = False
) -> DataFrame:
    """Merge filings into one row per well and year, using the top-ranked filing's attributes.

    List only the required attributes in ``needing`` to reduce shuffle size. Set ``stored`` if the
    input is materialized and cheap to rescan, so that only rows with duplicate keys are shuffled.
    """
    rule = FILING_MERGE_RULE.needing(needing)
    if stored:
        return select_well_year_columns(
            merging.merge_sparse_duplicates(staged, rule, _SINGLE_FILING_EXPRS)
        )
    return select_well_year_columns(merging.merge_best_row(staged, rule))


def merge_filling_gaps(staged: DataFrame) -> DataFrame:
    """Merge like ``merge_filings``, taking each attribute's first non-null value in rank order."""
    return select_well_year_columns(
        merging.merge_first_non_null(staged, _BOUNDED_MERGE_RULE)
    )


def merge_by_vote(staged: DataFrame) -> DataFrame:
    """Merge like ``merge_filings``, taking each attribute's mode and breaking ties by months."""
    return select_well_year_columns(
        merging.merge_most_frequent(staged, _BOUNDED_MERGE_RULE, weight=MONTHS)
    )


def select_well_year_columns(df: DataFrame) -> DataFrame:
    """Select the well-year columns present in ``df``, in their published order."""
    return df.selectExpr(*(name for name in COLUMNS if name in df.columns))


def publish_well_years(warehouse: Warehouse) -> DataFrame:
    """Publish ``merge_filings`` as a view over the staging view."""
    merge_query = merging.merge_best_row_query("{staging}", FILING_MERGE_RULE)
    query = f"SELECT {', '.join(COLUMNS)} FROM ({merge_query})"
    return warehouse.publish_view(
        relations.WELL_YEARS, query, descriptions.WELL_YEARS, staging=relations.STAGING
    )


def get_well_years_table(warehouse: Warehouse) -> UpsertTable:
    """Return the table backing the well-year view once reports make it diverge from raw data."""
    return UpsertTable(warehouse, relations.REVISED_WELL_YEARS, KEY, partition_by=YEAR)


def publish_stored_well_years(warehouse: Warehouse) -> DataFrame:
    """Publish the well-year view over ``get_well_years_table`` so it reflects later revisions."""
    query = f"SELECT {', '.join(COLUMNS)} FROM {{stored}}"
    return warehouse.publish_view(
        relations.WELL_YEARS,
        query,
        descriptions.WELL_YEARS,
        stored=relations.REVISED_WELL_YEARS,
    )
