"""Audits that trace data quality failures back to filings, codes and companies."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
)

from wellmart.filings import (
    ACCEPTED_CODES,
    ATTRIBUTES,
    COMPANY,
    HAS_KEY,
    KEY,
    MEASURES,
    OIL,
    REPORT_KINDS,
    VOLUMES,
    WELL,
    YEAR,
)
from wellmart.functions.numbers import total
from wellmart.operators import checks
from wellmart.operators.duplicates import find_duplicate_rows
from wellmart.operators.reshape import explode_records, stack_columns, union_all
from wellmart.plans import relations, well_years
from wellmart.plans.lookups import CodeLookup
from wellmart.plans.quality import MAX_NULL_SHARE, staging_suite
from wellmart.plans.star import LIFETIME_VOLUMES
from wellmart.sources.scratch import materialize
from wellmart.sources.warehouse import Warehouse


def find_failing_filings(staged: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the filings that fail each row-level staging check, with the filing company."""
    return checks.find_failing_rows(
        staged, staging_suite(as_of).checks, [*KEY, COMPANY, *MEASURES]
    )


def find_unaccepted_codes(
    staged: DataFrame, lookups: Mapping[CodeLookup, DataFrame]
) -> DataFrame:
    """Count filings and wells per unaccepted code, and flag whether the code is in a lookup."""
    accepted = lit(
        [f"{name}={code}" for name, codes in ACCEPTED_CODES.items() for code in codes]
    )
    counts = (
        stack_columns(staged, list(ACCEPTED_CODES), "code", keep=[WELL])
        .filter(~array_contains(accepted, concat_ws("=", "column_name", "code")))
        .groupBy("column_name", "code")
        .agg(count("*").alias("n"), count_distinct(WELL).alias("wells"))
    )
    lookup_codes = _union_lookup_codes(lookups).withColumn("in_lookup", lit(True))
    return counts.join(lookup_codes, ["column_name", "code"], "left").fillna(
        False, "in_lookup"
    )


def find_orphan_codes(
    wells: DataFrame, lookups: Mapping[CodeLookup, DataFrame]
) -> DataFrame:
    """Return wells in the dimension whose status or type code is missing from its lookup."""
    codes = stack_columns(
        wells, [lookup.column for lookup in lookups], "code", keep=[WELL, COMPANY]
    )
    orphans = codes.join(
        _union_lookup_codes(lookups), ["column_name", "code"], "left_anti"
    )
    return orphans.select(WELL, "column_name", "code", COMPANY)


def null_share_breaches(
    staged: DataFrame, threshold: float = MAX_NULL_SHARE
) -> DataFrame:
    """Return the companies and years in which a volume's null ratio exceeds ``threshold``."""
    return checks.compute_null_ratios(staged, VOLUMES, [COMPANY, YEAR]).filter(
        col("null_ratio") > threshold
    )


def find_key_conflicts(raw: DataFrame) -> DataFrame:
    """Classify each duplicated well-year as exact copies, a label conflict or a measure conflict.

    ``copied_oil_bbl`` is the oil that the merge overcounts because of exact duplicates.
    Rows are aggregated by content, then company, then key, so each stage reduces hot-key skew.
    """
    measures = struct(*MEASURES)
    by_content = (
        find_duplicate_rows(raw, KEY)
        .groupBy(*raw.columns)
        .agg(count("*").alias("key_rows"))
    )
    by_company = by_content.groupBy(*KEY, COMPANY).agg(
        total("key_rows"),
        count("*").alias("distinct_rows"),
        F.min(measures).alias("least"),
        F.max(measures).alias("greatest"),
        expr(f"sum({OIL} * key_rows) AS {OIL}"),
        expr(f"sum({OIL} * nullif(key_rows - 1, 0)) AS copied_oil_bbl"),
    )
    conflict = """CASE WHEN sum(distinct_rows) = 1 THEN 'copies'
                       WHEN min(least) = max(greatest) THEN 'labels'
                       ELSE 'measures' END AS conflict"""
    return by_company.groupBy(*KEY).agg(
        total("key_rows"),
        total("distinct_rows"),
        count(COMPANY).alias("companies"),
        expr(conflict),
        total(OIL),
        total("copied_oil_bbl"),
    )


def compare_merge_strategies(staged: DataFrame) -> DataFrame:
    """Count well-years that differ from the default merge, per alternative strategy and attribute.

    A difference counts as ``filled`` if the best filing's value is null, otherwise as ``replaced``.
    """
    duplicates = materialize(
        find_duplicate_rows(staged.filter(HAS_KEY), KEY).drop("key_rows")
    )
    strategies = {
        "first_non_null": well_years.merge_filling_gaps,
        "most_frequent": well_years.merge_by_vote,
    }
    attributes = struct(*ATTRIBUTES)
    alternatives = union_all(
        merge(duplicates).select(
            *KEY, lit(name).alias("policy"), attributes.alias("other")
        )
        for name, merge in strategies.items()
    )
    baseline = well_years.merge_filings(duplicates).select(
        *KEY, attributes.alias("usual")
    )
    differences = explode_records(
        {
            "column_name": name,
            "repeated_well_years": count("*"),
            "filled": expr(f"count(other.{name}) - count(usual.{name})"),
            "replaced": expr(f"count_if(other.{name} != usual.{name})"),
        }
        for name in ATTRIBUTES
    )
    return alternatives.join(baseline, list(KEY)).groupBy("policy").agg(differences)


def audit_report_feed(reports: DataFrame, raw: DataFrame) -> DataFrame:
    """Return duplicate IDs, unknown kinds and unknown wells in the report feed, with counts."""
    feed_checks = [
        checks.unique("report_id"),
        checks.accepted_values("report_kind", REPORT_KINDS),
        checks.relationships(WELL, raw, WELL),
    ]
    return union_all(
        check.violations(reports).select(
            lit(check.name).alias("check_name"),
            lit(check.column).alias("column_name"),
            col(check.column).cast("string").alias("offending_value"),
            "n",
        )
        for check in feed_checks
    )


def reconcile_layers(warehouse: Warehouse) -> DataFrame:
    """Return row and well counts, volume totals and filings dropped for null keys, per layer."""
    staged = warehouse.read(relations.STAGING)
    volume_renames = {lifetime: name for name, lifetime in LIFETIME_VOLUMES.items()}
    layers = {
        "staging": staged,
        "well_years": warehouse.read(relations.WELL_YEARS),
        "dim_well": warehouse.read(relations.DIM_WELL).withColumnsRenamed(
            volume_renames
        ),
        "fact": warehouse.read(relations.FACT),
    }
    totals = union_all(
        df.agg(
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            count_distinct(WELL).alias("wells"),
            *map(total, VOLUMES),
        )
        for layer, df in layers.items()
    )
    key_filters = {"dim_well": f"{WELL} IS NOT NULL", "fact": HAS_KEY}
    dropped_counts = staged.agg(
        explode_records(
            {"layer": layer, "lost_rows": count_if(~expr(predicate))}
            for layer, predicate in key_filters.items()
        )
    )
    return totals.join(dropped_counts, "layer", "left").fillna(0, "lost_rows")


def _union_lookup_codes(lookups: Mapping[CodeLookup, DataFrame]) -> DataFrame:
    return union_all(
        df.select(
            lit(lookup.column).alias("column_name"), col(lookup.code).alias("code")
        )
        for lookup, df in lookups.items()
    )
