"""Incrementally update the published star schema from late reports, without a full rebuild."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wellmart.filings import (
    COMPANY,
    FILING_ORDER,
    HAS_KEY,
    KEY,
    REPORT_COLUMNS,
    IS_RESTATEMENT,
    IS_UPSERT,
    STATUS,
    WELL,
    YEAR,
)
from wellmart.operators.joins import join_null_safe
from wellmart.operators.key_filter import KeyBloomFilter
from wellmart.plans import kpis, relations, star
from wellmart.plans.staging import build_staging
from wellmart.plans.well_years import (
    merge_filings,
    publish_stored_well_years,
    get_well_years_table,
)
from wellmart.session import run_concurrently
from wellmart.sources.scratch import materialize
from wellmart.sources.warehouse import Warehouse

_IS_EFFECTIVE_REPORT = f"report_kind = 'late' OR ({IS_RESTATEMENT})"


def apply_reports(
    staged: DataFrame, reports: DataFrame, stored: bool = False
) -> DataFrame:
    """Apply all reports in filing order and return the filings that remain in effect.

    A correction or withdrawal supersedes all earlier filings for its well-year, so only the
    latest one matters and no replay is needed. Reports are deduplicated by ``report_id``.
    Set ``stored`` if ``staged`` is materialized: only filings that may be superseded are then
    shuffled, and the result is also backed by storage.
    """
    effective_reports = build_staging(
        reports.filter(_IS_EFFECTIVE_REPORT), REPORT_COLUMNS
    )
    restatements = (
        effective_reports.filter(IS_RESTATEMENT)
        .groupBy(*KEY)
        .agg(expr(f"max({FILING_ORDER}) AS reset"))
    )
    restatements = materialize(restatements)
    upserts = (
        effective_reports.filter(IS_UPSERT)
        .dropDuplicates(["report_id"])
        .join(restatements, list(KEY), "left")
        .filter(f"reset IS NULL OR {FILING_ORDER} >= reset")
        .select(staged.columns)
    )

    def apply_changes(filings: DataFrame) -> DataFrame:
        return filings.join(restatements, list(KEY), "left_anti").unionByName(upserts)

    if not stored:
        return apply_changes(staged)
    bloom_filter = KeyBloomFilter(restatements.select(*KEY))
    return materialize(apply_changes(bloom_filter.candidates(staged))).unionByName(
        bloom_filter.others(staged)
    )


class IncrementalStarSchema:
    """Incrementally maintains the well-years, fact table, both dimensions and KPI views.

    Reports are appended to a log. The well-years affected by a batch are then recomputed from
    their filings and logged reports, as are their wells. Nothing depends on an earlier result,
    so batches may arrive in any order and a failed batch can safely be retried.
    The staging view and the lookups must already be published.
    """

    def __init__(self, warehouse: Warehouse, as_of: date | None = None):
        self.warehouse, self.as_of = warehouse, as_of
        self.well_years = get_well_years_table(warehouse)

    def resume(self) -> bool:
        """Return whether reports were applied since the last rebuild; if so, republish the views.

        Without a persistent metastore, views are lost when the publishing application exits.
        """
        report_log = relations.REPORT_LOG
        if (
            has_reports := self.warehouse.exists(report_log)
            and not self.warehouse.read(report_log).isEmpty()
        ):
            self._publish_views()
        return has_reports

    def publish(self) -> None:
        """Clear the report log and run a full rebuild from the staged filings."""
        warehouse = self.warehouse
        warehouse.empty(relations.REPORT_LOG)
        merged = merge_filings(warehouse.read(relations.STAGING), stored=True)
        merged = self.well_years.create(merged, rebalance=False)
        run_concurrently(
            warehouse.spark,
            partial(star.publish_fact, warehouse, merged, by_year=True),
            partial(star.publish_dim_well, warehouse, merged, by_year=True),
            partial(star.publish_dim_year, warehouse, self.as_of, merged),
        )
        self._publish_views()

    def apply(self, reports: DataFrame) -> None:
        """Apply a batch of reports, rewriting only the affected partitions."""
        warehouse = self.warehouse
        reports = reports.filter(_IS_EFFECTIVE_REPORT)
        warehouse.append(relations.REPORT_LOG, reports)
        affected_keys = materialize(build_staging(reports).select(*KEY).distinct())
        bloom_filter = KeyBloomFilter(affected_keys)
        filings, logged_reports = (
            bloom_filter.candidates(warehouse.read(relation))
            for relation in (relations.STAGING, relations.REPORT_LOG)
        )
        merged = merge_filings(apply_reports(filings, logged_reports))
        merged = materialize(join_null_safe(merged, affected_keys, KEY, "left_semi"))
        fact = star.build_fact_production(merged)
        run_concurrently(
            warehouse.spark,
            partial(self.well_years.revise, affected_keys, lambda _: merged),
            partial(
                star.get_fact_table(warehouse).revise,
                affected_keys.filter(HAS_KEY),
                lambda _: fact,
            ),
        )
        current_well_years = self.well_years.read()
        run_concurrently(
            warehouse.spark,
            partial(self._revise_wells, affected_keys, current_well_years),
            partial(star.publish_dim_year, warehouse, self.as_of, current_well_years),
        )

    def overview(self) -> DataFrame:
        """Return the fact rows enriched with columns from the dimensions and KPI views."""
        read = self.warehouse.read
        well_columns = ["first_year", "last_year", "lifetime_oil_bbl", COMPANY]
        well_columns += ["well_status_desc", "well_type_desc"]
        top_wells = broadcast(read(relations.TOP_WELLS).select(*KEY, "oil_rank"))
        status_counts = materialize(read(relations.WELLS_BY_STATUS))
        with_counts = join_null_safe(
            read(relations.WELL_YEARS), status_counts, [YEAR, STATUS]
        )
        idle_wells = read(relations.NON_PRODUCTIVE_WELLS).selectExpr(
            *KEY, "true AS non_productive"
        )
        return (
            read(relations.FACT)
            .join(read(relations.DIM_WELL).select(WELL, *well_columns), WELL)
            .transform(
                _join_partitioned_by_well,
                with_counts.selectExpr(*KEY, "wells AS status_wells"),
                "inner",
            )
            .transform(_join_partitioned_by_well, idle_wells, "left")
            .join(read(relations.DIM_YEAR).select("year_sk", "decade_label"), "year_sk")
            .join(top_wells, list(KEY), "left")
            .fillna(False)
            .select(
                *star.FACT_COLUMNS,
                *well_columns,
                *("decade_label", "oil_rank", "status_wells", "non_productive"),
            )
        )

    def _publish_views(self) -> None:
        publish_stored_well_years(self.warehouse)
        kpis.publish_all(self.warehouse, self.as_of, revised=True)

    def _revise_wells(self, affected_keys: DataFrame, well_years: DataFrame) -> None:
        wells = materialize(affected_keys.select(WELL).dropna().distinct())
        lookups = map(
            self.warehouse.read, (relations.STATUS_CODES, relations.TYPE_CODES)
        )
        dim_rows = star.dim_well(
            KeyBloomFilter(wells).candidates(well_years), *lookups, by_year=True
        )
        star.get_dim_well_table(self.warehouse).revise(
            wells, lambda _: dim_rows.join(wells, WELL, "left_semi")
        )


def _join_partitioned_by_well(rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on well and year, but partition by well only, since each well has few years.

    This avoids reshuffling rows already joined by well. The year uses a range predicate because
    an equality predicate would add it to the shuffle key.
    """
    other = other.withColumnsRenamed({WELL: "_well", YEAR: "_year"})
    join_condition = expr(f"{WELL} = _well AND {YEAR} BETWEEN _year AND _year")
    return rows.join(other, join_condition, how).drop("_well", "_year")
