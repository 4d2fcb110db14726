"""Apply late-arriving reports to the marts incrementally, without a full rebuild.

A ``late`` report adds a filing, a ``correction`` restates a whole well-year and a ``withdrawal``
deletes one. Out-of-order and duplicate delivery do not affect the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    lead,
    lit,
    min_by,
    struct,
    trunc,
)

from wellmart.filings import (
    COMPANY,
    COUNTY,
    FILING_ORDER,
    HAS_KEY,
    KEY,
    MEASURES,
    MONTHS,
    OIL,
    REPORT_COLUMNS,
    IS_RESTATEMENT,
    IS_UPSERT,
    STATUS,
    VOLUMES,
    WELL,
    YEAR,
)
from wellmart.functions.dates import utc_date
from wellmart.functions.numbers import total
from wellmart.functions.text import surrogate_key
from wellmart.operators import merging
from wellmart.operators.joins import join_null_safe
from wellmart.plans import relations, star
from wellmart.plans.lookups import STATUS_LOOKUP, TYPE_LOOKUP
from wellmart.plans.staging import build_staging
from wellmart.plans.well_years import (
    FILING_MERGE_RULE,
    RECORDS_AGGREGATED,
    select_well_year_columns,
)
from wellmart.sources.scratch import materialize
from wellmart.sources.versions import BATCH_ID, VersionedTable
from wellmart.sources.warehouse import Warehouse

_FILING_ORDER_TYPE = "struct<filed_at: timestamp, report_id: bigint>"


class FactCorrectionApplier:
    """Applies corrections and withdrawals to the published fact table, and thus to its views.

    A ledger records every applied report, so an older report arriving in a later batch cannot
    override a newer one, even if the newer one deleted the row. Dimensions are not updated; use
    ``increments.IncrementalStarSchema`` to update them as well.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = star.get_fact_table(warehouse)

    def create(self, well_years: DataFrame) -> None:
        """Rebuild the fact table from merged filings and clear the ledger."""
        star.publish_fact(self.warehouse, well_years)

    def apply(self, reports: DataFrame) -> None:
        """Apply the most recently filed correction or withdrawal for each well-year.

        Only the affected year partitions are rewritten.
        """
        fields = ", ".join(
            [f"{FILING_ORDER} AS filed", "report_kind", *MEASURES, COUNTY]
        )
        latest = (
            build_staging(reports.filter(IS_RESTATEMENT), REPORT_COLUMNS)
            .groupBy(*KEY)
            .agg(expr(f"max(struct({fields})) AS winner"))
            .selectExpr(
                *KEY,
                f"least(coalesce(winner.{MONTHS}, 0), 12) AS {MONTHS}",
                *(f"coalesce(winner.{name}, 0D) AS {name}" for name in VOLUMES),
                f"winner.{COUNTY}",
                "winner.filed",
                "winner.report_kind",
            )
        )
        applied = self._ledger()
        is_superseded = [
            *(applied[k] == latest[k] for k in KEY),
            applied.filed >= latest.filed,
        ]
        latest = materialize(latest.join(applied, is_superseded, "left_anti"))
        corrected_facts = star.build_fact_production(
            latest.filter("report_kind = 'correction'")
        )
        self.table.revise(latest, lambda _: corrected_facts)
        self.warehouse.append(relations.APPLIED_REPORTS, latest.select(*KEY, "filed"))

    def read(self) -> DataFrame:
        """Return the fact measures with the ``report_id`` that set them (null if uncorrected)."""
        report_ids = (
            self._ledger()
            .groupBy(*KEY)
            .agg(F.max("filed")["report_id"].alias("report_id"))
        )
        return (
            self.table.read()
            .select(*KEY, *MEASURES)
            .join(report_ids, list(KEY), "left")
        )

    def _ledger(self) -> DataFrame:
        schema = f"{WELL} string, {YEAR} bigint, filed {_FILING_ORDER_TYPE}"
        return _read_ledger(self.warehouse, relations.APPLIED_REPORTS, schema)


class StoredWellYears:
    """A well-year table that is updated incrementally with batches of late filings.

    Each row stores the sort key of its top-ranked filing, so a late filing is ranked as in a full
    rebuild without rereading earlier filings. A ledger records each batch's report IDs, which count
    as merged only once that batch is committed to the table.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = VersionedTable(warehouse, relations.STORED_WELL_YEARS, KEY)

    def create(self, staged: DataFrame) -> None:
        """Rebuild the table from staged filings, discarding previously merged reports."""
        self.table.create(merging.merge_ranked(staged, FILING_MERGE_RULE))

    def add(self, reports: DataFrame) -> None:
        """Merge unprocessed late filings into the table, writing only the affected well-years."""
        batch_id = self.table.last_batch() + 1
        late_filings = build_staging(
            reports.filter("report_kind = 'late'"), keep=["report_id"]
        )
        new_filings = late_filings.dropDuplicates(["report_id"])
        if batch_id > 1:
            ledger = self.warehouse.read(relations.MERGED_REPORTS)
            new_filings = new_filings.join(
                ledger.filter(col(BATCH_ID) < batch_id), "report_id", "left_anti"
            )
        new_filings = materialize(new_filings)
        self.warehouse.write_partition(
            relations.MERGED_REPORTS,
            new_filings.select("report_id"),
            BATCH_ID,
            batch_id,
        )
        incoming = materialize(merging.merge_ranked(new_filings, FILING_MERGE_RULE))
        existing = join_null_safe(
            self.table.read(), incoming.select(*KEY), KEY, "left_semi"
        )
        self.table.write(self._fold(existing, incoming), batch_id)

    def read(self) -> DataFrame:
        """Return the stored rows with the schema of the well-year view."""
        return select_well_year_columns(
            self.table.read().selectExpr(*FILING_MERGE_RULE.outputs)
        )

    @staticmethod
    def _fold(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            existing.unionByName(incoming)
            .groupBy(*KEY)
            .agg(
                F.max(MONTHS).alias(MONTHS),
                *map(total, [*VOLUMES, RECORDS_AGGREGATED]),
                F.min("best").alias("best"),
            )
        )


class WellDimensionUpdater:
    """Upserts the latest reported company and status into the published well dimension.

    For each batch and well, a ledger records the latest filed values and the dimension's previous
    values. It is written first and is the source of truth, so batches can be replayed or arrive out
    of order. Inserted wells have no years or production until a dimension rebuild includes them.
    """

    TRACKED = (COMPANY, STATUS)

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = star.get_dim_well_table(warehouse)

    def apply(self, reports: DataFrame) -> None:
        """Update company and status to their latest non-null filed values, and insert new wells."""
        staged = build_staging(reports, REPORT_COLUMNS).filter(
            f"{IS_UPSERT} AND {WELL} IS NOT NULL"
        )
        latest_exprs = (
            f"""max(struct({FILING_ORDER} AS filed, {name} AS value))
                FILTER (WHERE {name} IS NOT NULL) AS new_{name}"""
            for name in self.TRACKED
        )
        current_values = self.table.read().select(
            WELL, struct(*self.TRACKED).alias("held")
        )
        entries = (
            staged.groupBy(WELL)
            .agg(*map(expr, latest_exprs))
            .join(current_values, WELL, "left")
        )
        entries = materialize(
            entries.selectExpr("*", f"{self._ledger().count()}L AS entry")
        )
        self.warehouse.append(relations.REPORTED_WELLS, entries)
        updates = self._per_well().join(entries, WELL, "left_semi")
        self.table.revise(
            entries, lambda existing: self._overwritten(existing, updates)
        )

    def read(self) -> DataFrame:
        """Return each well's company, status and change type (inserted, updated or unchanged)."""
        change_expr = f"""CASE WHEN reported IS NULL OR start = struct({", ".join(self.TRACKED)})
                          THEN 'unchanged' WHEN start IS NULL THEN 'inserted' ELSE 'updated' END"""
        wells = self.table.read().join(self._per_well(), WELL, "left")
        return wells.selectExpr(
            "well_sk",
            WELL,
            *self.TRACKED,
            "well_status_desc",
            f"{change_expr} AS change",
        )

    def _ledger(self) -> DataFrame:
        new_fields = (
            f"new_{name} struct<filed: {_FILING_ORDER_TYPE}, value: string>"
            for name in self.TRACKED
        )
        old_fields = ", ".join(f"{name}: string" for name in self.TRACKED)
        schema = f"{WELL} string, {', '.join(new_fields)}, held struct<{old_fields}>, entry bigint"
        return _read_ledger(self.warehouse, relations.REPORTED_WELLS, schema)

    def _per_well(self) -> DataFrame:
        latest = (F.max(f"new_{name}").alias(f"new_{name}") for name in self.TRACKED)
        initial = min_by("held", "entry").alias("start")
        return (
            self._ledger()
            .groupBy(WELL)
            .agg(*latest, initial, lit(True).alias("reported"))
        )

    def _overwritten(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        updated_columns = {
            name: coalesce(f"new_{name}.value", name) for name in self.TRACKED
        }
        wells = (
            existing.join(updates, WELL, "right")
            .withColumns({**updated_columns, "well_sk": surrogate_key(col(WELL))})
            .fillna(0.0, list(star.LIFETIME_VOLUMES.values()))
            .fillna(TYPE_LOOKUP.unknown, ["well_type_desc"])
        )
        return STATUS_LOOKUP.describe(
            wells, self.warehouse.read(STATUS_LOOKUP.relation)
        )


def _read_ledger(warehouse: Warehouse, relation: str, schema: str) -> DataFrame:
    """Read a ledger table, or return an empty DataFrame if it does not exist yet."""
    if warehouse.exists(relation):
        return warehouse.read(relation)
    return warehouse.spark.createDataFrame([], schema).limit(0)


def compute_restated_totals(well_years: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute annual oil totals as of the end of each month in which a report was received.

    To avoid replaying reports month by month, each version of a well-year gets a validity interval.
    Versions are aggregated per interval, and only those aggregates are exploded into months.
    """
    dated_reports = reports.withColumn(
        "since", trunc(utc_date(col("received_at")), "month")
    )
    # One value per calendar month, so the set stays small.
    all_months = dated_reports.agg(collect_set("since")).scalar()
    latest_per_month = (
        dated_reports.filter(IS_RESTATEMENT)
        .groupBy(*KEY, "since")
        .agg(expr(f"max(struct(filed_at, report_id, report_kind, {OIL})) AS report"))
    )
    baseline = well_years.filter(HAS_KEY).select(*KEY, OIL)
    window = Window.partitionBy(*KEY).orderBy("since")
    interval_totals = (
        baseline.unionByName(latest_per_month, allowMissingColumns=True)
        .withColumns(
            {
                "winner": F.max("report").over(window),
                "until": lead("since").over(window),
            }
        )
        .filter("winner.report_kind IS DISTINCT FROM 'withdrawal'")
        .groupBy(YEAR, "since", "until")
        .agg(
            count("*").alias("wells"),
            expr(f"sum(if(winner IS NULL, {OIL}, winner.{OIL})) AS {OIL}"),
            count("winner").alias("corrected_wells"),
        )
    )
    return (
        interval_totals.withColumn("months", all_months)
        .withColumn("as_of_month", explode_outer("months"))
        .filter("as_of_month >= coalesce(since, as_of_month)")
        .filter("until IS NULL OR as_of_month < until")
        .groupBy("as_of_month", YEAR)
        .agg(*map(total, ["wells", OIL, "corrected_wells"]))
    )
