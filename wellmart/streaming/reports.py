"""Streaming queries over the late-report feed, which has unordered, at-least-once delivery.

No watermarks are used: a report or its duplicate can arrive weeks late and must still be handled.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, count_if, expr, struct

from wellmart.filings import (
    COMPANY,
    HAS_KEY,
    KEY,
    MONTHS,
    OIL,
    REPORT_COLUMNS,
    IS_UPSERT,
    STATUS,
    VOLUMES,
    WELL,
    YEAR,
)
from wellmart.functions.dates import SECONDS_PER_DAY, utc_date
from wellmart.functions.numbers import relative_change
from wellmart.operators.joins import join_salted
from wellmart.plans import relations
from wellmart.plans.lookups import STATUS_LOOKUP
from wellmart.plans.staging import build_staging
from wellmart.sources.upsert import UpsertTable
from wellmart.sources.versions import VersionedTable
from wellmart.sources.warehouse import Warehouse
from wellmart.streaming.repeats import first_deliveries
from wellmart.streaming.runner import Stream
from wellmart.streaming.sinks import AppendSink

OIL_JUMP_FACTOR = 2


def build_deduplicated_reports_stream(
    warehouse: Warehouse, reports_df: DataFrame
) -> Stream:
    """Append reports, deduplicated by ``report_id``."""
    return Stream(
        first_deliveries(reports_df, "report_id"),
        AppendSink(warehouse, relations.REPORTS),
    )


def build_well_status_stream(
    warehouse: Warehouse, reports_df: DataFrame, status_codes_df: DataFrame, as_of: date
) -> Stream:
    """Upsert each well's status and company from the last report filed for its latest year."""
    latest_df = (
        build_staging(reports_df, REPORT_COLUMNS)
        .filter(
            f"{IS_UPSERT} AND {HAS_KEY} AND {STATUS} IS NOT NULL AND {YEAR} <= {as_of.year}"
        )
        .groupBy(WELL)
        .agg(
            F.max(struct(YEAR, "filed_at", "report_id", STATUS, COMPANY)).alias(
                "newest"
            )
        )
        .select(WELL, "newest.*")
    )
    enriched_df = STATUS_LOOKUP.describe(latest_df, status_codes_df).select(
        *KEY, "report_id", "filed_at", STATUS, "well_status_desc", COMPANY
    )
    table = VersionedTable(warehouse, relations.LIVE_WELL_STATUS, [WELL])
    return Stream(enriched_df, table, "update")


def build_daily_quality_stream(
    warehouse: Warehouse, reports_df: DataFrame, as_of: date
) -> Stream:
    """Count invalid and late reports per UTC filing date, after deduplication."""
    metric_conditions = {
        "reports": "true",
        "null_keys": f"NOT ({HAS_KEY})",
        "future_years": f"{YEAR} > {as_of.year}",
        "bad_months": f"{MONTHS} NOT BETWEEN 0 AND 12",
        "negative_volumes": f"least({', '.join(VOLUMES)}) < 0",
        "arrived_late": (
            f"unix_micros(received_at) - unix_micros(filed_at) > {SECONDS_PER_DAY * 10**6}"
        ),
    }
    status_expr = """CASE WHEN null_keys + future_years > 0 THEN 'error'
                     WHEN bad_months + negative_volumes > 0 THEN 'warn'
                     ELSE 'pass' END"""
    daily_metrics_df = (
        reports_df.select(
            "report_id",
            utc_date(col("filed_at")).alias("filed_on"),
            *(
                expr(condition).alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
        .transform(first_deliveries, "report_id")
        .groupBy("filed_on")
        .agg(*(count_if(name).alias(name) for name in metric_conditions))
        .withColumn("status", expr(status_expr))
    )
    return Stream(
        daily_metrics_df,
        VersionedTable(warehouse, relations.DAILY_QUALITY, ["filed_on"]),
        "update",
    )


def build_oil_histories(well_years_df: DataFrame) -> DataFrame:
    """Return one row per well, with a ``history`` array of oil volumes by filed year."""
    entry = struct(col(YEAR).alias("prev_year"), col(OIL).alias("prev_oil"))
    return (
        well_years_df.filter(HAS_KEY)
        .groupBy(WELL)
        .agg(collect_list(entry).alias("history"))
    )


def detect_oil_jumps(reports_df: DataFrame, histories_df: DataFrame) -> DataFrame:
    """Return reports with over twice or under half the oil volume of the well's latest prior year.

    The join is salted by report ID to spread hot well keys across tasks. Both sides should be
    materialized so that Spark knows whether one is small enough to broadcast.
    """
    previous_entry = array_max(
        F.filter("history", lambda entry: entry["prev_year"] < col(YEAR))
    )
    return (
        join_salted(reports_df, histories_df, WELL, "report_id")
        .withColumn("previous", previous_entry)
        .select(*reports_df.columns, "previous.*")
        .filter("prev_oil > 0")
        .filter(
            f"{OIL} > prev_oil * {OIL_JUMP_FACTOR} OR {OIL} < prev_oil / {OIL_JUMP_FACTOR}"
        )
        .withColumn("decline_pct", relative_change(col(OIL), col("prev_oil")))
    )


@dataclass(frozen=True)
class _AlertSink(AppendSink):
    histories: UpsertTable

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self.warehouse.write(f"{self.relation}_last_batch", batch_df)
        super().write(
            detect_oil_jumps(stored_df, self.histories.read_near(stored_df)), batch_id
        )


def build_oil_jump_alerts_stream(
    warehouse: Warehouse, reports_df: DataFrame, well_years_df: DataFrame
) -> Stream:
    """Append one alert per report with an oil jump relative to a startup snapshot of well-years.

    Histories are hash-partitioned by well, so a micro-batch reads only its wells' partitions.
    """
    histories = UpsertTable(warehouse, f"{relations.OIL_ALERTS}_histories", (WELL,))
    histories.create(build_oil_histories(well_years_df))
    oil_reports_df = reports_df.filter(
        f"{IS_UPSERT} AND {HAS_KEY} AND {OIL} IS NOT NULL"
    )
    deduplicated_df = first_deliveries(
        oil_reports_df.select("report_id", *KEY, OIL), "report_id"
    )
    return Stream(
        deduplicated_df, _AlertSink(warehouse, relations.OIL_ALERTS, histories)
    )
