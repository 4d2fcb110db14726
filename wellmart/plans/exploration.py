"""Exploratory analysis of merged well-years: statistics, distributions, totals and CSV exports."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct, xxhash64

from wellmart.filings import (
    ATTRIBUTES,
    HAS_KEY,
    KEY,
    MEASURES,
    OIL,
    VOLUMES,
    WELL,
    YEAR,
)
from wellmart.functions.dates import first_day
from wellmart.functions.numbers import total
from wellmart.operators import series, summaries
from wellmart.operators.cleaning import lowercase_columns
from wellmart.operators.key_filter import KeyBloomFilter
from wellmart.operators.ranking import top_n_rows
from wellmart.operators.reshape import union_all
from wellmart.plans import relations
from wellmart.plans.well_years import COLUMNS, RECORDS_AGGREGATED, SCHEMA
from wellmart.session import QUERY_ERRORS, run_concurrently
from wellmart.sources.csv_export import (
    read_csv_export,
    write_csv_file,
    write_csv_folder,
)
from wellmart.sources.scratch import materialize
from wellmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SNAPSHOT = "merge_well_years"
TOP_WELLS = 20
# Floating-point sums of the same filings can differ by this much depending on summation order.
NUMERIC_TOLERANCE = 1e-6


def describe_numbers(well_years: DataFrame) -> DataFrame:
    """Return count, mean, spread, min, max and quartiles of the year, measures and filing count."""
    return summaries.describe_numeric(well_years, [YEAR, *MEASURES, RECORDS_AGGREGATED])


def describe_texts(well_years: DataFrame) -> DataFrame:
    """Return the count, distinct count and mode of the well number and each attribute."""
    return summaries.describe_text(well_years, [WELL, *ATTRIBUTES])


def measure_histograms(well_years: DataFrame) -> DataFrame:
    """Compute histograms of months, oil, gas and water, each with 50 equal-width bins."""
    return summaries.histogram(well_years, MEASURES)


def yearly_totals(filings: DataFrame) -> DataFrame:
    """Sum volumes per year. Accepts staged or merged filings, since merging preserves totals."""
    return summaries.totals_by(filings, [YEAR], VOLUMES)


def yearly_oil_series(filings: DataFrame) -> DataFrame:
    """Return yearly oil as ``ds`` (1 January) and ``y``, the schema forecasting tools expect."""
    totals = yearly_totals(filings).select(first_day(col(YEAR)), OIL).toDF("ds", "y")
    return totals.filter("ds IS NOT NULL")


def top_wells(filings: DataFrame, count: int = TOP_WELLS) -> DataFrame:
    """Return the top ``count`` wells by lifetime oil, from staged or merged filings."""
    lifetime_oil = summaries.totals_by(filings, [WELL], [OIL])
    return top_n_rows(lifetime_oil, [desc(OIL), WELL], count, "oil_rank")


def compute_oil_changes(well_years: DataFrame) -> DataFrame:
    """Compute each well's change in oil from its previous filed year. Declines are negative."""
    oil = well_years.filter(HAS_KEY).select(*KEY, OIL)
    changes = series.with_period_change(oil, series.Timeline((WELL,), YEAR), OIL)
    return changes.toDF(
        *KEY, OIL, "prev_year", "prev_oil", "decline_pct", "decline_clipped"
    )


def oil_change_histogram(well_years: DataFrame) -> DataFrame:
    """Bin yearly oil changes into 50 equal-width bins, clipped so outliers do not dominate."""
    return summaries.histogram(
        compute_oil_changes(well_years), ["decline_clipped"]
    ).drop("column_name")


@dataclass(frozen=True)
class Loaded:
    """A point-in-time copy of the merged well-years and the source it was read from."""

    rows: DataFrame
    source: Literal["mart", "snapshot"]


def load_well_years(
    warehouse: Warehouse, relation: str = relations.WELL_YEARS
) -> Loaded:
    """Read the mart and save a CSV snapshot, falling back to the last snapshot if the read fails.

    The mart is materialized before the snapshot is overwritten, so a failed read leaves it intact.
    """
    snapshot_path = warehouse.export_path(SNAPSHOT)
    try:
        df = materialize(
            lowercase_columns(warehouse.read(relation)).selectExpr(*COLUMNS)
        )
    except (LookupError, *QUERY_ERRORS) as error:
        log.warning(
            "Using the snapshot %s, as the mart cannot be read: %s",
            snapshot_path,
            error,
        )
        return Loaded(read_snapshot(warehouse), "snapshot")
    write_csv_folder(df, snapshot_path)
    log.info("Read %s and saved its snapshot to %s", relation, snapshot_path)
    return Loaded(df, "mart")


def read_snapshot(warehouse: Warehouse) -> DataFrame:
    """Read the last saved well-year snapshot without accessing the mart or overwriting anything."""
    return read_csv_export(warehouse.spark, warehouse.export_path(SNAPSHOT), SCHEMA)


def diff_against_snapshot(snapshot: DataFrame, mart: DataFrame) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` well-years, with the columns that changed.

    CSV cannot distinguish empty strings from nulls, so they compare equal and rows with an empty
    well number are excluded. Both inputs are scanned twice: first to find changed keys by row
    hash, then to fetch the candidate rows. Only those are shuffled and compared column by column.
    """
    snapshot, mart = (
        df.filter(f"{HAS_KEY} AND {WELL} != ''").withColumn("key_hash", xxhash64(*KEY))
        for df in (snapshot, mart)
    )
    hashes = _row_hashes(snapshot, -1).union(_row_hashes(mart, 1))
    net_counts = hashes.groupBy("key_hash", "row_hash").agg(total("sign"))
    changed_keys = KeyBloomFilter(net_counts.filter("sign != 0").select("key_hash"))

    def select_candidates(df: DataFrame, alias: str) -> DataFrame:
        return changed_keys.candidates(df).select(
            *KEY, struct(*COLUMNS[len(KEY) :]).alias(alias)
        )

    def build_diff_predicate(name: str) -> str:
        old, new = f"old.{name}", f"new.{name}"
        if name in ATTRIBUTES:
            return f"coalesce({old}, '') != coalesce({new}, '')"
        return f"{old} != {new} AND abs(double({old}) - {new}) > {NUMERIC_TOLERANCE}"

    changed_names = ", ".join(
        f"if({build_diff_predicate(name)}, '{name}', NULL)"
        for name in COLUMNS[len(KEY) :]
    )
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        select_candidates(snapshot, "old")
        .join(select_candidates(mart, "new"), list(KEY), "full")
        .withColumn("change", expr(change_type))
        .selectExpr(
            *KEY,
            "change",
            f"if(change = 'changed', concat_ws(',', {changed_names}), NULL) AS changed_columns",
            f"old.{OIL} AS old_oil_bbl",
            f"new.{OIL} AS new_oil_bbl",
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )


def _row_hashes(well_years: DataFrame, sign: int) -> DataFrame:
    """Hash rows, flagging null numbers and coalescing null strings as ``xxhash64`` skips nulls."""
    numeric_exprs = (
        f"{name} IS NULL, {name}" for name in (*MEASURES, RECORDS_AGGREGATED)
    )
    string_exprs = (f"coalesce({name}, '')" for name in ATTRIBUTES)
    row_hash = f"xxhash64({', '.join([*KEY, *numeric_exprs, *string_exprs])})"
    return well_years.selectExpr(
        "key_hash", f"{row_hash} AS row_hash", f"{sign} AS sign"
    )


@dataclass(frozen=True)
class SummarySpec:
    """The compute function, sort order and control total column of a small summary export."""

    compute: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...]
    control: str


SUMMARIES = {
    "describe_numeric_columns": SummarySpec(
        describe_numbers, ("column_name",), "non_null"
    ),
    "describe_text_columns": SummarySpec(describe_texts, ("column_name",), "non_null"),
    "column_missingness": SummarySpec(summaries.missingness, ("place",), "null_ratio"),
    "measure_histograms": SummarySpec(measure_histograms, ("column_name", "bin"), "n"),
    "yearly_totals": SummarySpec(yearly_totals, (YEAR,), OIL),
    "top_wells_lifetime_oil": SummarySpec(top_wells, ("oil_rank",), OIL),
    "oil_change_histogram": SummarySpec(oil_change_histogram, ("bin",), "n"),
    "yearly_oil_series": SummarySpec(yearly_oil_series, ("ds",), "y"),
}


def export_summary(warehouse: Warehouse, name: str, well_years: DataFrame) -> DataFrame:
    """Export one of ``SUMMARIES`` to ``<name>.csv`` and return the rows read back from the file."""
    spec = SUMMARIES[name]
    summary_df = spec.compute(well_years)
    path = warehouse.export_path(f"{name}.csv")
    write_csv_file(summary_df.repartition(1).sortWithinPartitions(*spec.order), path)
    return read_csv_export(warehouse.spark, path, summary_df.schema)


def export_exploration(warehouse: Warehouse, offline: bool = False) -> DataFrame:
    """Export the snapshot and all summaries from one consistent version of the data.

    Returns each artifact's row count and control total, both read back from its CSV.
    ``offline`` summarises the existing snapshot even if the mart is available.
    """
    spark = warehouse.spark
    well_years = (
        read_snapshot(warehouse) if offline else load_well_years(warehouse).rows
    )
    summary_dfs = run_concurrently(
        spark,
        *(partial(export_summary, warehouse, name, well_years) for name in SUMMARIES),
    )
    control_totals = [
        read_snapshot(warehouse).agg(*_control_total_columns(SNAPSHOT, OIL))
    ]
    for (name, spec), summary_df in zip(SUMMARIES.items(), summary_dfs, strict=True):
        control_totals.append(
            summary_df.agg(*_control_total_columns(name, spec.control))
        )
    return union_all(control_totals)


def _control_total_columns(artifact: str, control_column: str) -> list[Column]:
    return [
        lit(artifact).alias("artifact"),
        F.count("*").alias("row_count"),
        total(control_column).cast("double").alias("control_total"),
    ]
