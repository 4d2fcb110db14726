"""Streaming queries over filings: continuous ingestion and running well-year totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wellmart.contract import ColumnContract
from wellmart.filings import HAS_KEY, KEY
from wellmart.plans import relations
from wellmart.plans.loading import RecordRouter
from wellmart.plans.well_years import FILING_MERGE_RULE
from wellmart.session import run_concurrently
from wellmart.sources.versions import VersionedTable
from wellmart.sources.warehouse import Warehouse
from wellmart.streaming.runner import Stream
from wellmart.streaming.sinks import AppendSink


class QuarantineSink:
    """Appends cleaned valid records to the raw table and quarantines invalid records unchanged."""

    def __init__(self, warehouse: Warehouse, contract: ColumnContract):
        self.warehouse = warehouse
        self.relation = relations.STREAMED_RAW
        self.router = RecordRouter(contract)
        self.raw = AppendSink(warehouse, relations.STREAMED_RAW)
        self.quarantine = AppendSink(warehouse, relations.STREAMED_QUARANTINE)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = self.router.split(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            partial(self.raw.write, valid_df, batch_id),
            partial(self.quarantine.write, invalid_df, batch_id),
        )

    def read(self) -> DataFrame:
        return self.router.reunite(self.raw.read(), self.quarantine.read())


def build_ingestion_stream(
    warehouse: Warehouse, records_df: DataFrame, contract: ColumnContract
) -> Stream:
    """Build a stream that cleans and routes incoming string-typed records."""
    return Stream(records_df, QuarantineSink(warehouse, contract))


def build_well_years_stream(warehouse: Warehouse, filings_df: DataFrame) -> Stream:
    """Build a stream that maintains aggregated measures per well and year.

    There is no watermark, because a filing for any year can still arrive.
    """
    totals_df = (
        filings_df.filter(HAS_KEY)
        .groupBy(*KEY)
        .agg(*map(expr, FILING_MERGE_RULE.measure_columns))
    )
    return Stream(
        totals_df, VersionedTable(warehouse, relations.LIVE_WELL_YEARS, KEY), "update"
    )
