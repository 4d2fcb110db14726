"""Streams resume after a failure without losing or duplicating data."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from tests.support import (
    AS_OF,
    arrow_table,
    assert_same_rows,
    make_filing,
    local_path,
    report,
    run_job,
    run_sql,
    stopping,
    sorted_tuples,
)
from wellmart.filings import OIL
from wellmart.jobs import inputs, sql
from wellmart.jobs.catalogue import all_jobs
from wellmart.plans import relations
from wellmart.sources.warehouse import Warehouse
from wellmart.streaming import filings, reports
from wellmart.streaming.runner import read_parquet_stream

STREAMING_JOBS = [name for name in all_jobs() if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_resumes_after_failure_between_write_and_commit(
    spark, warehouse, awkward_dir, name
):
    # A partition is registered after its files are written, so this batch is written but not committed.
    with stopping(Warehouse, "_declare_partitioned", after_calls=2):
        run_job(spark, name, awkward_dir, warehouse)
    commit_files = list(local_path(warehouse.root).glob("streams/*/commits/[0-9]*"))
    assert 0 < len(commit_files) < 3

    restarted = Warehouse(spark, warehouse.root, f"later_{warehouse.prefix}")
    result = run_job(spark, name, awkward_dir, restarted)
    assert_same_rows(result, run_sql(awkward_dir, sql.build_statement(name)))


def test_stream_deduplicates_reports_across_runs(spark, warehouse, tmp_path):
    schema = inputs.SCHEMAS[inputs.REPORTS_TABLE]
    source_dir = tmp_path / "feed"
    source_dir.mkdir()

    def ingest_reports(name: str, *report_ids: int) -> list[tuple]:
        rows = [
            report(report_id, "late", "2025-03-01", make_filing("w", 2024))
            for report_id in report_ids
        ]
        pq.write_table(arrow_table(schema, rows), source_dir / f"{name}.parquet")
        stream_df = read_parquet_stream(
            spark, str(source_dir), schema, files_per_batch=10
        )
        reports.build_daily_quality_stream(
            warehouse, stream_df, AS_OF
        ).start().awaitTermination()
        return sorted_tuples(warehouse.read(relations.DAILY_QUALITY), "reports")

    assert ingest_reports("first", *[1] * 25_000, 2) == [(2,)]
    assert ingest_reports("second", 2, 3) == [(3,)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_multi_file_table_is_replayed_in_place(spark, warehouse, awkward_dir, tmp_path):
    raw_df = inputs.read_table(spark, awkward_dir, inputs.RAW_TABLE)
    raw_df.repartition(7).write.parquet(
        inputs.table_path(str(tmp_path), inputs.RAW_TABLE)
    )
    merged_df = run_job(spark, "stream_merge_well_years", str(tmp_path), warehouse)
    assert_same_rows(
        merged_df, run_sql(awkward_dir, sql.build_statement("stream_merge_well_years"))
    )
    assert not (local_path(warehouse.root) / "streams" / "landing").exists()


def test_streams_with_same_source_can_share_a_warehouse(spark, warehouse, awkward_dir):
    for name in ("stream_daily_quality", "stream_drop_resent_reports"):
        result = run_job(spark, name, awkward_dir, warehouse)
        assert_same_rows(result, run_sql(awkward_dir, sql.build_statement(name)))


def test_running_stream_ingests_files_regardless_of_modification_time(
    spark, warehouse, tmp_path
):
    schema = inputs.SCHEMAS[inputs.RAW_TABLE]
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    stream = filings.build_well_years_stream(
        warehouse, read_parquet_stream(spark, str(source_dir), schema, 10)
    )
    query = stream.start("200 milliseconds")
    try:
        for count, days_old in enumerate([0, 400], start=1):
            # The leading dot hides the file from Spark until it is fully written.
            hidden_path = source_dir / ".arriving"
            pq.write_table(
                arrow_table(schema, [make_filing("w", 2001, oil=2.0)]), hidden_path
            )
            os.utime(hidden_path, (0, time.time() - days_old * 86_400))
            hidden_path.rename(source_dir / f"{count}.parquet")
            query.processAllAvailable()
            assert sorted_tuples(warehouse.read(relations.LIVE_WELL_YEARS), OIL) == [
                (2.0 * count,)
            ]
    finally:
        query.stop()
