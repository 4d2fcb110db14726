"""Tests for all jobs on sample, edge-case and empty tables, against reference SQL if available."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_job, run_sql
from wellmart.jobs import sql
from wellmart.jobs.catalogue import all_jobs, get_job_summary

JOBS = all_jobs()
SQL_JOBS = [name for name in JOBS if name in sql.statement_names()]
NON_SQL_JOBS = [name for name in JOBS if name not in SQL_JOBS]
COLUMN_METADATA_JOBS = (
    "approx_column_cardinality",
    "catalog_statistics",
    "publish_data_dictionary",
)


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected case. Planning dominates small jobs, so run them concurrently."""

    def collect_result(name: str, data_dir: str):
        return run_job(spark, name, data_dir).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, tables): pool.submit(
            collect_result, name, request.getfixturevalue(tables)
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), sql.build_statement(name))
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_reference_sql_returns_rows_for_at_least_one_dataset(
    name, awkward_dir, sample_dir
):
    query = sql.build_statement(name)
    assert run_sql(awkward_dir, query).num_rows or run_sql(sample_dir, query).num_rows


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", NON_SQL_JOBS)
def test_non_sql_job_returns_rows_only_for_non_empty_input_or_metadata(
    results, name, tables
):
    has_rows = results[name, tables].result().num_rows > 0
    assert has_rows == (tables == "awkward_dir" or name in COLUMN_METADATA_JOBS)


def test_every_job_summary_ends_with_period():
    assert all(get_job_summary(job).endswith(".") for job in JOBS.values())
