"""Tests for physical plan properties that determine performance on a large cluster."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from tests.support import plan_text, run_job
from wellmart.filings import YEAR


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("stage_annual_production", 1, 0),
        ("csv_header_drift", 1, 0),
        ("scan_csv_as_text", 1, 1),
        ("merge_well_years", 1, 1),
        ("yearly_totals", 1, 1),
        ("top_wells_lifetime_oil", 1, 1),
        ("null_share_breaches", 1, 1),
        ("cleaning_loss_audit", 1, 1),
        ("approx_column_cardinality", 1, 1),
        ("oil_change_per_well", 1, 2),
        ("well_idle_spells", 1, 2),
        ("well_dense_series", 1, 2),
        ("oil_outlier_years", 1, 2),
        ("well_latest_attributes", 1, 2),
        ("star_production_cube", 2, 4),
    ],
)
def test_jobs_have_expected_scan_and_shuffle_counts(
    spark, sample_dir, name, scans, shuffles
):
    plan = plan_text(run_job(spark, name, sample_dir))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (scans, shuffles)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_filings_are_partially_aggregated_before_shuffle(spark, sample_dir):
    plan = plan_text(run_job(spark, "merge_well_years", sample_dir))
    assert plan.index("partial_min(struct") < plan.index("hashpartitioning")
    assert count_plan_nodes(plan, "Window") == 0


def test_scan_prunes_columns_and_pushes_down_year_filter(spark, sample_dir):
    plan = plan_text(run_job(spark, "well_dense_series", sample_dir))
    assert (
        "struct<api_well_number:string,oil_produced_bbl:double,reporting_year:bigint>"
        in plan
    )
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(reporting_year,2024\)", plan)


def test_top_wells_applies_limit_before_shuffle_and_prunes_year_partitions(
    spark, sample_dir
):
    plan = plan_text(
        run_job(spark, "kpi_top_wells_by_oil", sample_dir).filter(f"{YEAR} = 2010")
    )
    assert re.search(r"row_number\(\), 10, Partial", plan)
    assert re.search(r"PartitionFilters: .*\(reporting_year#\w+ = 2010\)", plan)


def executed_plans(spark, job_name: str, data_dir: str) -> list[str]:
    """Run a job and return the plan of each DataFrame it writes, followed by the plan of its result."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget

    def capture_plan_on_write(df):
        plans.append(plan_text(df))
        return get_writer(df)

    with patch.object(df_class, "write", property(capture_plan_on_write)):
        result_df = run_job(spark, job_name, data_dir)
    return [*plans, plan_text(result_df)]


@pytest.mark.parametrize("name", ["mart_check_report", "full_refresh"])
def test_well_years_are_merged_once_per_run(spark, awkward_dir, name):
    plans = executed_plans(spark, name, awkward_dir)
    assert (
        sum("partial_max(coalesce(months_in_production" in plan for plan in plans) == 1
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("merge_by_most_frequent", 2),
        ("merge_by_first_non_null", 2),
        ("staging_check_report", 1),
    ],
)
def test_raw_table_has_no_redundant_scans(spark, sample_dir, name, scans):
    plans = "\n".join(executed_plans(spark, name, sample_dir))
    assert (
        len(re.findall(r"^Location: .*annual_production", plans, re.MULTILINE)) == scans
    )


@pytest.mark.parametrize("name", ["stage_annual_production", "merge_well_years"])
def test_year_filter_on_view_is_pushed_down_to_scan(spark, sample_dir, name):
    plan = plan_text(run_job(spark, name, sample_dir).filter(f"{YEAR} = 2010"))
    assert re.search(r"PushedFilters: .*EqualTo\(reporting_year,2010\)", plan)
