"""Diffing the mart against its snapshot shuffles only the well-years that changed."""

from __future__ import annotations

from tests.support import (
    assert_same_rows,
    make_filing,
    make_df,
    count_shuffled_rows,
    sorted_tuples,
)
from wellmart.filings import GAS, WELL
from wellmart.jobs import inputs
from wellmart.plans.exploration import diff_against_snapshot
from wellmart.plans.increments import apply_reports
from wellmart.plans.well_years import SCHEMA


def test_diff_detects_all_changes_without_shuffling_unchanged_rows(spark):
    unchanged = [make_filing(str(i), 2020, i) for i in range(2000)]
    pairs = [
        (
            make_filing("moved text", 2020, county="x"),
            make_filing("moved text", 2020, town="x"),
        ),
        (
            make_filing("moved numbers", 2020, gas=5, water=7),
            make_filing("moved numbers", 2020, 5, gas=7),
        ),
        (
            make_filing("rounded", 2020, 1.0),
            make_filing("rounded", 2020, 1.0000001, town=""),
        ),
        (make_filing("refiled", 2020), make_filing("refiled", 2021)),
    ]
    changes = diff_against_snapshot(
        *(make_df(spark, SCHEMA, [*unchanged, *side]) for side in zip(*pairs))
    )
    assert 0 < count_shuffled_rows(changes) < 100
    assert sorted_tuples(changes, WELL, "change", "changed_columns") == [
        ("moved numbers", "changed", GAS),
        ("moved text", "changed", "county,town"),
        ("refiled", "added", None),
        ("refiled", "removed", None),
    ]


def test_apply_reports_result_is_independent_of_stored_flag(spark, awkward_dir):
    staging_df = inputs.read_staging(spark, awkward_dir)
    reports = inputs.read_table(spark, awkward_dir, inputs.REPORTS_TABLE)
    assert_same_rows(
        apply_reports(staging_df, reports, stored=True),
        apply_reports(staging_df, reports),
    )
