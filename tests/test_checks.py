"""Tests for each type of data quality check, with passing and failing rows."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error

from tests.support import make_df, sorted_tuples
from wellmart.operators import checks
from wellmart.plans.quality import CheckSuite, build_suites_from_config, run_suites


@pytest.fixture
def rows(spark):
    values = [
        (1, "A", 0),
        (2, "X", 12),
        (2, "X", 13),
        (None, None, -1),
        (None, None, None),
    ]
    return make_df(spark, "id bigint, code string, n bigint", values)


def test_checks_count_failures_and_only_not_null_rejects_nulls(spark, rows):
    parent_df = make_df(spark, "known string", [("A",), ("A",), (None,)])
    quality_checks = [
        checks.not_null("id"),
        checks.non_negative("n", "warn"),
        checks.between_inclusive("n", 0, 12),
        checks.non_future_year("n", date(13, 1, 1)),
        checks.unique("id"),
        checks.unique_combination(["id", "code"]),
        checks.accepted_values("code", ["A"], "warn"),
        checks.relationships("code", parent_df, "known"),
    ]
    assert sorted_tuples(
        checks.check_report("t", rows, quality_checks),
        "check_name",
        "failures",
        "status",
    ) == [
        ("accepted_values", 1, "warn"),
        ("between_inclusive", 2, "error"),
        ("non_future_year", 0, "pass"),
        ("non_negative", 1, "warn"),
        ("not_null", 2, "error"),
        ("relationships", 2, "error"),
        ("unique", 1, "error"),
        ("unique_combination", 2, "error"),
    ]


@pytest.mark.parametrize(("limit", "failures"), [(0.4, 0), (0.39, 1)])
def test_max_null_proportion_fails_only_above_threshold(rows, limit, failures):
    check = checks.max_null_proportion("id", limit)
    assert checks.check_report("t", rows, [check]).first().failures == failures
    assert sorted_tuples(check.violations(rows)) == [("id", 5, 2, 0.4)] * failures


def test_failing_rows_are_listed_once_per_failed_check(rows):
    quality_checks = [
        checks.non_negative("n"),
        checks.between_inclusive("n", 0, 12),
        checks.unique("id"),
    ]
    assert sorted_tuples(
        checks.find_failing_rows(rows, quality_checks, ["n"]), "n", "check_name"
    ) == [
        (-1, "between_inclusive"),
        (-1, "non_negative"),
        (13, "between_inclusive"),
    ]
    assert sorted_tuples(quality_checks[1].violations(rows), "n") == [(-1,), (13,)]


def test_custom_checks_appear_in_persisted_suite_report(warehouse, rows):
    warehouse.write("raw.things", rows)
    suite = CheckSuite("things", "raw.things", [checks.not_null("id")]).adding(
        checks.RowCheck("is_even", "n", col("n") % 2 != 0, severity="warn"),
        checks.QueryCheck(
            "small_total",
            "code",
            lambda df: df.groupBy("code").sum("n").filter("`sum(n)` > 20"),
        ),
    )
    run_suites(warehouse, [suite], "audit.things")
    assert sorted_tuples(warehouse.read("audit.things")) == [
        ("things", "code", "small_total", "error", 1, "error"),
        ("things", "id", "not_null", "error", 2, "error"),
        ("things", "n", "is_even", "warn", 2, "warn"),
    ]


def test_check_exception_is_reported_as_error_without_aborting_suite(warehouse, rows):
    warehouse.write("raw.things", rows)
    quality_checks = [
        checks.not_null("no_such_column", "warn"),
        checks.RowCheck("raises_when_run", "n", raise_error("no").isNull()),
        checks.between_inclusive("id", 1, 2),
    ]
    report = run_suites(
        warehouse, [CheckSuite("things", "raw.things", quality_checks)], "audit.things"
    )
    assert sorted_tuples(report, "check_name", "failures", "status") == [
        ("between_inclusive", 0, "pass"),
        ("not_null", None, "error"),
        ("raises_when_run", None, "error"),
    ]


def test_builds_suites_from_config(warehouse, rows):
    warehouse.write("raw.things", rows)
    check_configs = [
        {
            "check": "between_inclusive",
            "column": "n",
            "low": 0,
            "high": 12,
            "severity": "warn",
        },
        {"check": "non_future_year", "column": "n"},
        {
            "check": "relationships",
            "column": "id",
            "parent": "raw.things",
            "field": "n",
        },
        {"check": "condition", "name": "below_id", "column": "n", "offends": "n < id"},
    ]
    suites = build_suites_from_config(
        warehouse, {"raw.things": check_configs}, as_of=date(12, 1, 1)
    )
    assert sorted_tuples(
        run_suites(warehouse, suites, "audit.t"), "check_name", "failures", "status"
    ) == [
        ("below_id", 1, "error"),
        ("between_inclusive", 2, "warn"),
        ("non_future_year", 1, "error"),
        ("relationships", 3, "error"),
    ]


@pytest.mark.parametrize(
    "entry", [{"check": "typo"}, {"check": "unique", "severity": "typo"}]
)
def test_config_rejects_unknown_check_or_severity(warehouse, entry):
    with pytest.raises(ValueError, match="typo"):
        build_suites_from_config(warehouse, {"raw.things": [{"column": "id", **entry}]})
