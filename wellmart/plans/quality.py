"""Define the data quality checks for each layer, run them and write the results to a report table.

Most staging checks are warnings, because staging holds filings as submitted. Mart checks generally
use error severity.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wellmart.filings import ACCEPTED_CODES, KEY, MEASURES, MONTHS, VOLUMES, WELL, YEAR
from wellmart.operators import checks
from wellmart.operators.reshape import union_all
from wellmart.plans import relations
from wellmart.plans.lookups import CODE_LOOKUPS
from wellmart.plans.star import LIFETIME_VOLUMES
from wellmart.session import QUERY_ERRORS, run_concurrently
from wellmart.sources.scratch import materialize
from wellmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maximum fraction of filings in which a volume column may be null.
MAX_NULL_SHARE = 0.6


@dataclass(frozen=True)
class CheckSuite:
    """Data quality checks for one published relation, reported under ``label``.

    ``rows`` optionally holds the materialized result of an expensive view to avoid recomputing it.
    """

    label: str
    relation: str
    checks: Sequence[checks.Check]
    rows: DataFrame | None = None

    def adding(self, *extra_checks: checks.Check) -> CheckSuite:
        """Return a copy of this suite with additional checks."""
        return replace(self, checks=[*self.checks, *extra_checks])


def staging_suite(as_of: date | None = None) -> CheckSuite:
    """Build the 12 staging checks. Null keys and future years are errors; the rest are warnings."""
    staging_checks = [
        *map(checks.not_null, KEY),
        checks.non_future_year(YEAR, as_of or date.today()),
        checks.between_inclusive(MONTHS, 0, 12, "warn"),
        *(checks.non_negative(name, "warn") for name in VOLUMES),
        *(checks.max_null_proportion(name, MAX_NULL_SHARE, "warn") for name in VOLUMES),
        *(
            checks.accepted_values(name, codes, "warn")
            for name, codes in ACCEPTED_CODES.items()
        ),
    ]
    return CheckSuite("staging", relations.STAGING, staging_checks)


def mart_suites(
    warehouse: Warehouse, well_years: DataFrame | None = None
) -> list[CheckSuite]:
    """Build the 22 well-year and dimension checks. Only unmatched lookup codes are warnings.

    Pass the materialized well-year view as ``well_years``, if available, to avoid recomputing it.
    """
    well_year_checks = [
        *map(checks.not_null, KEY),
        checks.between_inclusive(MONTHS, 0, 12),
        *map(checks.non_negative, VOLUMES),
        checks.unique_combination(KEY),
    ]
    dim_year_checks = [
        *map(checks.not_null, ["year_sk", "year", "decade_start"]),
        checks.unique("year_sk"),
    ]
    dim_well_checks = [
        *map(checks.not_null, ["well_sk", WELL, "first_year", "last_year"]),
        *map(checks.unique, ["well_sk", WELL]),
        *map(checks.non_negative, LIFETIME_VOLUMES.values()),
        *(
            checks.relationships(
                lookup.column, warehouse.read(lookup.relation), lookup.code, "warn"
            )
            for lookup in CODE_LOOKUPS
        ),
    ]
    return [
        CheckSuite("well_years", relations.WELL_YEARS, well_year_checks, well_years),
        CheckSuite("dim_year", relations.DIM_YEAR, dim_year_checks),
        CheckSuite("dim_well", relations.DIM_WELL, dim_well_checks),
    ]


def fact_suite() -> CheckSuite:
    """Build the 9 fact table checks for key uniqueness, non-null keys and measure ranges."""
    fact_checks = [
        checks.unique_combination(["well_sk", "year_sk"]),
        *map(checks.not_null, ["well_sk", "year_sk", YEAR]),
        *map(checks.non_negative, MEASURES),
        checks.between_inclusive(MONTHS, 0, 12),
    ]
    return CheckSuite("fact", relations.FACT, fact_checks)


def build_suites_from_config(
    warehouse: Warehouse,
    config: Mapping[str, Sequence[Mapping[str, Any]]],
    as_of: date | None = None,
) -> list[CheckSuite]:
    """Build suites from a config, such as parsed YAML, that maps relations to lists of checks.

    Each entry names a function in ``operators.checks`` under ``check`` and supplies its arguments.
    For ``relationships``, ``parent`` is a relation name. The ``condition`` check takes a ``name``,
    a ``column`` and ``offends``, a SQL predicate that is true for invalid rows.
    """

    def build_relationships_check(parent: str, **kwargs: Any) -> checks.Check:
        return checks.relationships(parent=warehouse.read(parent), **kwargs)

    def build_condition_check(offends: str, **kwargs: Any) -> checks.Check:
        return checks.RowCheck(offends=expr(offends), **kwargs)

    builders = {
        "not_null": checks.not_null,
        "non_negative": checks.non_negative,
        "between_inclusive": checks.between_inclusive,
        "non_future_year": partial(checks.non_future_year, as_of=as_of or date.today()),
        "max_null_proportion": checks.max_null_proportion,
        "unique": checks.unique,
        "unique_combination": checks.unique_combination,
        "accepted_values": checks.accepted_values,
        "relationships": build_relationships_check,
        "condition": build_condition_check,
    }

    def build_check(check: str, **kwargs: Any) -> checks.Check:
        if check not in builders:
            raise ValueError(
                f"Unknown check {check!r}; choose from {', '.join(builders)}"
            )
        return builders[check](**kwargs)

    return [
        CheckSuite(relation, relation, [build_check(**entry) for entry in entries])
        for relation, entries in config.items()
    ]


def run_suites(
    warehouse: Warehouse, suites: Sequence[CheckSuite], report: str
) -> DataFrame:
    """Run every check, even if some fail, and write the results to the ``report`` table.

    All checks run as a single query. If that query raises, each check is retried individually, and
    any that raise again are reported as errors.
    """
    suite_inputs = [
        (s, warehouse.read(s.relation) if s.rows is None else s.rows) for s in suites
    ]
    try:
        suite_reports = (
            checks.check_report(s.label, df, s.checks) for s, df in suite_inputs
        )
        return warehouse.write(report, union_all(suite_reports))
    except QUERY_ERRORS:
        log.warning(
            "The checks for %s raised when run together, so each is run alone", report
        )
    retry_tasks = (
        partial(_run_single_check, suite.label, df, check)
        for suite, df in suite_inputs
        for check in suite.checks
    )
    return warehouse.write(
        report, union_all(run_concurrently(warehouse.spark, *retry_tasks))
    )


def _run_single_check(label: str, rows: DataFrame, check: checks.Check) -> DataFrame:
    try:
        return materialize(checks.check_report(label, rows, [check]))
    except QUERY_ERRORS as error:
        log.error(
            "Cannot run %s on %s of %s: %s", check.name, check.column, label, error
        )
        return checks.build_check_error_report(rows.sparkSession, label, check)
