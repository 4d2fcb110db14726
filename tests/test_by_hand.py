"""Job tests against hand-computed results for 12 filings with ties, null keys and year gaps."""

from __future__ import annotations

from collections import Counter
from datetime import date
from functools import partial

import pytest

from tests.support import make_filing, report, run_job, sorted_tuples, write_tables
from wellmart.filings import COMPANY, COUNTY, KEY, MONTHS, OIL, STATUS, TOWN, WELL, YEAR
from wellmart.jobs import forecasting

FILINGS = [
    make_filing("A", 2001, 40, 12, company_name="Zed", well_status_code="AC"),
    make_filing("A", 2001, 30, 6, company_name="Ash", county="Erie", town="Eden"),
    make_filing("A", 2001, 30, 3, company_name="Ash", county="Cole", town="Eden"),
    make_filing(
        "A", 2002, 80, 12, company_name="Zed", well_status_code="AC", county="Erie"
    ),
    make_filing("A", 2003, 0, 0, company_name="Zed", well_status_code="IN"),
    make_filing("A", 2004, 0, 5, company_name="Bay", well_status_code="IN"),
    make_filing("A", 2006, 20, 12, company_name="Bay"),
    make_filing(
        "B", 2002, 5, 0, company_name="Bay", well_status_code="AC", county="Erie"
    ),
    make_filing("B", 2003, 15, 12, well_status_code="AC", county="Cole"),
    make_filing(None, 2002, 7, 12),
    make_filing(None, 2003, 2, 12),
    make_filing("B", None, 1000, 1),
]
REPORTS = [
    report(1, "correction", "2025-01-20", make_filing("A", 2002, 50)),
    report(
        2, "correction", "2025-01-10", make_filing("A", 2002, 60), received="2025-02-01"
    ),
    report(3, "withdrawal", "2025-02-02", make_filing("B", 2002)),
]


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("by_hand"),
        annual_production=FILINGS,
        late_reports=REPORTS,
        well_status_codes=[("AC", "Active")],
    )
    return partial(run_job, spark, data_dir=data_dir)


@pytest.mark.parametrize(
    ("name", "company"),
    [("merge_by_most_frequent", "Ash"), ("merge_by_first_non_null", "Zed")],
)
def test_merge_resolves_each_attribute_independently(job, name, company):
    rows = sorted_tuples(job(name), *KEY, OIL, MONTHS, COMPANY, COUNTY, TOWN, STATUS)
    assert len(rows) == 7
    assert rows[0] == ("A", 2001, 100, 12, company, "Erie", "Eden", "AC")


def test_latest_attributes_come_from_different_years(job):
    columns = (WELL, "last_year", "status_year", STATUS, COMPANY, COUNTY)
    assert sorted_tuples(job("well_latest_attributes"), *columns) == [
        ("A", 2006, 2004, "IN", "Bay", "Erie"),
        ("B", 2003, 2003, "AC", "Bay", "Cole"),
    ]


def test_scd2_version_stays_valid_across_year_gaps(job):
    history_df = job("well_attribute_history").filter(f"{WELL} = 'A'")
    assert sorted_tuples(
        history_df, "valid_from_year", "valid_to_year", "filed_years", COMPANY, STATUS
    ) == [
        (2001, 2003, 2, "Zed", "AC"),
        (2003, 2004, 1, "Zed", "IN"),
        (2004, 2006, 1, "Bay", "IN"),
        (2006, None, 1, "Bay", None),
    ]


def test_baseline_forecasts(job):
    def get_forecast(name: str, well: str) -> dict[int, float]:
        forecast_df = job(name).filter(f"{WELL} = '{well}'")
        return dict(sorted_tuples(forecast_df, "forecast_year", "forecast_oil_bbl"))

    assert get_forecast("forecast_naive", "A") == {2007: 20, 2008: 20, 2009: 20}
    assert get_forecast("forecast_linear_trend", "B") == pytest.approx(
        {2004: 25, 2005: 35, 2006: 45}
    )
    averages = {2002: 100, 2003: 90, 2004: 60, 2005: 80 / 3, 2007: 20 / 3}
    assert get_forecast("forecast_moving_average", "A") == pytest.approx(averages)


def test_backtest_uses_only_prior_years(job):
    # Given a history of 100, 80 and 0, the methods forecast 0, 60 and -40. Well A's actual is 0.
    errors_df = job("forecast_backtest").filter(f"level = 'well' AND {YEAR} = 2004")
    assert sorted(mae for (mae,) in sorted_tuples(errors_df, "mae")) == pytest.approx(
        [0, 40, 60]
    )


def test_oil_change_uses_previous_filed_year_and_is_null_for_zero_baseline(job):
    assert sorted_tuples(
        job("oil_change_per_well"), *KEY, "prev_year", "decline_clipped"
    ) == [
        ("A", 2001, None, None),
        ("A", 2002, 2001, -0.2),
        ("A", 2003, 2002, -1),
        ("A", 2004, 2003, None),
        ("A", 2006, 2004, None),
        ("B", 2002, None, None),
        ("B", 2003, 2002, 1),
    ]


def test_text_mode_breaks_ties_by_smallest_value(job):
    company_stats_df = job("describe_text_columns").filter(f"column_name = '{COMPANY}'")
    assert sorted_tuples(company_stats_df) == [(COMPANY, 6, 2, "Bay", 3)]


def test_counts_wells_by_year_and_status(job):
    assert sorted_tuples(
        job("kpi_wells_by_status").filter(f"{YEAR} IN (2002, 2003)")
    ) == [
        (2002, "AC", "Active", 2),
        (2003, "AC", "Active", 1),
        (2003, "IN", "Unknown / Not Applicable", 1),
    ]


def test_detects_non_productive_years_and_idle_periods(job):
    assert sorted_tuples(job("kpi_non_productive_wells"), *KEY, "reason") == [
        ("A", 2003, "both"),
        ("A", 2004, "no_volume"),
        ("B", 2002, "no_months"),
    ]
    assert sorted_tuples(job("well_idle_spells")) == [
        ("A", 2003, 2004, 2, "gap"),
        ("B", 2002, 2002, 1, "resumed"),
    ]


def test_cube_counts_distinct_wells_in_each_subtotal(job):
    totals_df = job("star_production_cube").filter("rolled_up IN (5, 7)")
    assert sorted_tuples(
        totals_df, "rolled_up", COUNTY, "well_years", "wells", OIL
    ) == [
        (5, None, 4, 1, 120),
        (5, "Cole", 1, 1, 15),
        (5, "Erie", 2, 2, 85),
        (7, None, 7, 2, 220),
    ]


def test_out_of_order_report_does_not_restate_totals(job):
    totals_df = job("restated_yearly_totals").filter(f"{YEAR} = 2002")
    assert sorted_tuples(totals_df, "as_of_month", "wells", OIL) == [
        (date(2025, 1, 1), 2, 55),
        (date(2025, 2, 1), 1, 50),
    ]


def test_bridge_breaks_down_oil_change_by_cause(job):
    assert sorted_tuples(
        job("oil_change_bridge").filter(f"{YEAR} BETWEEN 2003 AND 2006")
    ) == [
        (2003, "fell", 1, -80),
        (2003, "no_well", 0, -5),
        (2003, "rose", 1, 10),
        (2004, "no_well", 0, -2),
        (2004, "steady", 1, 0),
        (2004, "stopped", 1, -15),
        (2005, "stopped", 1, 0),
        (2006, "returned", 1, 20),
    ]


def test_bridge_reconciles_with_change_in_yearly_totals(spark, large_dir):
    totals = Counter(
        dict(sorted_tuples(run_job(spark, "yearly_totals", large_dir), YEAR, OIL))
    )
    bridge_df = run_job(spark, "oil_change_bridge", large_dir).filter(f"{YEAR} > 2001")
    change_by_year = dict(sorted_tuples(bridge_df.groupBy(YEAR).sum("oil_change_bbl")))
    assert change_by_year == pytest.approx(
        {y: totals[y] - totals[y - 1] for y in range(2002, 2025)}
    )


def test_default_as_of_includes_current_year_filings(spark, tmp_path):
    year = date.today().year
    filings = [make_filing("A", 2024, 9), make_filing("A", year, 4)]
    data_dir = write_tables(tmp_path, annual_production=filings)
    next_year_df = forecasting.forecast_naive(spark, data_dir).filter(
        f"horizon = 1 AND {WELL} = 'A'"
    )
    assert sorted_tuples(next_year_df, "forecast_year", "forecast_oil_bbl") == [
        (year + 1, 4)
    ]
