"""Approximate results stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import index_by_key, sorted_tuples
from wellmart.filings import (
    COMPANY,
    COUNTY,
    FIELD,
    FORMATION,
    GAS,
    OIL,
    VOLUMES,
    WELL,
    YEAR,
)
from wellmart.jobs import inputs, profiling
from wellmart.sources.csv_export import read_csv_export


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def raw(data_dir) -> dict[str, list]:
    return pq.read_table(inputs.table_path(data_dir, inputs.RAW_TABLE)).to_pydict()


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_cardinality(spark, data_dir, raw):
    assert sorted_tuples(profiling.approx_column_cardinality(spark, data_dir)) == [
        (
            name,
            len(values) - values.count(None),
            values.count(None),
            approx_count(len({*values} - {None})),
        )
        for name, values in sorted(raw.items())
    ]


def test_frequent_values(spark, data_dir, raw):
    frequent_df = profiling.approx_frequent_values(spark, data_dir)
    actual = index_by_key(frequent_df, "column_name", "frequent_value")
    for name in (WELL, COMPANY, COUNTY, FIELD, FORMATION):
        counts = Counter(value for value in raw[name] if value is not None)
        non_null = counts.total()
        for value, count in counts.items():
            if row := actual.pop((name, value), None):
                assert count >= 0.005 * non_null and row["non_null"] == non_null
                assert abs(row["approx_count"] - count) <= 0.005 * non_null
            else:
                assert count < 0.01 * non_null
    assert not actual


def test_volume_quantiles(spark, data_dir, raw):
    groups = defaultdict(list)
    for name in VOLUMES:
        for year, value in zip(raw[YEAR], raw[name], strict=True):
            if None not in (year, value):
                groups[year, name].append(value)
    actual = sorted_tuples(profiling.approx_volume_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(groups)
    for year, name, percentile, count, estimate in actual:
        values = np.array(groups[year, name])
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.005) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.005) * count - 1


def test_distinct_wells_with_subtotals(spark, data_dir, raw):
    groups = defaultdict(list)
    columns = [raw[name] for name in (WELL, YEAR, COUNTY, OIL, GAS)]
    for well, year, county, oil, gas in zip(*columns, strict=True):
        if None not in (well, year) and max(oil or 0, gas or 0) > 0:
            county = county and county.strip(" ")
            groups["county_year", county, year].append(well)
            groups["county", county, None].append(well)
            groups["year", None, year].append(well)
            groups["all", None, None].append(well)
    actual = {
        row[:3]: row[3:]
        for row in sorted_tuples(profiling.approx_distinct_wells(spark, data_dir))
    }
    assert actual == {
        key: (len(wells), approx_count(len(set(wells))))
        for key, wells in groups.items()
    }


def test_stratified_sample_exports_complete_well_histories(
    spark, warehouse, sample_dir
):
    sample_df = profiling.stratified_well_sample(spark, sample_dir, warehouse)
    path = warehouse.export_path("sampled_filings")
    exported_df = read_csv_export(spark, path, inputs.SCHEMAS[inputs.RAW_TABLE])
    assert sorted_tuples(exported_df.groupBy(WELL).count()) == sorted_tuples(
        sample_df, WELL, "filings"
    )
