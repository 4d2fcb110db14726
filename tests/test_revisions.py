"""Late reports produce the same marts regardless of batching, arrival order and redelivery."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from tests.support import (
    AS_OF,
    assert_same_rows,
    data_files,
    make_filing,
    report,
    run_sql,
    stopping,
    sorted_tuples,
    write_tables,
)
from wellmart.filings import OIL, WELL
from wellmart.jobs import inputs, marts, sql
from wellmart.plans import kpis, quality, relations
from wellmart.plans.increments import IncrementalStarSchema
from wellmart.plans.lookups import CODE_LOOKUPS
from wellmart.plans.revisions import (
    FactCorrectionApplier,
    WellDimensionUpdater,
    StoredWellYears,
)
from wellmart.plans.star import publish_dim_well
from wellmart.sources.warehouse import Warehouse


@pytest.fixture
def batches(spark, awkward_dir):
    """Return two overlapping, out-of-order batches, with the latest reports in the first."""
    reports = inputs.read_table(spark, awkward_dir, inputs.REPORTS_TABLE)
    is_recent = expr("filed_at > timestamp'2025-02-01 12:00:00Z'")
    return [
        reports.filter(is_recent),
        reports.filter(~is_recent | expr("report_id < 30")),
    ]


@pytest.fixture
def expected(awkward_dir):
    return lambda name: run_sql(awkward_dir, sql.build_statement(name))


def test_out_of_order_corrections_do_not_overwrite_newer_ones(
    spark, warehouse, awkward_dir, batches, expected
):
    fact = FactCorrectionApplier(warehouse)
    fact.create(inputs.well_years(spark, awkward_dir))
    for method_name in ("revise_partitions", "append"):
        with stopping(Warehouse, method_name):
            fact.apply(batches[0])
    for batch in batches:
        fact.apply(batch)
    assert_same_rows(fact.read(), expected("upsert_fact_corrections"))

    files_before = data_files(warehouse.location(relations.FACT))
    fact.apply(batches[0].union(batches[1]))
    assert data_files(warehouse.location(relations.FACT)) == files_before

    fact.create(inputs.well_years(spark, awkward_dir))
    fact.apply(batches[0].union(batches[1]))
    assert_same_rows(fact.read(), expected("upsert_fact_corrections"))


def test_late_filings_are_applied_exactly_once_across_batches_and_restarts(
    spark, warehouse, awkward_dir, batches, expected
):
    well_years = StoredWellYears(warehouse)
    well_years.create(inputs.read_staging(spark, awkward_dir))
    well_years.add(batches[0])
    # Fail after the batch is written to the ledger but before it is written to the table.
    with stopping(Warehouse, "write_partition", after_calls=1):
        well_years.add(batches[1])
    restarted = StoredWellYears(
        Warehouse(spark, warehouse.root, f"later_{warehouse.prefix}")
    )
    for batch in reversed(batches):
        restarted.add(batch)
    assert_same_rows(restarted.read(), expected("merge_late_reports"))

    restarted.create(inputs.read_staging(spark, awkward_dir))
    assert_same_rows(restarted.read(), expected("merge_well_years"))
    restarted.add(batches[0].union(batches[1]))
    assert_same_rows(restarted.read(), expected("merge_late_reports"))


def test_well_dimension_keeps_latest_filed_values_regardless_of_arrival_order(
    spark, warehouse, awkward_dir, batches, expected
):
    dimension = publish_dim_well(
        inputs.publish_well_year_layer(spark, awkward_dir, warehouse, CODE_LOOKUPS)
    )
    updater = WellDimensionUpdater(warehouse)
    with stopping(Warehouse, "revise_partitions"):
        updater.apply(batches[0])
    for batch in batches:
        updater.apply(batch)
    before_replay = updater.read().toArrow()
    assert_same_rows(before_replay, expected("upsert_dim_well"))
    assert warehouse.read(relations.DIM_WELL).columns == dimension.columns
    updater.apply(batches[1])
    assert_same_rows(updater.read(), before_replay)


def test_corrections_propagate_to_kpi_views_and_keep_fact_table_valid(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path / "tables",
        annual_production=[
            make_filing("A", 2020, 30),
            make_filing("B", 2020, 20),
            make_filing("C", 2020, 10),
        ],
        late_reports=[
            report(1, "withdrawal", "2025-01-01", make_filing("A", 2020)),
            report(2, "correction", "2025-01-02", make_filing("C", 2020, 25)),
        ],
    )
    marts.kpi_top_wells_by_oil(spark, data_dir, warehouse)
    FactCorrectionApplier(warehouse).apply(
        inputs.read_table(spark, data_dir, inputs.REPORTS_TABLE)
    )
    top_wells = kpis.top_wells_of_year(warehouse)
    assert sorted_tuples(top_wells, "oil_rank", WELL, OIL) == [
        (1, "C", 25),
        (2, "B", 20),
    ]
    check_results = quality.run_suites(
        warehouse, [quality.fact_suite()], relations.FACT_REPORT
    )
    assert set(sorted_tuples(check_results, "status")) == {("pass",)}


def test_star_schema_matches_full_rebuild_after_failure_replay_and_catalog_loss(
    spark, warehouse, awkward_dir, batches, expected
):
    star = IncrementalStarSchema(
        inputs.publish_staging_layer(spark, awkward_dir, warehouse, CODE_LOOKUPS), AS_OF
    )
    star.publish()
    star.apply(batches[0])
    with stopping(Warehouse, "revise_partitions", after_calls=1):
        star.apply(batches[1])

    reopened = Warehouse(spark, warehouse.root, f"later_{warehouse.prefix}")
    restarted = IncrementalStarSchema(
        inputs.publish_staging_layer(spark, awkward_dir, reopened, CODE_LOOKUPS), AS_OF
    )
    assert restarted.resume()
    for batch in reversed(batches):
        restarted.apply(batch)
    assert_same_rows(restarted.overview(), expected("incremental_refresh"))
