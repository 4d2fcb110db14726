"""End-to-end tests that load ten filings from CSV into the marts and check hand-computed values.

The filings and their data quality issues are synthetic.
"""

from __future__ import annotations

import json
from datetime import date

import pytest

from tests.support import (
    index_by_key,
    make_filing,
    make_df,
    local_path,
    read_csv_file,
    stopping,
    sorted_tuples,
)
from wellmart.filings import (
    FILING_CONTRACT,
    MEASURES,
    MONTHS,
    SOURCE_HEADERS,
    STATUS,
    TOWN,
    WELL,
    YEAR,
)
from wellmart.jobs import inputs, marts
from wellmart.plans import exploration, kpis, loading, relations
from wellmart.plans.catalog import DICTIONARY_FILE
from wellmart.plans.refresh import (
    CORE_RELATIONS,
    publish_dashboards,
    publish_views,
    refresh,
)
from wellmart.sources.warehouse import Warehouse

AS_OF = date(2010, 6, 30)
FILINGS = '''
0A,Erie,"Alpha, Inc.",00001,00,00,od,North," ac ",A first,UNK,Medina,14,"1,200",5,100,2001,
0A,Erie,Beta,00001,00,00,OD,North,IN,A second,Eden,Medina,13,5000,,50.5,2001,
0A,Erie,Gamma,00001,00,00,GD,North,PA,A later,Eden,Medina,12,9000,0,602,2003,
0B,Erie,Delta,00002,00,00,GD,South,AC,,Eden,Medina,6,10,0,0,2001,
0B,Erie,Not Applicable,00002,00,00,ZZ,South,XX,"B ""named""",Eden,Medina,6,10,0,0,2001,
0B,Erie,Delta,00002,00,00,GD,South,SI,B next,Eden,Medina,2.5,abc,NaN,8,2002,
0C,Erie,Unknown,00003,00,00,NL,Not Applicable,unk,C void," UNK ",N/A,,,,,2010,
0D,Erie,Echo,00004,00,00,OD,East,AC,D twin,Eden,Medina,12,0,1,40,2009,
0D,Erie,Echo,00004,00,00,OD,East,AC,D twin,Eden,Medina,12,0,1,40,2009,
0D,Erie,Echo,00004,00,00,OD,East,IN,D last,Eden,Medina,12,0,22,60,2010,
'''


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    folder = tmp_path_factory.mktemp("ten_filings")
    (folder / "filings.csv").write_text(
        ",".join(f'"{name}"' for name in SOURCE_HEADERS) + FILINGS
    )
    (folder / "well_status_codes.csv").write_text(
        "status_code,status_desc\nAC,Active\nIN,Inactive\nPA,Plugged\nUNK,Not stated\n,No code\n"
    )
    (folder / "well_type_codes.csv").write_text(
        "type_code,type_desc\r\nGD,Gas\r\nOD,Oil\r\nNL,"
    )
    return folder


def run_refresh(warehouse, delivery):
    return refresh(
        warehouse, FILING_CONTRACT, str(delivery / "filings.csv"), str(delivery), AS_OF
    )


@pytest.fixture(scope="module")
def built(spark, delivery) -> Warehouse:
    warehouse = Warehouse.trial(spark)
    run_refresh(warehouse, delivery)
    publish_dashboards(warehouse, AS_OF)
    return warehouse


def test_well_years_sum_volumes_and_take_all_attributes_from_top_ranked_filing(built):
    columns = ["well_name", YEAR, *MEASURES, STATUS, TOWN, "records_aggregated"]
    assert sorted_tuples(built.read(relations.WELL_YEARS), *columns) == [
        ("A first", 2001, 12, 150.5, 6200, 5, "AC", None, 2),
        ("A later", 2003, 12, 602, 9000, 0, "PA", "Eden", 1),
        ('B "named"', 2001, 6, 0, 20, 0, "XX", "Eden", 2),
        ("B next", 2002, 3, 8, 0, 0, "SI", "Eden", 1),
        ("C void", 2010, 0, 0, 0, 0, "UNK", "UNK", 1),
        ("D last", 2010, 12, 60, 0, 22, "IN", "Eden", 1),
        ("D twin", 2009, 12, 80, 0, 2, "AC", "Eden", 2),
    ]


def test_dim_well_takes_attributes_from_top_ranked_year(built):
    columns = [
        WELL,
        "well_name",
        "lifetime_oil_bbl",
        "well_status_desc",
        "well_type_desc",
    ]
    assert sorted_tuples(built.read(relations.DIM_WELL), *columns) == [
        ("0A", "A later", 752.5, "Plugged", "Gas"),
        ("0B", 'B "named"', 8, "Unknown / Not Applicable", "Unknown / Other"),
        ("0C", "C void", 0, "Not stated", "Unknown / Other"),
        ("0D", "D last", 140, "Inactive", "Oil"),
    ]


def test_dim_year_flags_are_relative_to_as_of_date(built):
    columns = ["year", "is_current_year", "is_last_5_years", "decade_label"]
    assert sorted_tuples(built.read(relations.DIM_YEAR), *columns)[2:] == [
        (2003, False, False, "2000s"),
        (2009, False, True, "2000s"),
        (2010, True, True, "2010s"),
    ]


def test_check_report_has_34_checks_with_five_warnings(built):
    report_df = built.read(relations.CHECK_REPORT)
    assert report_df.count() == 34
    assert sorted_tuples(
        report_df.filter("status != 'pass'"), "check_name", "failures", "status"
    ) == [
        ("accepted_values", 1, "warn"),
        ("accepted_values", 3, "warn"),
        ("between_inclusive", 2, "warn"),
        ("relationships", 1, "warn"),
        ("relationships", 1, "warn"),
    ]


def test_catalog_file_documents_every_relation(built):
    catalog = json.loads(local_path(built.export_path("catalog.json")).read_text())
    assert {name: entry.get("row_count") for name, entry in catalog.items()} == {
        "raw": 10,
        "staging": None,
        "well_years": None,
        "dim_well": 4,
        "dim_year": 5,
        "well_status_codes": 4,
        "well_type_codes": 3,
    }
    assert catalog["dim_well"]["size_bytes"] > 0
    assert catalog["staging"]["kind"] == "view"
    assert catalog["dim_year"]["columns"][2] == {
        "column_position": 3,
        "column_name": "is_current_year",
        "data_type": "boolean",
    }


def test_catalog_statistics_include_tables_stored_outside_warehouse(spark, awkward_dir):
    column_stats = index_by_key(
        marts.catalog_statistics(spark, awkward_dir), "relation", "column_name"
    )
    path = local_path(inputs.table_path(awkward_dir, inputs.RAW_TABLE))
    row_count = spark.read.parquet(str(path)).count()
    size_bytes = path.stat().st_size
    assert len(column_stats) == 18 + 16 + 16 + 18 + 7 + 2 + 2
    assert list(column_stats["raw", YEAR].values())[1:] == [
        "table",
        17,
        YEAR,
        "bigint",
        row_count,
        size_bytes,
    ]
    assert list(column_stats["staging", YEAR].values())[1:] == [
        "view",
        15,
        YEAR,
        "bigint",
        None,
        None,
    ]


def test_top_wells_filters_by_year_and_defaults_to_latest(built):
    assert sorted_tuples(kpis.top_wells_of_year(built), "oil_rank", WELL) == [
        (1, "0D"),
        (2, "0C"),
    ]
    assert sorted_tuples(kpis.top_wells_of_year(built, 2001), "oil_rank", WELL) == [
        (1, "0A"),
        (2, "0B"),
    ]


def test_exports_are_sorted_and_overwritten_on_rerun(built):
    manifests = [
        index_by_key(exploration.export_exploration(built), "artifact")
        for _ in range(2)
    ]
    assert manifests[0] == manifests[1]
    assert read_csv_file(built.export_path("yearly_oil_series.csv"))[:3] == [
        ["ds", "y"],
        ["2001-01-01", "150.5"],
        ["2002-01-01", "8.0"],
    ]
    top_wells = read_csv_file(built.export_path("top_wells_lifetime_oil.csv"))
    assert [row[1] for row in top_wells] == [WELL, "0A", "0D", "0B", "0C"]
    null_counts = [
        int(row[1])
        for row in read_csv_file(built.export_path("column_missingness.csv"))[1:]
    ]
    assert null_counts == sorted(null_counts, reverse=True)


def test_load_falls_back_to_snapshot_when_mart_is_missing(built):
    primary = exploration.load_well_years(built)
    fallback = exploration.load_well_years(built, "marts.gone")
    assert (primary.source, fallback.source) == ("mart", "snapshot")
    assert (fallback.rows.dtypes, sorted_tuples(fallback.rows)) == (
        primary.rows.dtypes,
        sorted_tuples(primary.rows),
    )


def test_mart_column_names_are_lowercased_on_load(built, warehouse):
    well_years_df = built.read(relations.WELL_YEARS)
    warehouse.write(
        "marts.loud", well_years_df.toDF(*map(str.upper, well_years_df.columns))
    )
    assert (
        exploration.load_well_years(warehouse, "marts.loud").rows.columns
        == well_years_df.columns
    )


def test_views_remain_readable_after_raw_column_type_change(spark, warehouse):
    raw_df = make_df(
        spark, inputs.SCHEMAS[inputs.RAW_TABLE], [make_filing("0A", 2001, months=2)]
    )
    warehouse.write(relations.RAW, raw_df)
    publish_views(warehouse)
    warehouse.write(relations.RAW, raw_df.withColumn(MONTHS, raw_df[MONTHS] + 0.5))
    assert sorted_tuples(warehouse.read(relations.WELL_YEARS), MONTHS) == [(3,)]


def test_load_republishes_staging_when_year_type_changes(warehouse, tmp_path):
    for i, year in enumerate(["2001", "2001.5", "2003"]):
        path = tmp_path / f"{i}.csv"
        path.write_text(f"API Well Number,Reporting Year\n0A,{year}\n")
        loading.load(warehouse, FILING_CONTRACT, str(path))
        if i == 0:
            publish_views(warehouse)
        assert sorted_tuples(warehouse.read(relations.WELL_YEARS), YEAR) == [
            (2001 + i,)
        ]


def test_every_relation_and_column_is_described_in_the_catalog(spark, built):
    for relation in CORE_RELATIONS.values():
        assert spark.catalog.getTable(built.name(relation)).description
        comments = [field.metadata["comment"] for field in built.read(relation).schema]
        assert len(set(comments)) == len(comments)
    data_dictionary = local_path(built.export_path(DICTIONARY_FILE)).read_text()
    assert "| between_inclusive | warn |" in data_dictionary


def test_data_dictionary_reports_lineage_and_worst_check_status_per_column(
    spark, awkward_dir
):
    rows = index_by_key(
        marts.publish_data_dictionary(spark, awkward_dir), "relation", "column_name"
    )
    assert len(rows) == 18 + 16 + 16 + 18 + 7 + 2 + 2
    assert all(
        row["relation_description"] and row["column_description"]
        for row in rows.values()
    )
    assert list(rows["raw", YEAR].values())[4:] == [None, None, "unchecked"]
    assert list(rows["well_years", YEAR].values())[4:] == [
        "staging",
        "not_null,unique_combination",
        "error",
    ]
    assert list(rows["dim_well", "well_sk"].values())[4:] == [
        "well_status_codes,well_type_codes,well_years",
        "not_null,unique",
        "pass",
    ]


def test_snapshot_can_be_read_and_diffed_after_mart_changes(built, warehouse):
    well_years_df = built.read(relations.WELL_YEARS)
    warehouse.write(relations.WELL_YEARS, well_years_df)
    exploration.load_well_years(warehouse)
    updated_df = (
        well_years_df.filter(f"{WELL} != '0C'")
        .replace("A later", "A renamed")
        .fillna("")
    )
    mart_df = warehouse.write(relations.WELL_YEARS, updated_df)
    assert sorted_tuples(
        exploration.diff_against_snapshot(exploration.read_snapshot(warehouse), mart_df)
    ) == [
        ("0A", 2003, "changed", "well_name", 602, 602),
        ("0C", 2010, "removed", None, 0, None),
    ]


def test_refresh_rerun_after_interruptions_produces_same_relations(
    built, warehouse, delivery
):
    for write_count in (2, 5):
        with stopping(Warehouse, "write", after_calls=write_count):
            run_refresh(warehouse, delivery)
    summary = index_by_key(run_refresh(warehouse, delivery), "relation")
    for relation in [*CORE_RELATIONS.values(), relations.CHECK_REPORT]:
        assert sorted_tuples(warehouse.read(relation)) == sorted_tuples(
            built.read(relation)
        )
    assert {row["oil_bbl"] for row in summary.values()} == {900.5, None}
