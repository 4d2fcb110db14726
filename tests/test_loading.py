"""Tests for the loader: stored rows, rejected files and tables that must stay unchanged.

The invalid deliveries are synthetic test data.
"""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.support import (
    index_by_key,
    data_files,
    make_df,
    local_path,
    plan_text,
    read_csv_file,
    stopping,
    sorted_tuples,
)
from wellmart.contract import ColumnContract, SourceFormat
from wellmart.filings import FILING_CONTRACT, NUMERIC_COLUMNS, SOURCE_HEADERS
from wellmart.jobs import ingestion, inputs, profiling
from wellmart.plans import loading, relations
from wellmart.plans.appending import AppendOnlyRawTable
from wellmart.plans.lookups import STATUS_LOOKUP
from wellmart.plans.vetting import validate_folder
from wellmart.sources.deliveries import read_delivery
from wellmart.sources.warehouse import Warehouse

HEADER = "Meter,Year,Code,Volume"
RAW_TABLE = "raw.readings"
READINGS_CONTRACT = ColumnContract(
    table="readings",
    headers={"Meter": "meter", "Year": "year", "Code": "code", "Volume": "volume"},
    markers=("UNK",),
    stripped=("meter", "code"),
    upper_cased=("code",),
    numeric=("year", "volume"),
    key=("meter", "year"),
    non_null=("meter", "year"),
    non_negative=("volume",),
)


@pytest.fixture
def deliver(tmp_path_factory):
    def write_delivery(**files: str) -> str:
        folder = tmp_path_factory.mktemp("delivery")
        for name, text in files.items():
            (folder / f"{name}.csv").write_text(text, encoding="utf-8")
        return str(folder)

    return write_delivery


@pytest.fixture
def contract() -> ColumnContract:
    return READINGS_CONTRACT


def test_load_cleans_values_narrows_types_and_keeps_unmapped_columns(
    warehouse, deliver, contract
):
    path = deliver(
        a=f'{HEADER},Note\n 007 ,2004.00, aß ,"1,200.5",x\n008,1e3,UNK,n.d.,y\n'
    )
    result = loading.load(warehouse, replace(contract, source=path))
    raw_df = warehouse.read(RAW_TABLE)
    assert (result.rows, result.refused_files) == (2, 0)
    assert [dict(raw_df.dtypes)[name] for name in contract.numeric] == [
        "bigint",
        "double",
    ]
    assert sorted_tuples(raw_df, *contract.columns, "unmapped") == [
        ("007", 2004, "ASS", 1200.5, [("Note", "x")]),
        ("008", 1000, None, None, [("Note", "y")]),
    ]
    assert not local_path(loading.duplicate_sample_path(warehouse, contract)).exists()


def test_invalid_files_are_rejected_entirely_with_reason(
    warehouse, deliver, contract, caplog
):
    second_lines = {
        "pass": "2,2001,A,1",
        "warn": "1,2001,A,1",
        "malformed": "2,2001,A,1,surplus",
        "null_key": "UNK,2001,A,1",
        "negative": "2,2001,A,-0.5",
    }
    files = {
        name: f"{HEADER}\n1,2001,A,1\n{line}\n" for name, line in second_lines.items()
    }
    result = loading.load(warehouse, contract, deliver(empty=HEADER, **files))
    verdicts = sorted_tuples(
        warehouse.read("audit.readings_verdicts"), "file_name", "verdict"
    )
    assert [verdict for _, verdict in verdicts] == sorted([*files, "empty"])
    assert (result.rows, result.refused_files, warehouse.read(RAW_TABLE).count()) == (
        4,
        3,
        4,
    )
    assert result.numeric_types["volume"] == "bigint"
    assert "negative.csv (negative)" in caplog.text


def test_zero_byte_file_is_reported_as_empty(warehouse, deliver):
    result = loading.load(
        warehouse, READINGS_CONTRACT, deliver(a=f"{HEADER}\n1,2001,A,1\n", b="")
    )
    assert [
        row[1] for row in sorted_tuples(result.verdicts, "file_name", "verdict")
    ] == ["pass", "empty"]


@pytest.mark.parametrize("source_format", SourceFormat)
def test_null_markers_in_unmapped_columns_become_null(
    spark, warehouse, deliver, tmp_path, source_format
):
    text = "Meter,A,B,C,D\n1,UNK,N/A,, UNK \n"
    path = str(tmp_path / "table")
    if source_format == SourceFormat.FILE_TABLE:
        schema = "file_id bigint, file_name string, content string"
        make_df(spark, schema, [(1, "a.csv", text)]).write.parquet(path)
    elif source_format == SourceFormat.FIELD_TABLE:
        schema = "row_no bigint, meter string, A string, B string, C string, D string"
        make_df(spark, schema, [(1, "1", "UNK", "N/A", "", " UNK ")]).write.parquet(
            path
        )
    else:
        path = deliver(a=text)
    loading.load(
        warehouse,
        replace(READINGS_CONTRACT, source_format=source_format, non_null=()),
        path,
    )
    assert warehouse.read(RAW_TABLE).first().unmapped == {
        "A": None,
        "B": None,
        "C": None,
        "D": " UNK ",
    }


def test_lookup_load_preserves_line_breaks_and_rejects_extra_fields(warehouse, deliver):
    folder = deliver(
        well_status_codes='code,text\r\nAC,"x\r\ny"\r\nIN,b\nPA,c\r\nNA,\n'
    )
    expected = [("AC", "x\r\ny"), ("IN", "b"), ("NA", None), ("PA", "c")]
    assert sorted_tuples(STATUS_LOOKUP.load(warehouse, folder)) == expected
    with pytest.raises(ValueError, match="Record 1 .* more than two fields"):
        STATUS_LOOKUP.load(
            warehouse, deliver(well_status_codes="code,text\nPA,Plugged, abandoned\n")
        )
    assert sorted_tuples(warehouse.read(STATUS_LOOKUP.relation)) == expected


def test_append_evolves_schema_and_ingests_each_file_once(spark, warehouse, deliver):
    folder = deliver(a=f"{HEADER}\n1,2001,A,1\n")
    table = AppendOnlyRawTable(warehouse, READINGS_CONTRACT)
    table.append(read_delivery(spark, READINGS_CONTRACT, folder))
    initial_files = data_files(warehouse.location(table.relation))
    local_path(f"{folder}/b.csv").write_text(
        f"{HEADER},METER,it's\\\n2,2001,A,1, x ,UNK\n"
    )
    local_path(f"{folder}/c.csv").write_text(f"{HEADER},Refused\n3,2001,A,-1,y\n")
    with stopping(Warehouse, "write_partition", after_calls=1):
        table.append(read_delivery(spark, READINGS_CONTRACT, folder))

    table = AppendOnlyRawTable(
        Warehouse(spark, warehouse.root, f"later_{warehouse.prefix}"), READINGS_CONTRACT
    )
    verdict_dfs = [
        table.append(read_delivery(spark, READINGS_CONTRACT, folder)) for _ in range(2)
    ]
    assert sorted_tuples(verdict_dfs[1], "verdict") == [("negative",)]
    added_fields = table.read().schema[6:]
    assert [field.metadata["comment"] for field in added_fields] == ["METER", "it's\\"]
    assert sorted_tuples(table.read(), "meter", *added_fields.names) == [
        ("1", None, None),
        ("2", " x ", None),
    ]
    assert initial_files < data_files(warehouse.location(table.relation))


def test_validate_folder_checks_sample_and_full_file_without_loading(
    warehouse, deliver
):
    invalid_tail_csv = f'{HEADER}\r\n1,2001,"a\nb",1\n2,2001,NA,1\n3,2001,,-1\n'
    files = {"a b+é": invalid_tail_csv, "sniffed": "x,y;z\n1;2\n3;4\n", "zero": ""}
    assert sorted_tuples(
        validate_folder(
            warehouse, deliver(**files), READINGS_CONTRACT, sample_records=2
        )
    ) == [
        ("a b+é.csv", ",", 4, 3, 24, 2, "negative", "pass"),
        ("sniffed.csv", ";", 2, 2, 4, 0, "null_key", "null_key"),
        ("zero.csv", ",", 0, 0, 0, 0, "empty", "empty"),
    ]
    (sample_path,) = local_path(warehouse.export_path("trial_samples")).rglob("part-*")
    assert read_csv_file(str(sample_path)) == [
        HEADER.split(","),
        ["1", "2001", "a\nb", "1"],
        ["2", "2001", "NA", "1"],
    ]
    assert warehouse.read(
        relations.FILE_PROFILES
    ).count() == 3 and not warehouse.exists(RAW_TABLE)


def test_duplicate_keys_log_warning_and_export_ordered_sample(
    warehouse, deliver, caplog
):
    lines = [f"{meter},2001,A,1" for meter in [*range(400), *range(399, 0, -2), 0, 2]]
    loading.load(warehouse, READINGS_CONTRACT, deliver(a="\n".join([HEADER, *lines])))
    header, *sample = read_csv_file(
        loading.duplicate_sample_path(warehouse, READINGS_CONTRACT)
    )
    assert [int(row[header.index("meter")]) for row in sample] == [
        0,
        1,
        2,
        *range(3, 396, 2),
    ]
    assert "404 rows share" in caplog.text
    assert warehouse.read(RAW_TABLE).count() == len(lines)


def test_dry_runs_and_rejected_loads_leave_table_unchanged(warehouse, deliver):
    loading.load(warehouse, READINGS_CONTRACT, deliver(a=f"{HEADER}\n1,2001,A,1\n"))
    initial_files = data_files(warehouse.location(RAW_TABLE))
    duplicates_path = deliver(a=f"{HEADER}\n5,2001,A,1\n5,2001.0,B,2\n")
    strict_contract = replace(READINGS_CONTRACT, enforce_unique=True)

    assert (
        loading.load(
            warehouse, READINGS_CONTRACT, duplicates_path, dry_run=True
        ).refusal
        is None
    )
    assert (
        len(read_csv_file(loading.duplicate_sample_path(warehouse, READINGS_CONTRACT)))
        == 3
    )
    assert (
        loading.load(warehouse, strict_contract, duplicates_path, dry_run=True).refusal
        is not None
    )
    with pytest.raises(loading.LoadRefused, match=r"\(meter, year\).*\('5', 2001.0\)"):
        loading.load(warehouse, strict_contract, duplicates_path)
    with pytest.raises(loading.LoadRefused, match="No file"):
        loading.load(warehouse, READINGS_CONTRACT, deliver(a=f"{HEADER}\n,2001,A,1\n"))
    assert data_files(warehouse.location(RAW_TABLE)) == initial_files


def test_load_is_idempotent_after_interruption(warehouse, deliver):
    path = deliver(a=f"{HEADER}\n1,2001,A,1\n1,2001,A,1\n")
    loading.load(warehouse, READINGS_CONTRACT, path)
    initial_rows = sorted_tuples(warehouse.read(RAW_TABLE))
    with stopping(Warehouse, "write", after_calls=1):
        loading.load(warehouse, READINGS_CONTRACT, path)
    loading.load(warehouse, READINGS_CONTRACT, path)
    assert sorted_tuples(warehouse.read(RAW_TABLE)) == initial_rows


def test_contract_without_rules_loads_all_rows(warehouse, deliver, contract):
    minimal_contract = ColumnContract(
        "readings", {"Meter": "meter"}, source_format=contract.source_format
    )
    result = loading.load(
        warehouse, minimal_contract, deliver(a=f"{HEADER}\n,,,-1\n,,,-1\n")
    )
    assert (result.rows, result.duplicates) == (2, None)


def test_quarantine_preserves_original_text_and_is_idempotent(
    spark, warehouse, deliver
):
    path = deliver(
        a=f"{HEADER}\n1,2001, a ,1\n2,2001, b , -1\nUNK,2001,c,1\n4,2001,d,1,surplus\n"
    )
    for _ in range(2):
        records_df = read_delivery(spark, READINGS_CONTRACT, path).records
        loading.load_with_quarantine(warehouse, records_df, READINGS_CONTRACT)
        assert sorted_tuples(warehouse.read(RAW_TABLE), "meter", "code") == [("1", "A")]
        assert sorted_tuples(
            warehouse.read(f"{RAW_TABLE}_quarantine"), "meter", "volume", "reason"
        ) == [
            ("2", " -1", "negative"),
            ("4", "1", "malformed"),
            ("UNK", "1", "null_meter"),
        ]


def test_inferred_types_are_stored_without_data_loss(spark, warehouse, sample_dir):
    inferred_types = index_by_key(
        ingestion.infer_numeric_types(spark, sample_dir, warehouse), "column_name"
    )
    stored_df = warehouse.read(relations.TYPED_EXPORT).select(
        "row_no", *NUMERIC_COLUMNS
    )
    assert stored_df.dtypes[1:] == [
        (name, inferred_types[name]["chosen_type"]) for name in NUMERIC_COLUMNS
    ]
    doubles_df = ingestion.ingest_with_quarantine(spark, sample_dir, warehouse)
    assert sorted_tuples(stored_df) == sorted_tuples(doubles_df, *stored_df.columns)


def test_sample_export_has_source_headers_and_first_rows(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "trial.csv")
    sample = sorted_tuples(
        profiling.sample_export_head(spark, awkward_dir, rows=25, output=path)
    )
    row_numbers = sorted_tuples(
        inputs.read_table(spark, awkward_dir, inputs.EXPORT_TABLE), "row_no"
    )
    assert [row[:1] for row in sample] == row_numbers[:25]
    assert read_csv_file(path) == [
        list(SOURCE_HEADERS),
        *([field or "" for field in row[1:]] for row in sample),
    ]


def test_contract_loads_from_yaml(tmp_path):
    (tmp_path / "readings.yml").write_text("""
        raw_table: READINGS
        rename_map: {Meter: meter, Year: year, Code: code, Volume: volume}
        string_columns: [meter, code]
        integer_columns: [year]
        numeric_columns: [volume]
        normalize: {strip_whitespace: true, uppercase: [code]}
        na_like_values: [UNK]
        pk_candidate: [meter, year]
        validations: {non_null: [meter, year], non_negative_numeric: [volume]}
        """)
    assert ColumnContract.from_yaml(str(tmp_path / "readings.yml")) == READINGS_CONTRACT


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"key": ("typo",)}, "no header maps to"),
        ({"non_negative": ("county",)}, "must be numeric"),
        ({"headers": {"A": "same", "B": "same"}}, "same column"),
        ({"headers": {"A": "two words"}}, "snake case"),
        ({"headers": {"A": "file_id"}}, "reserved"),
    ],
)
def test_inconsistent_contract_is_rejected(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(FILING_CONTRACT, **change)


def test_router_parses_each_record_once_regardless_of_rule_count(spark, tmp_path):
    (tmp_path / "readings.csv").write_text(f'{HEADER}\n"a,1",2020,x,5\nb,2020,x,-5\n')
    records_df = read_delivery(spark, READINGS_CONTRACT, str(tmp_path)).records
    routed_dfs = loading.RecordRouter(READINGS_CONTRACT).split(records_df)
    assert [plan_text(df).count("split(record#") for df in routed_dfs] == [1, 1]
    assert [sorted_tuples(df, "meter") for df in routed_dfs] == [[("a,1",)], [("b",)]]
