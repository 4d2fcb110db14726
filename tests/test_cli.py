"""Tests for the CLI commands, in the order of a typical user workflow."""

from __future__ import annotations

import itertools

import pytest

from tests.support import csv_text, make_filing, read_csv_file, report, write_tables
from wellmart.cli import main
from wellmart.filings import SOURCE_HEADERS

FILINGS = [
    make_filing("001", 2023, 10, 12, town="NA"),
    make_filing("001", 2024, 4, 12, town="UNK"),
]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("wellmart.cli.start_session", lambda master: spark)


@pytest.fixture
def export(tmp_path):
    def write_export(filings=FILINGS) -> str:
        (tmp_path / "export.csv").write_text(
            csv_text(filings, delimiter=";"), newline=""
        )
        return str(tmp_path / "export.csv")

    return write_export


@pytest.fixture
def command(warehouse):
    """Run each command with an empty catalog to simulate separate Spark applications."""
    run_counter = itertools.count()

    def run_command(*args: str) -> int:
        prefix = f"{warehouse.prefix}{next(run_counter)}_"
        return main([*args, "--warehouse", warehouse.root, "--prefix", prefix])

    return run_command


def test_profile_prints_delimiter_preview_and_counts(command, export, capsys):
    assert command("profile", export()) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "Delimiter:';'" in stdout
        and "|UNK|" in stdout
        and "|11|Town|2|1|2|1|" in stdout
    )
    assert command("profile", export(), "--mixed") == 0
    assert "|18|2|0|0|" in capsys.readouterr().out.replace(" ", "")


def test_sample_copies_first_records(export, tmp_path):
    assert main(["sample", export(), str(tmp_path / "trial.csv"), "--rows", "1"]) == 0
    header, record = read_csv_file(str(tmp_path / "trial.csv"))
    assert (header, record[0], record[header.index("Town")]) == (
        list(SOURCE_HEADERS),
        "001",
        "",
    )


def test_load_exit_code_indicates_whether_input_is_accepted(command, export, warehouse):
    assert command("load", export(), "--dry-run") == 0
    invalid_path = export([*FILINGS, make_filing("002", 2024, -1)])
    assert command("load", invalid_path, "--dry-run") == 1
    assert command("load", invalid_path, "--format", "mixed_csv") == 1
    assert not warehouse.exists("raw.annual_production")
    assert command("load", invalid_path, "--quarantine") == 0
    assert warehouse.read("raw.annual_production").count() == 2


def test_vet_and_append_exit_codes_indicate_whether_file_is_rejected(
    command, export, warehouse
):
    assert (
        command("vet", export([*FILINGS, make_filing("002", 2024, -1)]), "--rows", "1")
        == 1
    )
    assert command("append", export()) == 0
    assert warehouse.read("raw.annual_production_appended").count() == 2


def test_refresh_check_explore_and_revise_end_to_end(
    command, export, warehouse, tmp_path
):
    for kind in ("status", "type"):
        (tmp_path / f"well_{kind}_codes.csv").write_text(
            f"{kind}_code,{kind}_desc\nAA,Any\n"
        )
    assert (
        command("refresh", export(), "--codes", str(tmp_path), "--as-of", "2023-12-31")
        == 1
    )
    assert command("refresh", export(), "--dashboards") == 0
    status_codes = dict(warehouse.read("marts.well_status_codes").collect())
    assert (status_codes["AC"], status_codes["SI"]) == (
        "Active",
        "Unmapped code SI (from source)",
    )
    (tmp_path / "checks.yml").write_text(
        "marts.dim_well: [{check: not_null, column: county}]"
    )
    assert command("check") == 0
    assert command("check", "--checks", str(tmp_path / "checks.yml")) == 1
    assert command("explore") == 0
    assert command("explore", "--offline") == 0
    assert read_csv_file(warehouse.export_path("yearly_oil_series.csv"))[2] == [
        "2024-01-01",
        "4.0",
    ]

    late_report = report(1, "late", "2025-01-01", make_filing("001", 2024, 3))
    reports_path = f"{write_tables(tmp_path / 'late', late_reports=[late_report])}/late_reports.parquet"
    assert command("revise", reports_path) == command("explore") == 0
    assert read_csv_file(warehouse.export_path("yearly_oil_series.csv"))[2] == [
        "2024-01-01",
        "7.0",
    ]


def test_jobs_can_be_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "build_dim_year" in capsys.readouterr().out
    output_path = str(tmp_path / "years")
    args = [awkward_dir, "--as-of", "2016-05-01", "--output", output_path]
    assert main(["run", "build_dim_year", *args]) == 0
    assert (
        spark.read.parquet(output_path).filter("is_current_year").first().year == 2016
    )
    with pytest.raises(SystemExit, match="takes no as_of"):
        main(["run", "yearly_totals", *args])
