"""The command line: look at, load, refresh, check and explore a delivery, or run a job.

The exit status is 1 if a load was refused or a check of severity ``error`` failed.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wellmart.contract import ColumnContract, SourceFormat
from wellmart.filings import FILING_CONTRACT
from wellmart.jobs.catalogue import all_jobs, get_job_summary
from wellmart.operators import gates
from wellmart.plans import (
    exploration,
    loading,
    profiles,
    quality,
    refresh,
    relations,
    vetting,
)
from wellmart.plans.appending import AppendOnlyRawTable
from wellmart.plans.increments import IncrementalStarSchema
from wellmart.session import start_session
from wellmart.settings import read_yaml
from wellmart.sources.deliveries import read_delivery
from wellmart.sources.scratch import materialize
from wellmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wellmart").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except loading.LoadRefused as refusal:
        log.error("%s", refusal)
        _show(refusal.evidence)
        return 1


def _profile(options: argparse.Namespace) -> None:
    """Show and store what CSV files hold, before a contract is written for them."""
    warehouse = _open_warehouse(options)
    if options.mixed:
        shapes = profiles.publish_folder_profiles(
            warehouse, options.input, options.delimiter
        )
        _show(shapes.drop("preview"))
    else:
        profile = profiles.publish_export_profile(
            warehouse, options.input, options.delimiter
        )
        print(f"Delimiter: {profile.delimiter!r}")
        _show(profile.preview)
        _show(profile.null_counts)


def _sample(options: argparse.Namespace) -> None:
    """Copy the header and first records of a CSV export to a trial file."""
    profiles.write_head_sample(
        _get_session(options),
        options.input,
        options.output,
        options.rows,
        options.delimiter,
    )


def _vet(options: argparse.Namespace) -> int:
    """Profile and sample each file of a folder and try the loader on it, without loading."""
    files = vetting.validate_folder(
        _open_warehouse(options),
        options.input,
        _contract(options),
        options.rows,
        options.delimiter,
    )
    return _show_verdicts(files)


def _append(options: argparse.Namespace) -> int:
    """Add a delivery's new files to a raw table that gains a column for each unknown header."""
    warehouse = _open_warehouse(options)
    contract = _contract(options)
    delivery = read_delivery(warehouse.spark, contract, options.input)
    verdicts = AppendOnlyRawTable(warehouse, contract).append(delivery)
    return _show_verdicts(verdicts.select("file_name", "records", "verdict"))


def _load(options: argparse.Namespace) -> int:
    """Clean and validate a delivery and replace the raw table with it."""
    warehouse = _open_warehouse(options)
    contract = _contract(options)
    if options.quarantine:
        records = read_delivery(warehouse.spark, contract, options.input).records
        _show(
            loading.load_with_quarantine(warehouse, records, contract)
            .groupBy("outcome")
            .count()
        )
        return 0
    result = loading.load(warehouse, contract, options.input, options.dry_run)
    _show(gates.build_rule_report(result.verdicts, contract))
    return int(result.refusal is not None)


def _refresh(options: argparse.Namespace) -> int:
    """Load a delivery, then rebuild, check and document the marts."""
    warehouse = _open_warehouse(options)
    contract = _contract(options)
    built = refresh.refresh(
        warehouse, contract, options.input, options.codes, options.as_of
    )
    status = _show_check_results(materialize(built))
    if options.dashboards:
        status |= _show_check_results(
            refresh.publish_dashboards(warehouse, options.as_of)
        )
    return status


def _revise(options: argparse.Namespace) -> None:
    """Apply late filings, corrections and withdrawals to a refreshed warehouse's star."""
    star = IncrementalStarSchema(_open_refreshed_warehouse(options), options.as_of)
    if not star.resume():
        star.publish()
    star.apply(star.warehouse.spark.read.parquet(options.reports))


def _check(options: argparse.Namespace) -> int:
    """Run the checks on a refreshed warehouse again, together with any of your own."""
    warehouse = _open_refreshed_warehouse(options)
    suites = [quality.staging_suite(options.as_of), *quality.mart_suites(warehouse)]
    if options.checks:
        suites += quality.build_suites_from_config(
            warehouse, read_yaml(options.checks), options.as_of
        )
    report = quality.run_suites(warehouse, suites, relations.CHECK_REPORT)
    return _show_check_results(report.filter("status != 'pass'"))


def _explore(options: argparse.Namespace) -> None:
    """Export the well-years and their summaries as CSV, from the marts or their last snapshot."""
    _show(
        exploration.export_exploration(
            _open_refreshed_warehouse(options), options.offline
        )
    )


def _run(options: argparse.Namespace) -> None:
    """Run one ready-made job on a folder of input tables."""
    job = all_jobs()[options.job]
    given = {
        "warehouse": options.warehouse and _open_warehouse(options),
        "as_of": options.as_of,
    }
    settings = {name: value for name, value in given.items() if value}
    if unused := settings.keys() - inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} takes no {' or '.join(sorted(unused))}")
    result = job(_get_session(options), options.data_dir, **settings)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in all_jobs().items():
        print(f"{name:30}{get_job_summary(job)}")


def _get_session(options: argparse.Namespace) -> SparkSession:
    return start_session(options.master)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(options), options.warehouse, options.prefix)


def _open_refreshed_warehouse(options: argparse.Namespace) -> Warehouse:
    """Without a lasting metastore, the views ended with the application that published them."""
    warehouse = _open_warehouse(options)
    if warehouse.exists(relations.RAW) and not warehouse.exists(relations.WELL_YEARS):
        refresh.publish_views(warehouse)
        IncrementalStarSchema(warehouse, getattr(options, "as_of", None)).resume()
    return warehouse


def _contract(options: argparse.Namespace) -> ColumnContract:
    contract = (
        ColumnContract.from_yaml(options.contract)
        if options.contract
        else FILING_CONTRACT
    )
    return replace(contract, source_format=options.format or contract.source_format)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)


def _show_verdicts(files: DataFrame) -> int:
    _show(files.orderBy("file_name"))
    return int(
        not files.filter(files["verdict"].isin(*gates.REJECTING_VERDICTS)).isEmpty()
    )


def _show_check_results(report: DataFrame) -> int:
    _show(report)
    return int(not report.filter("status = 'error'").isEmpty())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wellmart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that Spark is set to"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function: Callable, *shared: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            function.__name__.lstrip("_"),
            help=function.__doc__,
            description=function.__doc__,
        )
        added.set_defaults(command=function)
        for add_options in shared:
            add_options(added)
        return added

    profile = command(_profile, _csv_options, _warehouse_options)
    profile.add_argument(
        "--mixed",
        action="store_true",
        help="each file has a delimiter and header of its own",
    )

    sample = command(_sample, _csv_options)
    sample.add_argument("output", help="the CSV file to write")
    sample.add_argument("--rows", type=int, default=profiles.SAMPLE_RECORDS)

    vet = command(_vet, _csv_options, _warehouse_options)
    vet.add_argument(
        "--contract", help="a YAML column contract; by default that of filings"
    )
    vet.add_argument("--rows", type=int, default=profiles.SAMPLE_RECORDS)
    vet.set_defaults(format=None)

    command(_append, _delivery_options, _warehouse_options)

    load = command(
        _load, _delivery_options, _warehouse_options
    ).add_mutually_exclusive_group()
    load.add_argument(
        "--dry-run", action="store_true", help="validate, but change no table"
    )
    load.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad records aside instead of refusing files",
    )

    rebuild = command(_refresh, _delivery_options, _warehouse_options, _as_of_option)
    rebuild.add_argument(
        "--codes", help="folder with code lists as CSV; by default standard ones"
    )
    rebuild.add_argument(
        "--dashboards", action="store_true", help="also build the fact and KPIs"
    )

    revise = command(_revise, _warehouse_options, _as_of_option)
    revise.add_argument("reports", help="a batch of late reports as Parquet")

    check = command(_check, _warehouse_options, _as_of_option)
    check.add_argument("--checks", help="a YAML file with further checks per relation")

    explore = command(_explore, _warehouse_options)
    explore.add_argument(
        "--offline", action="store_true", help="use the snapshot, not the marts"
    )

    command(_jobs)

    run = command(_run, _as_of_option)
    run.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name from `wellmart jobs`"
    )
    run.add_argument("data_dir", help="folder with the input tables as Parquet")
    run.add_argument(
        "--output", help="new folder for the result as Parquet, instead of showing it"
    )
    _warehouse_options(run, required=False)
    return parser


def _csv_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="a CSV file, folder or glob")
    parser.add_argument("--delimiter", help="by default detected")


def _delivery_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", nargs="?", help="by default the contract's source")
    parser.add_argument(
        "--contract", help="a YAML column contract; by default that of filings"
    )
    parser.add_argument("--format", type=SourceFormat, choices=list(SourceFormat))


def _warehouse_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--warehouse", required=required, help="root folder of tables and exports"
    )
    parser.add_argument(
        "--prefix", default="", help="put before the name of each catalog schema"
    )


def _as_of_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the date taken as today"
    )
