"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import csv
import inspect
import io
import itertools
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from operator import itemgetter
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from wellmart.filings import GAS, MONTHS, OIL, SOURCE_HEADERS, WATER, WELL, YEAR
from wellmart.jobs import inputs
from wellmart.jobs.catalogue import all_jobs

# End of the last year in the sample tables. The SQL statements assume this date.
AS_OF = date(2024, 12, 31)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(
    schema: str, rows: Iterable[Mapping[str, Any] | Sequence[Any]]
) -> pa.Table:
    types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def make_filing(
    well, year, oil=None, months=None, gas=None, water=None, **extra_fields
) -> dict[str, Any]:
    return {
        WELL: well,
        YEAR: year,
        OIL: oil,
        MONTHS: months,
        GAS: gas,
        WATER: water,
        **extra_fields,
    }


def report(
    report_id, report_kind, filed: str, filing: Mapping, received: str | None = None
) -> dict:
    filed_at, received_at = (
        datetime.fromisoformat(text).replace(tzinfo=UTC)
        for text in (filed, received or filed)
    )
    timestamps = {"filed_at": filed_at, "received_at": received_at}
    return {"report_id": report_id, "report_kind": report_kind, **timestamps, **filing}


def csv_text(
    filings: Iterable[Mapping],
    headers: Sequence[str] = tuple(SOURCE_HEADERS),
    **dialect,
):
    """Serialize filings to CSV text with the given headers, using the standard library."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(headers)
    writer.writerows(
        [row.get(SOURCE_HEADERS.get(h, h)) for h in headers] for row in filings
    )
    return buffer.getvalue()


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write the input tables as Parquet files. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in inputs.SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), inputs.table_path(data_dir, name)
        )
    return str(data_dir)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def read_csv_file(uri: str) -> list[list[str]]:
    with local_path(uri).open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def run_job(
    spark: SparkSession, name: str, data_dir: str, *arguments: Any
) -> DataFrame:
    """Run a built-in job by name, passing ``AS_OF`` if it accepts an ``as_of`` date."""
    job = all_jobs()[name]
    as_of_kwargs = (
        {"as_of": AS_OF} if "as_of" in inspect.signature(job).parameters else {}
    )
    return job(spark, data_dir, *arguments, **as_of_kwargs)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the input tables as views."""
    with duckdb.connect() as connection:
        for table in inputs.SCHEMAS:
            connection.read_parquet(inputs.table_path(data_dir, table)).create_view(
                table
            )
        return connection.sql(query).to_arrow_table()


def sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.select(columns or table.column_names)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [(value is not None, _round_float(value)) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing doubles to ~9 digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    # Sort by double columns last so that rounding differences do not misalign the rows.
    sort_columns = [
        field.name
        for field in sorted(actual.schema, key=lambda f: f.type == pa.float64())
    ]
    for left, right in zip(
        sorted_tuples(actual, *sort_columns),
        sorted_tuples(expected, *sort_columns),
        strict=True,
    ):
        assert all(map(_is_close, left, right)), f"{sort_columns}\n{left}\n{right}"


def index_by_key(
    data: DataFrame | pa.Table, *key_columns: str
) -> dict[Any, dict[str, Any]]:
    """Index rows by a key, which must be unique. Single-column keys are scalars, not tuples."""
    records = (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()
    records_by_key = {itemgetter(*key_columns)(record): record for record in records}
    assert len(records_by_key) == len(records)
    return records_by_key


def data_files(uri: str) -> set[Path]:
    """Return the Parquet part files under a directory. Spark uses new names on every write."""
    return set(local_path(uri).rglob("part-*.parquet"))


def plan_text(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffled_rows(df: DataFrame) -> float:
    """Run a query and sum its shuffle row counts, each accurate to three significant digits."""
    df.collect()
    return sum(
        map(float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan_text(df)))
    )


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping(owner: type, method: str, after_calls: int = 0) -> Iterator[None]:
    """Patch a method to raise after ``after_calls`` calls, and assert that the failure occurs."""
    original = getattr(owner, method)
    call_counter = itertools.count()

    def call_or_crash(*arguments: Any, **kwargs: Any) -> Any:
        if next(call_counter) >= after_calls:
            raise SimulatedCrash("stopped on purpose")
        return original(*arguments, **kwargs)

    with patch.object(owner, method, call_or_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _round_float(value: Any) -> Any:
    return float(f"{value:.9g}") if isinstance(value, float) else value


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
