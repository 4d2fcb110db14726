"""Generate documentation for published relations from catalog metadata."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from wellmart.plans.descriptions import UPSTREAM_RELATIONS
from wellmart.session import run_concurrently
from wellmart.sources.storage import StoragePath
from wellmart.sources.warehouse import Warehouse

CATALOG_FILE = "catalog.json"
DICTIONARY_FILE = "data_dictionary.md"

_STATUS_SEVERITY_ORDER = ("unchecked", "pass", "warn", "error")

_SCHEMA = pa.schema(
    {
        "relation": pa.string(),
        "kind": pa.string(),
        "column_position": pa.int32(),
        "column_name": pa.string(),
        "data_type": pa.string(),
        "row_count": pa.int64(),
        "size_bytes": pa.int64(),
    }
)


def write_catalog(warehouse: Warehouse, labelled: Mapping[str, str]) -> DataFrame:
    """Describe the relations in the export ``catalog.json``, and return one row per column.

    Tables are analysed on the way, so the optimiser also learns their row counts and sizes.
    """
    metadata = run_concurrently(
        warehouse.spark,
        *(partial(_describe_relation, warehouse, name) for name in labelled.values()),
    )
    catalog = dict(zip(labelled, metadata, strict=True))
    path = StoragePath(warehouse.spark, warehouse.export_path(CATALOG_FILE))
    path.write_text(json.dumps(catalog, indent=2))
    rows = [
        {"relation": label, **entry, **column}
        for label, entry in catalog.items()
        for column in entry["columns"]
    ]
    return warehouse.spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA))


class _CatalogEntry(NamedTuple):
    relation: str
    column_name: str
    relation_description: str | None
    column_description: str | None
    parents: str | None
    check_names: str | None
    status: str


def write_data_dictionary(
    warehouse: Warehouse, labelled: Mapping[str, str], check_report: DataFrame
) -> DataFrame:
    """Export ``data_dictionary.md`` and return one row per relation and column.

    Descriptions are read from the catalog. ``check_report`` has one row per declared check.
    Multi-column checks apply to each of their columns, and a column shows its most severe status.
    """
    checks_by_column = defaultdict(list)
    for check in check_report.collect():
        for column in check.column_name.split(","):
            checks_by_column[check.relation, column].append(check)
    entries = []
    for label, relation in labelled.items():
        schema = warehouse.read(relation).schema
        description = warehouse.spark.catalog.getTable(
            warehouse.name(relation)
        ).description
        for field in schema:
            checks = checks_by_column[label, field.name]
            entry = _CatalogEntry(
                label,
                field.name.lower(),
                description,
                field.metadata.get("comment"),
                ",".join(UPSTREAM_RELATIONS.get(label, ())) or None,
                ",".join(sorted(check.check_name for check in checks)) or None,
                max(
                    ["unchecked", *(check.status for check in checks)],
                    key=_STATUS_SEVERITY_ORDER.index,
                ),
            )
            entries.append(entry)
    path = StoragePath(warehouse.spark, warehouse.export_path(DICTIONARY_FILE))
    path.write_text(_render_markdown(entries))
    output_schema = pa.schema(dict.fromkeys(_CatalogEntry._fields, pa.string()))
    table = pa.Table.from_pylist([entry._asdict() for entry in entries], output_schema)
    return warehouse.spark.createDataFrame(table)


def _render_markdown(entries: list[_CatalogEntry]) -> str:
    lines = ["# Data dictionary"]
    by_relation = groupby(
        entries, lambda e: (e.relation, e.relation_description, e.parents)
    )
    for (relation, description, parents), columns in by_relation:
        lines += ["", f"## {relation}", "", description or "Not described."]
        lines += [f"Built from: {parents}."] if parents else []
        lines += ["", "| Column | Meaning | Checks | Status |", "|---|---|---|---|"]
        for entry in columns:
            cells = (
                entry.column_name,
                entry.column_description,
                entry.check_names,
                entry.status,
            )
            lines.append(f"| {' | '.join(cell or '' for cell in cells)} |")
    return "\n".join([*lines, ""])


def _describe_relation(warehouse: Warehouse, relation: str) -> dict[str, Any]:
    spark = warehouse.spark
    name = warehouse.name(relation)
    columns = [
        {
            "column_position": position,
            "column_name": column.lower(),
            "data_type": data_type,
        }
        for position, (column, data_type) in enumerate(
            warehouse.read(relation).dtypes, start=1
        )
    ]
    if spark.catalog.getTable(name).tableType == "VIEW":
        return {"kind": "view", "columns": columns}
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    statistics = json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])[
        "statistics"
    ]
    return {
        "kind": "table",
        "row_count": statistics["num_rows"],
        "size_bytes": statistics["size_in_bytes"],
        "columns": columns,
    }
