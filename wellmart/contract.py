"""The column contract: how a delivery's columns are renamed, cleaned, cast and validated."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum
from typing import Any

from wellmart.settings import read_yaml

# Strings that spreadsheets, databases and DataFrame libraries write for a missing value.
DEFAULT_NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Metadata columns that the loader adds alongside the contract's columns.
RESERVED_COLUMNS = (
    "file_id",
    "file_name",
    "record_no",
    "row_no",
    "field_count",
    "too_long",
    "unmapped",
    "reason",
    "outcome",
)


class SourceFormat(StrEnum):
    """Supported input formats for a delivery."""

    CSV = "csv"
    """CSV files of any size, each with its own delimiter and header."""
    MIXED_CSV = "mixed_csv"
    """Equivalent to ``CSV``, kept for backward compatibility with existing contracts."""
    FILE_TABLE = "file_table"
    """A Parquet table ``(file_id, file_name, content)`` with one CSV file per row."""
    FIELD_TABLE = "field_table"
    """A Parquet table of one export already parsed into string columns, with ``row_no``."""


@dataclass(frozen=True)
class ColumnContract:
    """The schema, cleaning rules and validation rules that the loader applies to a delivery.

    Attributes:
        table: Name of the target table in the raw layer.
        headers: Mapping of source header to column name, in raw table column order.
        source: Default input path, used unless the caller provides one.
        source_format: Input format of the delivery.
        delimiter: The field delimiter; None detects it from the header.
        markers: Source-specific null markers, in addition to the defaults.
        stripped: Columns trimmed of leading and trailing whitespace.
        upper_cased: Code columns that are upper-cased.
        numeric: Columns that are parsed as numbers.
        key: Columns that should uniquely identify a row.
        non_null: Columns in which a null causes the file to be rejected.
        non_negative: Columns in which a negative value causes the file to be rejected.
        enforce_unique: Whether a duplicate key fails the load instead of only warning.
    """

    table: str
    headers: Mapping[str, str]
    source: str | None = None
    source_format: SourceFormat = SourceFormat.CSV
    delimiter: str | None = None
    markers: tuple[str, ...] = ()
    stripped: tuple[str, ...] = ()
    upper_cased: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    non_null: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    enforce_unique: bool = False

    def __post_init__(self) -> None:
        for name in self.columns:
            if name in RESERVED_COLUMNS or not re.fullmatch(r"[a-z][a-z0-9_]*", name):
                raise ValueError(
                    f"The column name {name!r} is reserved or not in snake case"
                )
        if len(set(self.columns)) < len(self.columns):
            raise ValueError("Two source headers map to the same column")
        rule_columns = {
            *self.stripped,
            *self.upper_cased,
            *self.numeric,
            *self.key,
            *self.non_null,
        }
        if unknown := rule_columns - set(self.columns):
            raise ValueError(
                f"Rules name columns that no header maps to: {sorted(unknown)}"
            )
        if non_numeric := set(self.non_negative) - set(self.numeric):
            raise ValueError(
                f"Non-negative columns must be numeric: {sorted(non_numeric)}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names, in raw table order."""
        return tuple(self.headers.values())

    @property
    def all_markers(self) -> tuple[str, ...]:
        """The default and source-specific markers that cleaning converts to null."""
        return tuple(dict.fromkeys(DEFAULT_NULL_MARKERS + self.markers))

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> ColumnContract:
        """Build a contract from a parsed contract file. See the README for the supported keys."""

        def collect_values(section: Mapping[str, Any], *keys: str) -> tuple[str, ...]:
            return tuple(value for key in keys for value in section.get(key) or ())

        normalize = config.get("normalize") or {}
        rules = config.get("validations") or {}
        return cls(
            table=config["raw_table"].lower(),
            headers=dict(config["rename_map"]),
            source=config.get("source_file"),
            source_format=SourceFormat(config.get("source_format", "csv")),
            delimiter=config.get("delimiter"),
            markers=collect_values(config, "na_like_values"),
            stripped=(
                collect_values(config, "string_columns")
                if normalize.get("strip_whitespace")
                else ()
            ),
            upper_cased=collect_values(normalize, "uppercase"),
            numeric=collect_values(config, "integer_columns", "numeric_columns"),
            key=collect_values(config, "pk_candidate"),
            non_null=collect_values(rules, "non_null"),
            non_negative=collect_values(rules, "non_negative_numeric"),
            enforce_unique=bool(rules.get("enforce_unique_in_raw")),
        )

    @classmethod
    def from_yaml(cls, path: str) -> ColumnContract:
        """Read a contract from a YAML file with the structure that ``from_dict`` expects."""
        return cls.from_dict(read_yaml(path))
