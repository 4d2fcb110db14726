"""Staging layer: cast raw filings to standard types, trim attributes and uppercase codes."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from wellmart.filings import (
    COMPANY,
    COUNTY,
    FIELD,
    FORMATION,
    GAS,
    HOLE,
    LOCATION,
    MONTHS,
    OIL,
    STATUS,
    TOWN,
    TYPE,
    WATER,
    WELL,
    WELL_NAME,
    YEAR,
)
from wellmart.plans import descriptions, relations
from wellmart.sources.warehouse import Warehouse


def build_staging(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, then the 16 staging columns, preserving all rows and nulls."""
    bigint_columns = [name for name, dtype in raw_df.dtypes if dtype == "bigint"]
    return raw_df.selectExpr(*keep, *_build_staging_exprs(bigint_columns))


def publish_staging(warehouse: Warehouse, raw_table: str = relations.RAW) -> DataFrame:
    """Publish the staging view. It must be republished if the year column's type changes.

    A ``bigint`` year is selected without a cast to allow predicate pushdown.
    """
    bigint_columns = (
        [YEAR] if (YEAR, "bigint") in warehouse.read(raw_table).dtypes else []
    )
    query = f"SELECT {', '.join(_build_staging_exprs(bigint_columns))} FROM {{raw}}"
    return warehouse.publish_view(
        relations.STAGING, query, descriptions.STAGING, raw=raw_table
    )


def _build_staging_exprs(bigint_columns: Collection[str]) -> list[str]:
    def cast_to_bigint(name: str) -> str:
        # Round first, as a cast alone truncates. Skip bigint columns to allow predicate pushdown.
        return (
            name
            if name in bigint_columns
            else f"try_cast(round({name}) AS bigint) AS {name}"
        )

    text_columns = (COMPANY, COUNTY, TOWN, FIELD, FORMATION, WELL_NAME)
    return [
        *(f"string({name}) AS {name}" for name in (WELL, HOLE)),
        *(f"upper(trim({name})) AS {name}" for name in (STATUS, TYPE)),
        *(f"trim({name}) AS {name}" for name in text_columns),
        cast_to_bigint(MONTHS),
        *(f"double({name}) AS {name}" for name in (GAS, WATER, OIL)),
        cast_to_bigint(YEAR),
        f"trim({LOCATION}) AS {LOCATION}",
    ]
