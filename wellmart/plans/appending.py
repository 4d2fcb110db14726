"""Append-only raw table with schema evolution for headers that are not in the column contract."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    left,
    lit,
    lower,
    map_from_arrays,
    md5,
    regexp_replace,
)

from wellmart.contract import ColumnContract
from wellmart.operators import gates
from wellmart.operators.cleaning import clean
from wellmart.plans.loading import LoadRefused
from wellmart.sources.deliveries import RECORD_ORDER, Delivery
from wellmart.sources.scratch import materialize
from wellmart.sources.versions import BATCH_ID
from wellmart.sources.warehouse import Warehouse

# More unknown headers than this indicates malformed input, such as files without a header row.
MAX_EXTRA_COLUMNS = 1_000


class AppendOnlyRawTable:
    """Raw table that ingests each accepted file once, with one partition per delivery.

    Extra columns are added as strings, with the source header as the column comment. Existing rows
    are not rewritten and read them as null. ``<table>_headers`` lists each file's extra headers.
    Numeric columns are doubles because a later delivery may introduce fractional values.
    """

    def __init__(self, warehouse: Warehouse, contract: ColumnContract):
        self.warehouse = warehouse
        self.contract = contract
        self.relation = f"raw.{contract.table}_appended"
        self.headers = f"{self.relation}_headers"

    def append(self, delivery: Delivery) -> DataFrame:
        """Append new files that satisfy the contract and return the verdicts for all new files.

        A delivery is committed only once fully written; the next one overwrites a partial write.

        Raises:
            LoadRefused: The delivery has more than ``MAX_EXTRA_COLUMNS`` unknown headers.
        """
        batch_id = self._deliveries()
        files = delivery.files
        records = delivery.records
        if batch_id:
            loaded_file_ids = materialize(self.read().select("file_id").distinct())
            files = files.join(loaded_file_ids, "file_id", "left_anti")
            records = records.join(loaded_file_ids, "file_id", "left_anti")
        cleaned = materialize(clean(records, self.contract))
        verdicts = materialize(gates.validate_files(files, cleaned, self.contract))
        accepted_files = verdicts.filter(col("verdict").isin(*gates.ACCEPTING_VERDICTS))
        accepted_rows = cleaned.join(accepted_files, "file_id", "left_semi")

        headers = accepted_rows.selectExpr(
            "file_id", "explode(map_keys(unmapped)) AS header_name"
        )
        headers = materialize(
            headers.distinct().withColumn("stored_name", _storage_column_name())
        )
        extra_columns = sorted(
            headers.drop("file_id").distinct().take(MAX_EXTRA_COLUMNS + 1)
        )
        if len(extra_columns) > MAX_EXTRA_COLUMNS:
            raise LoadRefused(f"Over {MAX_EXTRA_COLUMNS} headers are unknown", headers)
        batch_df = accepted_rows.select(
            *RECORD_ORDER,
            *self.contract.columns,
            *(
                col("unmapped")[header].alias(name, metadata={"comment": header})
                for header, name in extra_columns
            ),
        )
        self.warehouse.write_partition(self.headers, headers, BATCH_ID, batch_id)
        self.warehouse.add_columns(self.relation, batch_df.schema, BATCH_ID)
        self.warehouse.write_partition(self.relation, batch_df, BATCH_ID, batch_id)
        return verdicts

    def read(self) -> DataFrame:
        """Return the rows of all committed deliveries."""
        return self._complete(self.relation)

    def extra_values(self) -> DataFrame:
        """Unpivot extra columns to one row per record and extra header in its file.

        Records from files without extra headers appear once, with a null header and value.
        """
        df = self.read()
        extra_columns = df.drop(*RECORD_ORDER, *self.contract.columns).columns
        value_map = map_from_arrays(lit(extra_columns), array(*extra_columns)).cast(
            "map<string, string>"
        )
        return df.join(self._complete(self.headers), "file_id", "left").select(
            *RECORD_ORDER,
            *self.contract.key,
            "header_name",
            "stored_name",
            value_map[col("stored_name")].alias("extra_value"),
        )

    def _complete(self, relation: str) -> DataFrame:
        return (
            self.warehouse.read(relation)
            .filter(col(BATCH_ID) < self._deliveries())
            .drop(BATCH_ID)
        )

    def _deliveries(self) -> int:
        with suppress(LookupError):
            return self.warehouse.last_complete_partition(self.relation, BATCH_ID) + 1
        return 0


def _storage_column_name() -> Column:
    """Sanitize a header into a column name, with a hash so ``Note`` and ``NOTE`` do not collide."""
    sanitized = lower(
        regexp_replace(left("header_name", lit(40)), "[^A-Za-z0-9]+", "_")
    )
    return concat_ws("_", lit("extra"), sanitized, left(md5("header_name"), lit(12)))
