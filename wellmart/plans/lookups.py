"""Manually maintained lookup tables for well status and type codes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, format_string, isnull, lit, when

from wellmart.filings import STATUS, TYPE
from wellmart.operators.joins import lookup_with_default
from wellmart.plans import descriptions, relations
from wellmart.sources.csv_files import split_records
from wellmart.sources.csv_scan import CsvFolder
from wellmart.sources.scratch import materialize
from wellmart.sources.warehouse import Warehouse

# Default description for a source code until a real one is added.
PLACEHOLDER_DESCRIPTION = "Unmapped code %s (from source)"

# Default seed data: codes with a description, and other codes known to appear in filings.
DESCRIBED_CODES = {
    "status": {
        "AC": "Active",
        "IN": "Inactive",
        "NR": "Not Reported",
        "PA": "Plugged & Abandoned",
        "VP": "Voided Permit",
        "UNK": "Unknown / Not Applicable",
    },
    "type": {
        "GD": "Gas Development (generic)",
        "OD": "Oil Development (generic)",
        "NL": "Not Listed / Null",
        "UNK": "Unknown / Other",
    },
}
UNDESCRIBED_CODES = {
    "status": "SI EX PM UL TA UN CA UM CO PB DD TR DC RE DG PI".split(),
    "type": "IW GW GE DW OW DH MS SG ST MM TH BR OE DS".split(),
}


@dataclass(frozen=True)
class CodeLookup:
    """A lookup table mapping ``<kind>_code`` to ``<kind>_desc`` for one filing ``column``."""

    kind: str
    column: str
    relation: str
    unknown: str

    @property
    def name(self) -> str:
        return self.relation.partition(".")[2]

    @property
    def code(self) -> str:
        return f"{self.kind}_code"

    @property
    def schema(self) -> str:
        return f"{self.code} string, {self.kind}_desc string"

    def describe(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Add ``well_<kind>_desc``, defaulting to ``unknown`` if the lookup has no description."""
        output_column = f"well_{self.kind}_desc"
        return lookup_with_default(df, self.column, lookup, output_column, self.unknown)

    def completed(self, staged: DataFrame, lookup: DataFrame) -> DataFrame:
        """Return the lookup with placeholders for unmapped codes and a filing count per code."""
        filing_counts = (
            staged.filter(col(self.column) != "")
            .groupBy(col(self.column).alias("code"))
            .agg(count("*").alias("filings"))
        )
        known_codes = lookup.toDF("code", "description").withColumn("listed", lit(True))
        is_new = isnull("listed")
        return known_codes.join(filing_counts, "code", "full").select(
            lit(self.kind).alias("lookup"),
            "code",
            when(is_new, format_string(PLACEHOLDER_DESCRIPTION, "code"))
            .otherwise(col("description"))
            .alias("description"),
            is_new.alias("is_new"),
            coalesce("filings", lit(0)).alias("filings"),
        )

    def load(self, warehouse: Warehouse, folder: str | None = None) -> DataFrame:
        """Create or replace the lookup table from ``<folder>/<name>.csv`` or the seed data."""
        spark = warehouse.spark
        lookup = self._from_csv(spark, folder) if folder else self._standard(spark)
        return warehouse.write(
            self.relation, lookup, about=descriptions.describe_code_lookup(self.kind)
        )

    def _from_csv(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the CSV verbatim, without null markers, since ``UNK`` is a valid code here.

        Raises ``ValueError`` if a record has extra fields, e.g. from an unquoted comma.
        """
        path = f"{folder}/{self.name}.csv"
        records = split_records(CsvFolder(spark, path).blocks()).select(
            "record_no", "fields"
        )
        records = materialize(records.coalesce(1))
        if malformed := records.filter("size(fields) > 2").first():
            raise ValueError(
                f"Record {malformed.record_no} of {path} has more than two fields"
            )
        return records.selectExpr(
            f"fields[0] AS {self.code}",
            f"nullif(get(fields, 1), '') AS {self.kind}_desc",
        ).filter(f"{self.code} != ''")

    def _standard(self, spark: SparkSession) -> DataFrame:
        placeholders = [
            (code, PLACEHOLDER_DESCRIPTION % code)
            for code in UNDESCRIBED_CODES[self.kind]
        ]
        rows = [*DESCRIBED_CODES[self.kind].items(), *placeholders]
        return spark.createDataFrame(rows, self.schema).repartition(1)


# The last argument is the fallback for codes that have no description in the lookup.
STATUS_LOOKUP = CodeLookup(
    "status", STATUS, relations.STATUS_CODES, "Unknown / Not Applicable"
)
TYPE_LOOKUP = CodeLookup("type", TYPE, relations.TYPE_CODES, "Unknown / Other")
CODE_LOOKUPS = (STATUS_LOOKUP, TYPE_LOOKUP)
