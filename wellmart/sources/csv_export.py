"""Write and read CSV exports with headers. A round trip loses only the empty/null distinction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wellmart.sources.scratch import create_temp_folder
from wellmart.sources.storage import StoragePath

# By default Spark escapes with backslashes, trims on write and auto-detects the line separator.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_folder(rows: DataFrame, path: str) -> None:
    """Write any number of rows in parallel as part files with headers, overwriting a prior export.

    Raises:
        FileExistsError: The path contains files that are not part of an export. It is not modified.
    """
    file_names = StoragePath(rows.sparkSession, path).names()
    if unexpected_files := [name for name in file_names if not _is_export_file(name)]:
        raise FileExistsError(
            f"{path} is no CSV export: it holds {unexpected_files[0]}"
        )
    rows.write.options(**_CSV_OPTIONS, emptyValue="").csv(path, mode="overwrite")


def write_csv_file(rows: DataFrame, path: str) -> None:
    """Write a sample or summary of bounded size to a single file, preserving row order."""
    spark = rows.sparkSession
    temp_dir = create_temp_folder(spark)
    rows.coalesce(1).write.options(**_CSV_OPTIONS, emptyValue="").csv(
        temp_dir, mode="append"
    )
    (part_file,) = (
        name for name in StoragePath(spark, temp_dir).names() if name.endswith(".csv")
    )
    StoragePath(spark, f"{temp_dir}/{part_file}").copy_to(StoragePath(spark, path))


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an export written by this module. Fails if the header does not match the schema."""
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def _is_export_file(name: str) -> bool:
    is_part_file = name.startswith("part-") and name.endswith(".csv")
    return is_part_file or name in ("_SUCCESS", "_temporary")
