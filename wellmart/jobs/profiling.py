"""Jobs that profile source files and the raw table before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellmart.filings import (
    COMPANY,
    COUNTY,
    FIELD,
    FILING_CONTRACT,
    FORMATION,
    SOURCE_HEADERS,
    VOLUMES,
    WELL,
    YEAR,
)
from wellmart.jobs import inputs
from wellmart.jobs.inputs import EXPORT_TABLE, FILES_TABLE, RAW_TABLE
from wellmart.operators import cleaning, csv_profile, ranking, sampling, sketches
from wellmart.plans import estimates, relations, star
from wellmart.plans.profiles import SAMPLE_RECORDS, publish_profiles
from wellmart.sources.csv_export import write_csv_file, write_csv_folder
from wellmart.sources.csv_files import scan_files
from wellmart.sources.scratch import materialize
from wellmart.sources.warehouse import Warehouse


def scan_csv_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all source file records as strings, regardless of CSV dialect or column order.

    This shows the data as submitted: fields are only unquoted, and no file is rejected. Columns
    are matched by header name, and ``field_count`` identifies ragged records.
    """
    files = inputs.read_table(spark, data_dir, FILES_TABLE)
    return scan_files(files, SOURCE_HEADERS).drop("too_long", "unmapped")


def detect_csv_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's delimiter from how consistently the candidates occur across its lines.

    The loader uses only the header, so this cross-checks it using the first 65,536 characters.
    A low ratio of ``agreeing_lines`` to ``sampled_lines`` indicates low confidence.
    """
    return csv_profile.detect_delimiters(
        inputs.read_table(spark, data_dir, FILES_TABLE)
    )


def profile_csv_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    delimiter: str | None = None,
) -> DataFrame:
    """Profile each file's delimiter, header and records, and write a preview and null counts.

    Returns one row per file, including empty files, with exact counts of records that have fewer or
    more fields than the header. Pass ``delimiter`` to override the one inferred from the header.
    """
    block_profiles = csv_profile.profile_blocks(
        inputs.read_table(spark, data_dir, FILES_TABLE), delimiter
    )
    file_profiles = publish_profiles(
        warehouse or Warehouse.trial(spark), block_profiles
    )
    return file_profiles.drop("characters", "preview")


def profile_csv_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per file and column, in the first 5,000 records and overall.

    A value is missing if it is absent, empty or a generic null marker such as ``N/A``. Comparing
    the two counts shows whether the start of a file is a representative sample.
    """
    files = inputs.read_table(spark, data_dir, FILES_TABLE)
    return csv_profile.null_counts(csv_profile.profile_blocks(files))


def profile_export_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the large export's missing values per column, in the first 5,000 rows and overall.

    A value is missing if it is null or a generic null marker such as ``N/A``. Source-specific
    markers such as ``UNK`` still count as values, since no contract defines them at this stage.
    """
    return csv_profile.field_null_counts(
        inputs.read_table(spark, data_dir, EXPORT_TABLE), ["row_no"]
    )


def suggest_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer from the full export which columns a contract should parse as numeric.

    Well and hole numbers look numeric but must remain strings to preserve leading zeros.
    """
    export_df = inputs.read_table(spark, data_dir, EXPORT_TABLE)
    return csv_profile.infer_column_types(
        export_df, FILING_CONTRACT.columns, FILING_CONTRACT.all_markers
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing, extra and reordered headers in each file.

    The loader fills missing columns with nulls, so a renamed header causes silent data loss.
    Names are compared exactly, and conforming files produce no rows.
    """
    return csv_profile.detect_header_drift(
        inputs.read_table(spark, data_dir, FILES_TABLE), list(SOURCE_HEADERS)
    )


def cleaning_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export values nulled by cleaning, and retained values that resemble null markers.

    Returns one row per column and value. A frequent ``not_a_number`` or ``near_marker`` suggests
    that the contract is missing a null marker.
    """
    return cleaning.count_cleaning_losses(
        inputs.read_table(spark, data_dir, EXPORT_TABLE), FILING_CONTRACT
    )


def preview_export_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's first ten and last five rows, unmodified.

    Repeated headers, footers and truncated records tend to appear in the head and tail.
    """
    export_df = inputs.read_table(spark, data_dir, EXPORT_TABLE)
    return ranking.preview_head_and_tail(export_df, "row_no", head=10, tail=5)


def sample_export_head(
    spark: SparkSession,
    data_dir: str,
    rows: int = SAMPLE_RECORDS,
    output: str | None = None,
) -> DataFrame:
    """Write the export's first rows to a single CSV file with the source headers, for trial loads.

    The sample is neither random nor cleaned; only generic null markers such as ``N/A`` are blanked.
    If ``output`` is omitted, the file is written to a new trial warehouse.
    """
    head_df = ranking.head_or_tail_rows(
        inputs.read_table(spark, data_dir, EXPORT_TABLE), "row_no", rows
    )
    sample = materialize(sampling.head_sample(head_df, ["row_no"], rows))
    write_csv_file(
        sample.orderBy("row_no").limit(rows).drop("row_no").toDF(*SOURCE_HEADERS),
        output or Warehouse.trial(spark).export_path(f"export_first_{rows}.csv"),
    )
    return sample


def stratified_well_sample(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    one_in: int = 20,
) -> DataFrame:
    """Sample the same fraction of wells from each county and export all their filings as CSV.

    A development dataset needs complete histories and must cover small counties. Sampling takes
    the wells with the lowest hash keys in each county, so it is deterministic; ``weight`` scales
    the sample back to the population.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    profiles = star.build_well_profiles(
        inputs.well_years(spark, data_dir, [COUNTY]), [COUNTY]
    )
    wells = materialize(profiles.select(WELL, "well_sk", COUNTY, "filings"))
    sample = materialize(
        sampling.stratified_sample(wells, [COUNTY], "well_sk", WELL, one_in)
    )
    filings = inputs.read_table(spark, data_dir, RAW_TABLE).join(
        sample, WELL, "left_semi"
    )
    write_csv_folder(filings, warehouse.export_path("sampled_filings"))
    return sample.selectExpr(
        WELL, "well_sk", COUNTY, "stratum_rows AS county_wells", "filings", "weight"
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and approximate distinct count of every raw column in one scan.

    A cheap way to find candidate keys and constant columns. The relative error is about 1%.
    """
    return sketches.column_cardinality(inputs.read_table(spark, data_dir, RAW_TABLE))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up at least 1% of a key column and would cause join skew.

    All such values are returned, and none below 0.5%. Counts are approximate.
    """
    raw_df = inputs.read_table(spark, data_dir, RAW_TABLE)
    return sketches.frequent_values(raw_df, [WELL, COMPANY, COUNTY, FIELD, FORMATION])


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of each filed volume per year.

    Quantiles are computed over individual filings, before merging. Each estimate is a filed value
    whose rank is within 0.1% of the requested rank.
    """
    with_year_df = inputs.read_staging(spark, data_dir).filter(f"{YEAR} IS NOT NULL")
    return sketches.approximate_quantiles(
        with_year_df, [YEAR], VOLUMES, percents=[25, 50, 75, 90, 99]
    )


def approx_distinct_wells(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a sketch of producing wells per county and year, and estimate all subtotals from it.

    Distinct counts are not additive, but sketches are mergeable, so a dashboard can combine
    counties and years without rescanning filings. A filing is producing if oil or gas is above 0.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    well_sketches = estimates.build_producing_well_sketches(
        inputs.read_staging(spark, data_dir)
    )
    return estimates.estimate_producing_wells(
        warehouse.write(relations.PRODUCING_WELL_SKETCHES, well_sketches)
    )
