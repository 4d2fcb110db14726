"""Jobs that summarise the merged well-years and export the summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellmart.jobs import inputs
from wellmart.operators.summaries import missingness
from wellmart.plans import exploration
from wellmart.sources.warehouse import Warehouse


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of each numeric column.

    Runs on the merged well-years, where missing measures have been filled with 0. Uses the sample
    standard deviation and interpolated quartiles.
    """
    return exploration.describe_numbers(inputs.well_years(spark, data_dir, needing=()))


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, exact distinct count and most frequent value of each string column.

    Runs on the merged well-years. Strings are compared exactly, so an unexpectedly high distinct
    count suggests variant spellings.
    """
    return exploration.describe_texts(inputs.well_years(spark, data_dir))


def column_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the well-year columns by null rate.

    This shows which attributes are complete enough to slice by. Empty strings do not count as null.
    """
    return missingness(inputs.well_years(spark, data_dir))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of months, oil, gas and water with 50 equal-width bins over each range.

    Runs on the merged well-years. Empty bins are included, so the result can be plotted
    directly.
    """
    return exploration.measure_histograms(
        inputs.well_years(spark, data_dir, needing=())
    )


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum oil, gas and water by reporting year.

    Filings with a null well number are included; those with a null year are excluded.
    """
    return exploration.yearly_totals(inputs.read_staging(spark, data_dir))


def top_wells_lifetime_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 wells by lifetime oil production.

    The totals match lifetime oil in the well dimension. Ties are broken by ascending well number.
    """
    return exploration.top_wells(inputs.read_staging(spark, data_dir))


def oil_change_per_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each well-year's oil change from the previous reported year, raw and clipped.

    ``decline_pct`` is a fraction, negative for a decline, and null in a well's first year or after a
    year with no oil production. The clipped value is limited to [-1, 1].
    """
    return exploration.compute_oil_changes(
        inputs.well_years(spark, data_dir, needing=())
    )


def oil_change_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of all wells' clipped annual oil changes with 50 equal-width bins.

    This shows how fast wells typically decline. Clipping prevents a few outliers from compressing
    all other values into one bin.
    """
    return exploration.oil_change_histogram(
        inputs.well_years(spark, data_dir, needing=())
    )


def yearly_oil_series(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export total annual oil as a ``ds,y`` time series CSV for forecasting tools.

    ``ds`` is 1 January. Gaps are not filled, and years outside the valid date range are excluded.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    staged = inputs.read_staging(spark, data_dir)
    return exploration.export_summary(warehouse, "yearly_oil_series", staged)


def snapshot_fallback_read(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Simulate an outage: snapshot the mart, then reload while the mart is unavailable.

    Falling back to the snapshot lets analysts keep working. The schema and values are preserved,
    except that empty strings are read back as null.
    """
    warehouse = inputs.publish_well_year_layer(spark, data_dir, warehouse)
    exploration.load_well_years(warehouse)
    return exploration.load_well_years(warehouse, "marts.unavailable").rows


def exploration_exports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the well-years and eight summaries as CSV, and return a manifest of the files.

    All exports reflect the same snapshot. Each file's row count and control total are read back from
    the written CSV, so consumers can reconcile their copy against the manifest.
    """
    return exploration.export_exploration(
        inputs.publish_well_year_layer(spark, data_dir, warehouse)
    )
