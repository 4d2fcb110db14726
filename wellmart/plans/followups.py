"""Data issues to follow up with filing companies: malformed well numbers and missing filings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    replace,
    rpad,
    when,
)

from wellmart.filings import CLOSED_STATUSES, COMPANY, OIL, STATUS, WELL, YEAR
from wellmart.functions import fields
from wellmart.functions.numbers import total
from wellmart.plans.lifecycle import WELL_TIMELINE, filter_valid_years

# State, county and hole take ten digits; sidetrack and completion add two each and default to 00.
WELL_NUMBER_DIGITS = 14
_FULL_NUMBER_PATTERN = r"\A[0-9]{14}\z"
_FULL_OR_SHORT_NUMBER_PATTERN = r"\A[0-9]{10}(?:[0-9]{2}){0,2}\z"


def find_malformed_well_numbers(staged: DataFrame) -> DataFrame:
    """Return each well number that is not 14 digits, with its filing count and total oil.

    ``issue`` is the first match among ``unreadable``, ``hyphenated``, ``shortened`` and ``padded``.
    All but ``unreadable`` have a ``suggested_number``. If ``suggested_filings`` is above 0, the
    suggested well already exists and its history is split across two wells in the marts.
    """
    wells = (
        staged.filter(col(WELL).isNotNull())
        .groupBy(WELL)
        .agg(count("*").alias("filings"), total(OIL))
    )
    digits = replace(expr(fields.stripped(WELL)), lit("-"))
    is_parseable = digits.rlike(_FULL_OR_SHORT_NUMBER_PATTERN)
    issue = (
        when(~is_parseable, "unreadable")
        .when(col(WELL).contains("-"), "hyphenated")
        .when(length(digits) < WELL_NUMBER_DIGITS, "shortened")
        .otherwise("padded")
    )
    is_valid = col(WELL).rlike(_FULL_NUMBER_PATTERN)
    malformed = wells.filter(~is_valid).select(
        "*",
        issue.alias("issue"),
        when(is_parseable, rpad(digits, WELL_NUMBER_DIGITS, "0")).alias(
            "suggested_number"
        ),
    )
    valid = wells.filter(is_valid).selectExpr(
        f"{WELL} AS full_number", "filings AS suggested_filings"
    )
    # Rows without a suggestion join on their own number to avoid skew from null join keys.
    join_condition = coalesce("suggested_number", WELL) == col("full_number")
    return (
        malformed.join(valid, join_condition, "left")
        .drop("full_number")
        .fillna(0, "suggested_filings")
    )


def find_missing_filings(well_years: DataFrame, as_of: date) -> DataFrame:
    """Return the companies and years with at least one filing that was due but not received.

    A filing is due from the company that filed for the well in the previous year, unless the well
    was closed that year. ``wells_back_later`` counts missing wells that resumed filing later, and
    ``oil_at_stake_bbl`` is the missing wells' oil production in the previous year.
    """
    is_open = col(STATUS).isNull() | ~col(STATUS).isin(*CLOSED_STATUSES)
    expected_filings = (
        filter_valid_years(well_years, as_of)
        .withColumn("next_filed", WELL_TIMELINE.following(YEAR))
        .filter(is_open & (col(YEAR) < as_of.year))
        .withColumn(YEAR, col(YEAR) + 1)
    )
    is_missing = ~col("next_filed").eqNullSafe(col(YEAR))
    return (
        expected_filings.groupBy(COMPANY, YEAR)
        .agg(
            count("*").alias("wells_due"),
            count_if(is_missing).alias("wells_missing"),
            count_if(col("next_filed") > col(YEAR)).alias("wells_back_later"),
            F.sum(when(is_missing, col(OIL)).otherwise(0.0)).alias("oil_at_stake_bbl"),
        )
        .filter("wells_missing > 0")
    )
