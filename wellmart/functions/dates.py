"""Column expressions for years and timestamps, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    pmod,
    try_subtract,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def date_or_today(day: date | None) -> date:
    """Return the given date, defaulting to today."""
    return day or date.today()


def decade_start(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return try_subtract(year, pmod(year, lit(10)))


def decade_label(year: Column) -> Column:
    """Format the year's decade as a label, such as ``2010s``."""
    return concat(decade_start(year).cast("string"), lit("s"))


def first_day(year: Column) -> Column:
    """Return 1 January of the year, or null if the year is outside the range 1 to 9999."""
    return when(year.between(1, 9999), make_date(year.try_cast("int"), lit(1), lit(1)))


def utc_date(moment: Column) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )
