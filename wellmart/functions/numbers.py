"""Column expressions for numeric values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    expr,
    least,
    lit,
    log,
    log1p,
    rint,
    signum,
    try_divide,
    when,
)

from wellmart.functions.text import quoted

_LARGEST_EXACT_INTEGER = float(2**53)
_BUCKETS_PER_LOG_UNIT = 256


def not_whole(number: Column) -> Column:
    """Check whether casting a double to an integer could be lossy."""
    return (number != rint(number)) | (F.abs(number) > _LARGEST_EXACT_INTEGER)


def total(name: str) -> Column:
    """Sum a column, keeping its name and defaulting to 0 if it has no non-null values."""
    return expr(f"coalesce(sum({quoted(name)}), 0)").alias(name)


def relative_change(current: Column, previous: Column) -> Column:
    """Return the change as a fraction of ``previous``, or null if ``previous`` is null or 0."""
    return try_divide(current - previous, previous)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to a range, preserving nulls, which ``least`` and ``greatest`` would skip."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def log_volume(volume: Column) -> Column:
    """Compute ``ln(1 + volume)``, capped to stay finite and treating negative volumes as 0."""
    return log1p(clip(volume, 0.0, 1e300))


def magnitude_bucket(value: Column) -> Column:
    """Map a value to a monotonically non-decreasing bucket index on a logarithmic scale.

    Each bucket is about 0.4% wide, and fewer than 750,000 buckets cover all doubles.
    """
    # The offset makes the log of the smallest double positive; the cap handles infinity.
    log_magnitude = least(log(F.abs(value)) + 746, lit(1457.0))
    return (signum(value) * ceil(log_magnitude * _BUCKETS_PER_LOG_UNIT)).try_cast("int")
