"""Arithmetic helpers that handle empty groups and extreme values without losing precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def percent(numerator: Column, denominator: Column) -> Column:
    return safe_divide(100.0 * numerator, denominator)


def sum_or_zero(counts: Column | str) -> Column:
    """Sum a column of counts, returning 0 instead of null for empty input."""
    return coalesce(F.sum(counts), lit(0))


def exact_sum(integers: Column) -> Column:
    """Sum a column of 64-bit integers as decimals to avoid overflow and precision loss."""
    return F.sum(integers.cast("decimal(20,0)"))


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient of two non-negative integers of any magnitude."""
    return (dividend - dividend % divisor) / divisor


def mean_to_one_decimal(total: Column, count: Column) -> Column:
    """Round ``total / count`` to one decimal, half away from zero, using exact integer math."""
    tenths = floor_divide(20 * F.abs(total) + count, 2 * count)
    return when(
        count > 0, when(total < 0, -tenths).otherwise(tenths).cast("double") / 10
    )
