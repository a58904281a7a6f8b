"""Format typed values as strings for the landing layer."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    rint,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    TimestampNTZType,
    TimestampType,
)

from deskhouse.functions.times import to_utc_ntz

_MAX_EXACT_INTEGER = 2**53
_SIGNIFICANT_DIGITS = (15, 16, 17)


def format_as_text(value: Column, data_type: DataType) -> Column:
    """Format a value of any atomic type as a landing-layer string, preserving nulls."""
    match data_type:
        case TimestampType():
            return format_timestamp_ntz(to_utc_ntz(value))
        case TimestampNTZType():
            return format_timestamp_ntz(value)
        case DoubleType():
            return format_plain_decimal(value)
        case FloatType():
            return format_plain_decimal(value.cast("string").cast("double"))
        case _:
            return value.cast("string")


def format_timestamp_ntz(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def format_plain_decimal(number: Column) -> Column:
    """Format a double as its shortest round-trip string, with no exponent or trailing ``.0``.

    NaN and infinities become null because spreadsheet readers use them for empty cells.
    """
    magnitude = F.abs(number)
    sign = when(number < 0, "-").otherwise("")
    is_safe_integer = (magnitude < _MAX_EXACT_INTEGER) & (number == rint(number))
    return when(is_safe_integer, number.try_cast("bigint").cast("string")).when(
        magnitude < float("inf"),
        concat(
            sign, _expand_scientific_notation(_format_shortest_scientific(magnitude))
        ),
    )


def _format_shortest_scientific(magnitude: Column) -> Column:
    """Format as ``d.ddde+xx`` with just enough precision to round-trip.

    Before Java 19, a plain cast can produce an extra digit.
    """
    candidates = [
        format_string(f"%.{digits - 1}e", magnitude) for digits in _SIGNIFICANT_DIGITS
    ]
    return coalesce(
        *[when(text.try_cast("double") == magnitude, text) for text in candidates]
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    def expand(text: Column) -> Column:
        digits = regexp_replace(text, r"\.|0*e.*", "")
        decimal_pos = substring_index(text, "e", -1).try_cast("int") + 1
        padding = decimal_pos - length(digits)
        return (
            when(
                decimal_pos <= 0,
                concat(lit("0."), repeat(lit("0"), -decimal_pos), digits),
            )
            .when(padding >= 0, concat(digits, repeat(lit("0"), padding)))
            .otherwise(overlay(digits, lit("."), decimal_pos + 1, 0))
        )

    # Bind the string to a lambda variable so it isn't re-evaluated at every reference.
    return transform(array(scientific), expand)[0]
