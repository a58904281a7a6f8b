"""Parse raw strings into typed values. Malformed input returns null instead of raising an error.

Spark's casts are lenient: they accept ``2025-1`` as a timestamp and strip tabs from numbers. A regex
therefore validates the format, and the cast rejects out-of-range values like 30 February or 2**63.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, instr, lit, substr, substring, trim, when

from deskhouse.functions.times import session_is_utc

_TIMESTAMP_PATTERN = (
    r"^ *(?!0000)\d\d\d\d-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d *\z"
)
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, accepting a space or ``T`` separator."""
    utc_text = when(session_is_utc(), text).otherwise(concat(trim(text), lit("Z")))
    return when(text.rlike(_TIMESTAMP_PATTERN), utc_text.try_cast("timestamp"))


def parse_day(text: Column) -> Column:
    """Parse the date of a timestamp string, accepting the same inputs as `parse_timestamp`."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("date"))


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer. Decimal strings such as ``10.0`` return null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def priority_number(text: Column) -> Column:
    """Extract the leading digit of a priority such as ``3-Média``."""
    first_char = substring(text, 1, 1)
    return when(first_char.between("0", "9"), first_char.try_cast("int"))


def parse_priority_label(text: Column) -> Column:
    """Extract the trimmed label after the first dash, or an empty string if there is no dash."""
    dash_pos = instr(text, "-")
    return when(dash_pos == 0, "").otherwise(trim(substr(text, dash_pos + 1)))
