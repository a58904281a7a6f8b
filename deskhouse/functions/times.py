"""Date and timestamp expressions, always in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timezone,
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    make_date,
    month,
    timestamp_add,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def session_is_utc() -> Column:
    """Check whether the session time zone is UTC. Constant-folded, so there is no per-row cost."""
    return current_timezone().isin("UTC", "Etc/UTC")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return when(session_is_utc(), timestamp.cast("timestamp_ntz")).otherwise(
        timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    )


def to_utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def date_key(day: Column) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def month_of_date_key(key: Column) -> Column:
    """Return the first day of the month for a `date_key`."""
    return make_date(floor(key / 10_000), floor(key / 100) % 100, lit(1))


def month_start(day: Column) -> Column:
    """Truncate a date to the start of its month. Much cheaper to group by than `month_label`."""
    return trunc(day, "month")


def month_label(day: Column) -> Column:
    return date_format(day, "yyyy-MM")
