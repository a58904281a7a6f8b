"""Sessionize events, starting a new session when inactivity exceeds a given gap.

Events in the same gap-sized time bucket always share a session. Pre-aggregating by `time_bucket`
therefore leaves at most one row per key and bucket, regardless of event count, and only those rows
go through the window in `with_session`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, last, unix_seconds, when

from deskhouse.operators.joins import lookup_join
from deskhouse.operators.skew import split_hot_keys
from deskhouse.storage.scratch import materialize


def time_bucket(timestamp: Column, gap_seconds: int) -> Column:
    return floor(unix_seconds(timestamp) / gap_seconds)


def with_session(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
    label: str,
) -> DataFrame:
    """Add ``session``, the ``label`` of the session's first interval.

    Intervals may overlap or nest. An interval continues the session if it starts at most
    ``gap_seconds`` after the latest end of all preceding intervals.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col, label)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = unix_seconds(start_col) - unix_seconds(max_previous_end) <= gap_seconds
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(
        "session", when(within_gap, None).otherwise(col(label))
    ).withColumn("session", last("session", ignorenulls=True).over(cumulative))


def with_event_session(
    events: DataFrame, key: str, time_col: str, gap_seconds: int, label: str
) -> DataFrame:
    """Add ``session``, the ``label`` of one event in the session, to materialized events.

    An event with a null key or timestamp forms its own session. Events with hot keys bypass the
    window and look up their session by time bucket.
    """
    has_key_and_time = col(key).isNotNull() & col(time_col).isNotNull()
    regular_df, hot_df = split_hot_keys(events.filter(has_key_and_time), key)
    hot_df = hot_df.withColumn("_slot", time_bucket(col(time_col), gap_seconds))
    buckets = hot_df.groupBy(key, "_slot").agg(
        F.min(time_col).alias("_start"),
        F.max(time_col).alias("_end"),
        F.min(label).alias(label),
    )
    sessions = with_session(buckets, [key], "_start", "_end", gap_seconds, label)
    session_lookup = materialize(sessions.select(key, "_slot", "session"))
    return (
        with_session(regular_df, [key], time_col, time_col, gap_seconds, label)
        .unionByName(lookup_join(hot_df, session_lookup, [key, "_slot"]).drop("_slot"))
        .unionByName(events.filter(~has_key_and_time).withColumn("session", col(label)))
    )
