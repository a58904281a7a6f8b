"""Trailing time windows per key that avoid sending all of a hot key's rows to one task.

Rows are aggregated to one per key and second, and time is split into blocks of the lookback length.
Each block is processed together with a copy of the previous block, so a task sees at most two
blocks' worth of seconds for a key.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lit,
    unix_seconds,
    when,
)

from deskhouse.operators.frames import union_all
from deskhouse.operators.skew import split_hot_keys
from deskhouse.storage.scratch import materialize

_SECOND = "_second"
_BLOCK = "_block"


class TrailingCount(NamedTuple):
    """A count of earlier rows that match ``condition`` within a lookback of ``seconds``."""

    seconds: int
    condition: Column


def with_trailing_counts(
    df: DataFrame, key: str, time_col: str, specs: Mapping[str, TrailingCount]
) -> DataFrame:
    """Add the named trailing counts and ``seconds_since_previous``.

    ``df`` must be materialized, with non-null keys and timestamps. Rows in the same second don't
    count toward each other. Only hot keys are split into blocks; the rest use one plain window.
    """
    flags = {name: when(spec.condition, 1).otherwise(0) for name, spec in specs.items()}
    regular_df, hot_df = split_hot_keys(
        df.withColumns({_SECOND: unix_seconds(time_col), **flags}), key
    )

    per_second = materialize(
        hot_df.groupBy(key, _SECOND).agg(*[F.sum(n).alias(n) for n in specs])
    )
    lookback = max(spec.seconds for spec in specs.values())
    hot_counts = (
        union_all(
            [
                _replicate_to_next_block(per_second, lookback),
                _last_time_before_block(per_second, key, lookback),
            ]
        )
        .withColumns(_trailing_count_columns([key, _BLOCK], specs))
        .filter(col(_BLOCK) == _block_index(lookback))
        .drop(_BLOCK)
    )
    return (
        regular_df.withColumns(_trailing_count_columns([key], specs))
        .unionByName(
            hot_df.drop(*specs).join(hot_counts.hint("merge"), [key, _SECOND], "left")
        )
        .drop(_SECOND)
    )


def _trailing_count_columns(
    partition_by: Sequence[str], specs: Mapping[str, TrailingCount]
) -> dict[str, Column]:
    """Build each count as the difference of two cumulative sums of the column of the same name.

    Spark sums an expanding frame incrementally, but recomputes a sliding frame for every row.
    """
    window = Window.partitionBy(*partition_by).orderBy(_SECOND)

    def aggregate_until(aggregate: Column, seconds_before: int) -> Column:
        return aggregate.over(
            window.rangeBetween(Window.unboundedPreceding, -seconds_before)
        )

    def count_until(name: str, seconds_before: int) -> Column:
        return coalesce(aggregate_until(F.sum(name), seconds_before), lit(0))

    return {
        "seconds_since_previous": col(_SECOND) - aggregate_until(F.max(_SECOND), 1),
        **{
            n: count_until(n, 1) - count_until(n, spec.seconds + 1)
            for n, spec in specs.items()
        },
    }


def with_time_since(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    within_seconds: int,
    output_col: str,
) -> DataFrame:
    """Add the seconds since the key's latest event at or before each row's time (an as-of join).

    Rows without an event in the last ``within_seconds`` are dropped. Rows and events are never
    joined pairwise, so the work is linear even if a key has many of both. ``df`` is read twice.
    """
    df = df.withColumn(_SECOND, unix_seconds(time_col))
    lookup_times = df.select(key, _SECOND).withColumns(
        {_BLOCK: _block_index(within_seconds), "_asked": lit(True)}
    )
    epoch_seconds = unix_seconds(time_col)
    event_times = events.select(
        key, epoch_seconds.alias(_SECOND), epoch_seconds.alias("_event")
    )
    per_second = (
        union_all([lookup_times, _replicate_to_next_block(event_times, within_seconds)])
        .groupBy(key, _BLOCK, _SECOND)
        .agg(F.max("_asked").alias("_asked"), F.max("_event").alias("_event"))
    )
    latest_event = F.max("_event").over(
        Window.partitionBy(key, _BLOCK).orderBy(_SECOND)
    )
    matches = (
        per_second.withColumn(output_col, col(_SECOND) - latest_event)
        .filter(col("_asked") & (col(output_col) <= within_seconds))
        .select(key, _SECOND, output_col)
    )
    return df.join(matches.hint("merge"), [key, _SECOND]).drop(_SECOND)


def _block_index(block_seconds: int) -> Column:
    return floor(col(_SECOND) / block_seconds)


def _replicate_to_next_block(df: DataFrame, block_seconds: int) -> DataFrame:
    block = _block_index(block_seconds)
    return df.withColumn(_BLOCK, explode(array(block, block + 1)))


def _last_time_before_block(df: DataFrame, key: str, block_seconds: int) -> DataFrame:
    """Return the key's last epoch second before each non-empty block, with no lookback limit."""
    block_ends = df.groupBy(key, _block_index(block_seconds).alias(_BLOCK)).agg(
        F.max(_SECOND).alias("_end")
    )
    previous_end = lag("_end").over(Window.partitionBy(key).orderBy(_BLOCK))
    return block_ends.select(key, _BLOCK, previous_end.alias(_SECOND)).dropna(
        subset=[_SECOND]
    )
