"""Joins against materialized tables, safe for any table size and for skewed keys.

The table is broadcast only if its measured file size is small. Otherwise both sides are shuffled,
and adaptive query execution (AQE) splits the skewed partitions. AQE can do so only when both sides
come directly from a shuffle, which is the second reason to require a materialized table rather
than, for example, an aggregate on the join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from deskhouse.storage import files

# Measured in Parquet bytes. The decoded hash table takes roughly 10-20 times as much memory.
BROADCAST_LIMIT_SETTING = "spark.deskhouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 8 * 1024 * 1024

# Bloom filter size in 64-bit words. Keeps the false positive rate low for up to ten million keys.
_BLOOM_WORDS = 2**20
_BLOOM_BIT_SHIFTS = (32, 38, 44, 50)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a materialized table, or a selection from one, if its files fit the size limit."""
    limit = table.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return broadcast(table) if files.input_bytes(table, int(limit)) else table


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join to a materialized table that is unique on the join key. Null keys never match."""
    return df.join(broadcast_if_small(table), on, how)


def mark_candidates(
    df: DataFrame, table: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Flag rows whose key may be in the table, with rare false positives and no false negatives.

    ``df`` is never shuffled: only a Bloom filter of bounded size is broadcast. The key must have
    the same type on both sides.
    """
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    word_index = pmod(key_hash, _BLOOM_WORDS)
    positions = [
        shiftright(key_hash, n).bitwiseAND(63).cast("int") for n in _BLOOM_BIT_SHIFTS
    ]
    bitmask = lit(0)
    for position in positions:
        bitmask = bitmask.bitwiseOR(call_function("shiftleft", one, position))
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_candidate = bitwise_not("_bits").bitwiseAND(bitmask).eqNullSafe(0)
    return joined.withColumn(flag_col, is_candidate).drop("_word", "_bits")


def null_safe_semi_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in a materialized table, treating nulls as equal."""
    return null_safe_join(
        df, broadcast_if_small(table.select(*keys)), keys, "left_semi"
    )


def not_matching(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in a materialized table, treating nulls as equal."""
    return null_safe_join(
        df, broadcast_if_small(table.select(*keys)), keys, "left_anti"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner or left-sided join with null-safe equality, keeping the left key columns."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition: list[Column] = [col(key).eqNullSafe(col(aliases[key])) for key in keys]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
