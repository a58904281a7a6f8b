"""Helpers for creating, combining and repartitioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from deskhouse.functions.rows import explode_rows
from deskhouse.storage import files

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Extracts are highly compressed, so this size already holds thousands of rows to parse and write.
_MIN_BYTES_PER_TASK = 256 * 1024


def constant_rows(spark: SparkSession, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Create a small DataFrame of literals in the JVM, without starting a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(explode_rows(rows))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def repartition_if_small(
    df: DataFrame, *keys: str, bytes_per_task: int = _MIN_BYTES_PER_TASK
) -> DataFrame:
    """Repartition a scan that is too small to use every core. Return larger scans unchanged."""
    cores = core_count(df.sparkSession)
    size_bytes = files.input_bytes(df, limit=cores * _MIN_SPLIT_BYTES // 2) or 0
    num_partitions = min(cores, size_bytes // bytes_per_task)
    return df.repartition(num_partitions, *keys) if num_partitions > 1 else df
