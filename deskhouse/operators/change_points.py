"""Detect change points in daily counts using binary segmentation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from deskhouse.functions.numbers import floor_divide


def detect_change_points(
    series: DataFrame,
    key: str,
    date_col: str,
    count_col: str,
    max_cuts: int,
    min_days: int,
) -> DataFrame:
    """Split each gap-free series up to ``max_cuts`` times, greedily choosing the highest gain.

    A split divides one segment into two of at least ``min_days``. Its ``gain`` is the reduction in
    squared deviation from the segment means and must be positive. Ties go to the earliest date.
    Returns the key, ``cut_number``, ``change_day``, ``mean_before``, ``mean_after`` and ``gain``.
    """
    null_split = lit(None).cast(
        "struct<cut_number:int,change_day:date,mean_before:double,mean_after:double,gain:double>"
    )
    df = series.select(key, date_col, count_col, null_split.alias("cut"))
    for split_number in range(1, max_cuts + 1):
        df = _apply_best_split(df, key, date_col, count_col, split_number, min_days)
    return df.filter(col("cut").isNotNull()).select(key, "cut.*")


def _apply_best_split(
    df: DataFrame,
    key: str,
    date_col: str,
    count_col: str,
    split_number: int,
    min_days: int,
) -> DataFrame:
    """Record the best split on the first day after it. All windows share one shuffle by key."""
    series_window = Window.partitionBy(key)
    segment_window = Window.partitionBy(key, "stretch")
    preceding = segment_window.orderBy(date_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    days_before = col("days_before")
    sum_before = col("sum_before")
    days_after = col("days_after")
    sum_after = col("sum_after")
    meets_min_days = least(days_before, days_after) >= min_days
    gain = _split_gain(days_before, sum_before, days_after, sum_after)
    candidates = (
        df.withColumn("stretch", count("cut").over(series_window.orderBy(date_col)))
        .withColumns(
            {
                "days_before": count("*").over(preceding),
                "sum_before": F.sum(count_col).over(preceding),
            }
        )
        .withColumns(
            {
                "days_after": count("*").over(segment_window) - days_before,
                "sum_after": F.sum(count_col).over(segment_window) - sum_before,
            }
        )
        .withColumn("gain", when(meets_min_days, gain))
    )
    is_best = row_number().over(series_window.orderBy(desc("gain"), date_col)) == 1
    split = struct(
        lit(split_number).alias("cut_number"),
        col(date_col).alias("change_day"),
        try_divide(sum_before, days_before).alias("mean_before"),
        try_divide(sum_after, days_after).alias("mean_after"),
        "gain",
    )
    updated_split = when(is_best & (col("gain") > 0), split).otherwise(col("cut"))
    return candidates.select(key, date_col, count_col, updated_split.alias("cut"))


def _split_gain(
    days_before: Column, sum_before: Column, days_after: Column, sum_after: Column
) -> Column:
    """Compute the gain from an exact quotient and remainder, so equal gains compare equal."""
    imbalance = (days_after * sum_before - days_before * sum_after).cast(
        "decimal(18,0)"
    )
    squared = imbalance * imbalance
    weight = days_before * days_after * (days_before + days_after)
    return (
        floor_divide(squared, weight).cast("double")
        + (squared % weight).cast("double") / weight
    )
