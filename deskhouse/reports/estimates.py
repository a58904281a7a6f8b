"""Approximate metrics from mergeable sketches. Each needs one scan and a bounded-size shuffle."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from deskhouse.domain import HISTORY, Period
from deskhouse.functions.parsing import parse_day
from deskhouse.functions.rows import explode_rows
from deskhouse.functions.times import month_label, month_start
from deskhouse.operators.calendar import fill_missing_days

# 2**14 HyperLogLog registers give a standard error of about 0.8 percent.
_HLL_LOG2_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def estimate_monthly_cardinalities(
    raw_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the non-null count and approximate distinct count per opening month and column."""
    monthly_df = raw_df.groupBy(
        month_start(parse_day(col("aberto"))).alias("month")
    ).agg(
        array(*[count(name) for name in columns]).alias("filled"),
        array(*[hll_sketch_estimate(_distinct_sketch(name)) for name in columns]).alias(
            "distinct"
        ),
    )
    column_stats = explode_rows(
        {
            "column_name": name,
            "filled_rows": col("filled")[index],
            "distinct_estimate": col("distinct")[index],
        }
        for index, name in enumerate(columns)
    )
    return monthly_df.select(month_label(col("month")).alias("ano_mes"), column_stats)


def estimate_rolling_affected_items(
    silver_df: DataFrame, calendar: Period = HISTORY
) -> DataFrame:
    """Estimate rolling 7- and 14-day distinct counts of items with incidents, per product and day.

    Rows are pre-aggregated into daily sketches, so the windows merge sketches instead of rows.
    """
    in_scope = col("item_configuracao").isNotNull() & calendar.contains(
        col("data_abertura")
    )
    daily_df = (
        silver_df.filter(in_scope)
        .groupBy("data_abertura", "produto")
        .agg(
            count("*").alias("rows"),
            _distinct_sketch("item_configuracao").alias("items"),
        )
    )

    def rolling_agg(aggregate: Column, days: int) -> Column:
        product_window = Window.partitionBy("produto").orderBy("data_abertura")
        return aggregate.over(product_window.rowsBetween(1 - days, 0))

    return fill_missing_days(daily_df, ["produto"], "data_abertura", calendar).select(
        "data_abertura",
        "produto",
        coalesce(rolling_agg(F.sum("rows"), 14), lit(0)).alias("rows_14d"),
        *[
            hll_sketch_estimate(rolling_agg(hll_union_agg("items"), days)).alias(
                f"items_{days}d"
            )
            for days in (7, 14)
        ],
    )


def _distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, _HLL_LOG2_REGISTERS)


def estimate_duration_quantiles(silver_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 durations per team and overall."""
    probabilities = list(_QUANTILES.values())
    quantiles = percentile_approx("duracao_segundos", probabilities, _QUANTILE_ACCURACY)
    return (
        silver_df.filter(col("duracao_segundos") >= 0)
        .rollup("grupo_designado")
        .agg(
            when(grouping("grupo_designado") == 1, "all")
            .otherwise("team")
            .alias("scope"),
            count("*").alias("row_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
        .select("scope", "grupo_designado", "row_count", *_QUANTILES)
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Find all values that occur in at least ``min_share`` of the non-null rows.

    Values below half of ``min_share`` are never returned. The frequent-items sketch is sized to
    keep its error under a quarter of ``min_share``, so the threshold is ``0.75 * min_share``.
    """
    k = ceil(2 / min_share)
    max_items_tracked = ceil(20 / min_share)
    top_k = call_function("approx_top_k", col(column), lit(k), lit(max_items_tracked))
    summary_df = df.dropna(subset=[column]).agg(
        top_k.alias("top"), count("*").alias("total_rows")
    )
    candidates_df = summary_df.select(
        inline("top").alias(column, "estimated_rows"), "total_rows"
    )
    return candidates_df.filter(
        col("estimated_rows") >= 0.75 * min_share * col("total_rows")
    )
