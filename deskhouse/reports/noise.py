"""Reports that separate monitoring noise (self-resolving alerts) from actionable incidents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    dayofmonth,
    desc,
    lit,
    when,
)

from deskhouse.domain import HISTORY, Period
from deskhouse.functions.numbers import safe_divide, sum_or_zero
from deskhouse.functions.rows import alias_columns
from deskhouse.functions.rules import counts_for_kpi, is_monitoring_alert, is_noise
from deskhouse.functions.times import month_label, month_start
from deskhouse.operators.calendar import build_date_range
from deskhouse.operators.frames import union_all

_ITEM = "item_configuracao"


def compute_daily_noise(silver_df: DataFrame, calendar: Period = HISTORY) -> DataFrame:
    """Count total, monitoring, noise and KPI rows, and distinct noisy items, per calendar day."""
    count_aggs = {
        "total_rows": count("*"),
        "monitoring_rows": count_if(is_monitoring_alert()),
        "noise_rows": count_if(is_noise()),
        "kpi_rows": count_if(counts_for_kpi()),
    }
    noisy_item = when(is_noise(), col(_ITEM)).alias("noisy_item")
    item_counts_df = silver_df.groupBy("data_abertura", noisy_item).agg(
        *alias_columns(count_aggs)
    )
    date_spine_df = build_date_range(silver_df.sparkSession, calendar, "data_abertura")
    return (
        union_all([item_counts_df, date_spine_df.withColumn("in_calendar", lit(True))])
        .groupBy("data_abertura")
        .agg(
            *[sum_or_zero(name).alias(name) for name in count_aggs],
            count("noisy_item").alias("noisy_items"),
            bool_or("in_calendar").alias("in_calendar"),
        )
        .filter("in_calendar")
        .drop("in_calendar")
        .withColumn("noise_share", safe_divide("noise_rows", "total_rows"))
    )


def rank_noisiest_items(silver_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` configuration items by noise row count for each month.

    The monthly total is aggregated as a row with a null item, which always ranks first and so
    passes the rank filter. Spark applies that filter in every task before the shuffle, which
    avoids shuffling a month's full list of items into a single partition.
    """
    opened_date = col("data_abertura")
    alerts_df = silver_df.filter(
        is_noise() & col(_ITEM).isNotNull() & opened_date.isNotNull()
    ).select(
        month_start(opened_date).alias("month"),
        _ITEM,
        call_function("shiftleft", lit(1), dayofmonth(opened_date) - 1).alias(
            "day_bit"
        ),
    )
    counts_df = alerts_df.groupingSets(
        [["month", _ITEM], ["month"]], "month", _ITEM
    ).agg(
        count("*").alias("noise_rows"),
        bit_count(bit_or("day_bit")).cast("bigint").alias("active_days"),
    )
    month_window = Window.partitionBy("month")
    row_number = F.row_number().over(month_window.orderBy(desc("noise_rows"), _ITEM))
    return (
        counts_df.withColumn("place", row_number)
        .filter(col("place") <= top_n + 1)
        .select(
            month_label(col("month")).alias("ano_mes"),
            (col("place") - 1).alias("noise_rank"),
            _ITEM,
            "noise_rows",
            "active_days",
            safe_divide("noise_rows", F.max("noise_rows").over(month_window)).alias(
                "noise_share"
            ),
        )
        .filter(col("noise_rank") > 0)
    )
