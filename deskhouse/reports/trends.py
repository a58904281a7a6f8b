"""Early-warning reports on incident volume: weekly trends, daily spikes and change points."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    lag,
    row_number,
    sqrt,
    trunc,
    when,
)

from deskhouse.domain import HISTORY, STABLE_PERIOD, Period
from deskhouse.functions.numbers import safe_divide
from deskhouse.functions.rows import alias_columns
from deskhouse.functions.rules import counts_for_kpi
from deskhouse.operators.calendar import fill_missing_days
from deskhouse.operators.change_points import detect_change_points
from deskhouse.operators.joins import lookup_join
from deskhouse.plans.silver import build_calendar_table, define_incident_series
from deskhouse.quality.exploration import volume_aggregates
from deskhouse.storage.scratch import materialize

_COUNT = "qtd_incidentes"


def build_volume_calendar(silver: DataFrame, calendar: Period = HISTORY) -> DataFrame:
    """Return one row per calendar day with its date attributes and incident counts."""
    count_exprs = {"total_rows": F.count("*"), "kpi_rows": count_if(counts_for_kpi())}
    daily_counts = materialize(
        silver.groupBy("data_abertura").agg(*alias_columns(count_exprs))
    )
    date_dim = build_calendar_table(silver.sparkSession, calendar)
    return lookup_join(date_dim, daily_counts, "data_abertura").fillna(
        0, list(count_exprs)
    )


def compute_weekly_priority_trend(
    silver: DataFrame,
    priorities: Sequence[int] = (2, 3),
    calendar: Period = HISTORY,
    prior_weeks: int = 4,
) -> DataFrame:
    """Compare KPI volume per full week, product and priority with the preceding weeks."""
    full_weeks = _trim_to_full_weeks(calendar)
    group_keys = ["produto", "prioridade_num"]
    day = col("data_abertura")
    counts = (
        silver.filter(counts_for_kpi() & col("prioridade_num").isin(*priorities))
        .filter(full_weeks.contains(day))
        .groupBy(trunc(day, "week").alias("week_start"), *group_keys)
        .agg(F.count("*").alias(_COUNT))
    )
    week_window = Window.partitionBy(*group_keys).orderBy("week_start")
    prior_mean = when(
        row_number().over(week_window) > prior_weeks,
        avg(_COUNT).over(week_window.rowsBetween(-prior_weeks, -1)),
    )
    is_rising = col(_COUNT) > lag(_COUNT).over(week_window)
    streak_reset_week = when(is_rising, None).otherwise(col("week_start"))
    days_since_reset = datediff("week_start", F.max("calm_week").over(week_window))
    return (
        fill_missing_days(counts, group_keys, "week_start", full_weeks, step=7)
        .fillna(0, [_COUNT])
        .withColumns({"prior_mean": prior_mean, "calm_week": streak_reset_week})
        .withColumn("growth", safe_divide(_COUNT, "prior_mean"))
        .withColumn("rising_weeks", (days_since_reset / 7).cast("int"))
        .drop("calm_week")
    )


def _trim_to_full_weeks(calendar: Period) -> Period:
    first_monday = calendar.first + timedelta(days=-calendar.first.weekday() % 7)
    last_sunday = calendar.last - timedelta(days=calendar.last.isoweekday() % 7)
    return Period(first_monday, last_sunday)


def detect_spike_days(
    silver: DataFrame,
    period: Period = STABLE_PERIOD,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_count: int = 3,
) -> DataFrame:
    """Return the days on which a product's KPI volume spikes above its trailing baseline.

    With n baseline days, n times the excess over the mean and n squared times the variance are
    integers. Comparing those avoids floating-point error for counts exactly on the threshold.
    """
    extended_period = Period(period.first - timedelta(days=baseline_days), period.last)
    counts = define_incident_series(["produto"]).counts(
        silver.filter(counts_for_kpi()), extended_period
    )
    lookback = (
        Window.partitionBy("produto")
        .orderBy("data_abertura")
        .rowsBetween(-baseline_days, -1)
    )
    count = col(_COUNT).cast("decimal(15,0)")
    rolling_sums = counts.withColumns(
        {
            "total": F.sum(count).over(lookback),
            "squares": F.sum(count * count).over(lookback),
        }
    )
    total = col("total")
    excess = baseline_days * count - total
    variance = baseline_days * col("squares") - total * total
    is_spike = (
        (count >= min_count)
        & (excess > 0)
        & (excess * excess > z_threshold**2 * variance)
    )
    return rolling_sums.filter(period.contains(col("data_abertura")) & is_spike).select(
        *counts.columns,
        (total.cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(variance) / baseline_days).alias("baseline_sd"),
        safe_divide(excess, sqrt(variance)).alias("z_score"),
    )


def regime_changes(
    silver: DataFrame,
    calendar: Period = HISTORY,
    max_change_points: int = 4,
    min_days: int = 28,
) -> DataFrame:
    """Detect sustained level shifts in daily total, monitoring and KPI volume."""
    volume_exprs = volume_aggregates()
    daily_counts = silver.groupBy("data_abertura").agg(*alias_columns(volume_exprs))
    unpivoted = daily_counts.unpivot(
        "data_abertura", list(volume_exprs), "series", "rows"
    )
    series = define_incident_series(["series"]).counts(
        unpivoted, calendar, weight="rows"
    )
    return detect_change_points(
        series, "series", "data_abertura", _COUNT, max_change_points, min_days
    )
