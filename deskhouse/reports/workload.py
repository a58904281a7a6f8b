"""Team workload reports: hourly incident volume, reassignments and daily backlog."""

from collections import Counter
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    dayofweek,
    element_at,
    explode,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from deskhouse.domain import HISTORY, STABLE_PERIOD, Period
from deskhouse.functions.numbers import safe_divide
from deskhouse.functions.rows import explode_rows
from deskhouse.functions.rules import counts_for_kpi, due_at
from deskhouse.functions.times import to_utc_ntz, to_utc_date
from deskhouse.operators.calendar import SATURDAY, SUNDAY, fill_missing_days
from deskhouse.plans.history import build_change_history
from deskhouse.plans.silver import get_latest_incidents

_TEAM = "grupo_designado"


def compute_hour_of_week_load(
    silver: DataFrame, period: Period = STABLE_PERIOD
) -> DataFrame:
    """Count KPI incidents per team for each of the 168 hours of the week."""
    day = col("data_abertura")
    hour_slot = dayofweek(day) * 24 + F.hour(to_utc_ntz(col("dt_aberto")))
    team_counts = (
        silver.filter(counts_for_kpi() & period.contains(day))
        .groupBy(_TEAM, hour_slot.alias("slot"))
        .count()
        .groupBy(_TEAM)
        .agg(
            map_from_entries(collect_list(struct("slot", "count"))).alias("per_slot"),
            F.sum("count").alias("team_total"),
        )
    )
    weekday = col("dia_semana_num")
    hour = col("hour_of_day")
    count = coalesce(try_element_at("per_slot", weekday * 24 + hour), lit(0))
    weekday_occurrences = element_at(lit(_weekday_counts(period)), weekday)
    return (
        team_counts.withColumn(
            "dia_semana_num", explode(sequence(lit(SUNDAY), lit(SATURDAY)))
        )
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .select(
            _TEAM,
            weekday,
            hour,
            count.alias("qtd_incidentes"),
            safe_divide(count, weekday_occurrences).alias("mean_per_day"),
            safe_divide(count, "team_total").alias("team_share"),
        )
    )


def _weekday_counts(period: Period) -> list[int]:
    """Count the occurrences of each day of the week in the period, starting with Sunday."""
    days = (period.first + timedelta(days=offset) for offset in range(period.days))
    counts = Counter(day.isoweekday() % 7 for day in days)
    return [counts[weekday] for weekday in range(7)]


def count_reassignments(
    deliveries: DataFrame, tie_break: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Count incident reassignments between extracts, by source and destination team."""
    previous_team = lag(_TEAM).over(Window.partitionBy("numero").orderBy("valid_from"))
    return (
        build_change_history(deliveries, [_TEAM], tie_break)
        .withColumn("from_team", previous_team)
        .filter(col("version_number") > 1)
        .groupBy("from_team", col(_TEAM).alias("to_team"))
        .agg(
            F.count("*").alias("handovers"), count_distinct("numero").alias("incidents")
        )
    )


def compute_daily_backlog(
    deliveries: DataFrame, calendar: Period = HISTORY
) -> DataFrame:
    """Count open and overdue incidents per team at the end of each day.

    Each incident produces at most four dated deltas, however long it stays open, and their running
    sums give the daily totals. ``deliveries`` must come from `with_typed_columns`.
    """
    finished_at = coalesce("dt_resolvido", "dt_encerrado").alias("finished")
    incidents = get_latest_incidents(
        deliveries, [_TEAM, "dt_aberto", finished_at, "sla_segundos"]
    )
    valid_incidents = incidents.filter(
        coalesce("finished", "dt_aberto") >= col("dt_aberto")
    )

    # Deltas before the calendar range form the first day's opening balance. Deltas after it do not
    # affect the totals, but are kept so that their team still appears in the output.
    day, delta = col("day"), col("backlog")
    in_range = calendar.contains(day)
    on_or_before_end = day <= calendar.last
    daily_deltas = (
        _backlog_deltas(valid_incidents)
        .groupBy(
            when(in_range, day).otherwise(calendar.first).alias("calendar_day"), _TEAM
        )
        .agg(
            count_if(in_range & (delta > 0)).alias("opened_count"),
            count_if(in_range & (delta < 0)).alias("finished_count"),
            F.sum(when(on_or_before_end, delta)).alias("backlog"),
            F.sum(when(on_or_before_end, col("overdue"))).alias("overdue"),
        )
    )
    running_window = Window.partitionBy(_TEAM).orderBy("calendar_day")
    return (
        fill_missing_days(daily_deltas, [_TEAM], "calendar_day", calendar)
        .fillna(0, ["opened_count", "finished_count", "backlog", "overdue"])
        .withColumns(
            {
                metric: F.sum(metric).over(running_window)
                for metric in ("backlog", "overdue")
            }
        )
    )


def _backlog_deltas(incidents: DataFrame) -> DataFrame:
    incident_dates = incidents.select(
        _TEAM,
        to_utc_date(col("dt_aberto")).alias("opened"),
        to_utc_date(col("finished")).alias("finished"),
        to_utc_date(due_at()).alias("due"),
    )
    opened = col("opened")
    finished = col("finished")
    due = col("due")
    deltas = [
        {"day": opened, "backlog": 1, "overdue": 0},
        {"day": finished, "backlog": -1, "overdue": 0},
        {
            "day": when(finished.isNull() | (due < finished), due),
            "backlog": 0,
            "overdue": 1,
        },
        {"day": when(due < finished, finished), "backlog": 0, "overdue": -1},
    ]
    return incident_dates.select(_TEAM, explode_rows(deltas)).dropna(subset=["day"])
