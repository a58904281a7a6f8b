"""Exploratory analysis of the bronze layer, which informs the silver flags and gold dimensions.

Each analysis is read-only and scans the raw rows once. Inputs use the short column names.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    try_subtract,
    unix_seconds,
    when,
)

from deskhouse.domain import STABLE_PERIOD, STANDARD_RULES, ServiceRules
from deskhouse.functions.parsing import (
    parse_day,
    parse_integer,
    parse_timestamp,
    priority_number,
)
from deskhouse.functions.rows import explode_rows, alias_columns
from deskhouse.functions.rules import counts_for_kpi, is_monitoring_alert
from deskhouse.functions.times import month_label, month_start, to_utc_date
from deskhouse.operators import profiling
from deskhouse.plans.silver import with_typed_columns

FREQUENCY_COLUMNS = ("prioridade", "status")
DIMENSION_CANDIDATES = (
    "produto",
    "categoria",
    "subcategoria",
    "grupo_designado",
    "item_configuracao",
    "codigo_fechamento",
)
DURATION_TOLERANCE_SECONDS = 60
# The last month before automated monitoring sharply increased incident volume.
LAST_LOW_VOLUME_MONTH = date(2025, 8, 1)


def profile_opening_period(raw_df: DataFrame) -> DataFrame:
    """Return the opening timestamp range, plus the raw min and max to reveal unexpected formats."""
    opened_at = parse_timestamp(col("aberto"))
    first_opened = F.min(opened_at)
    last_opened = F.max(opened_at)
    return raw_df.agg(
        F.count("*").alias("total_rows"),
        F.min("aberto").alias("first_text"),
        F.max("aberto").alias("last_text"),
        first_opened.alias("first_opened"),
        last_opened.alias("last_opened"),
        (datediff(to_utc_date(last_opened), to_utc_date(first_opened)) + 1).alias(
            "calendar_days"
        ),
        count_if(opened_at.isNull()).alias("undated_rows"),
    )


def profile_cast_failures(raw_df: DataFrame) -> DataFrame:
    """Count the values that the silver casts silently convert to null."""
    parsers = {
        "prioridade": priority_number,
        **dict.fromkeys(["aberto", "resolvido", "encerrado"], parse_day),
        "duracao": parse_integer,
    }
    return profiling.count_cast_failures(raw_df, parsers)


def check_kpi_rule_by_month(
    raw_df: DataFrame, rules: ServiceRules = STANDARD_RULES
) -> DataFrame:
    """Count mismatches between the source KPI flag and the eligibility rule per opening month."""
    return (
        with_typed_columns(raw_df, rules)
        .groupBy(opening_month())
        .agg(F.count("*").alias("row_count"), *alias_columns(kpi_rule_aggregates()))
        .withColumn("ano_mes", month_label(col("ano_mes")))
    )


def missing_products(raw_df: DataFrame) -> DataFrame:
    """Count total rows and rows with a null product per opener."""
    return raw_df.groupBy("aberto_por").agg(
        F.count("*").alias("total"),
        count_if(col("produto").isNull()).alias("produto_nulo"),
    )


def duration_mismatches(raw_df: DataFrame) -> DataFrame:
    """Return rows whose reported and recomputed durations differ by more than the tolerance."""
    return select_duration_mismatches(with_duration_check(with_typed_columns(raw_df)))


def select_duration_mismatches(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter("is_mismatch").select(
        "numero",
        "source_file",
        col("duracao_segundos").alias("duracao_original"),
        "duracao_recalculada",
        "diff_segundos",
    )


def extreme_durations(
    raw_df: DataFrame, rules: ServiceRules = STANDARD_RULES
) -> DataFrame:
    """Count KPI rows with an outlier duration, grouped by the source violation flag."""
    outliers_df = with_typed_columns(raw_df, rules).filter("duracao_suspeita")
    return with_total_outliers(
        outliers_df.groupBy("kpi_violado").agg(F.count("*").alias("row_count"))
    )


def with_total_outliers(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "total_outliers", counts_df.agg(F.sum("row_count")).scalar()
    )


def volume_aggregates() -> dict[str, Column]:
    """Return total, monitoring and KPI count aggregates over silver, to explain volume shifts."""
    return {
        "total": F.count("*"),
        "monitoring": count_if(is_monitoring_alert()),
        "kpi": count_if(counts_for_kpi()),
    }


def monthly_volumes(
    raw_df: DataFrame,
    recent_from: date = LAST_LOW_VOLUME_MONTH,
    stable_from: date = STABLE_PERIOD.first,
) -> DataFrame:
    """Return recent total and monitoring volume, and KPI volume in and before the stable period."""
    monthly_df = (
        with_typed_columns(raw_df)
        .groupBy(opening_month())
        .agg(*alias_columns(volume_aggregates()))
    )
    return unpivot_volume_series(monthly_df, recent_from, stable_from)


def unpivot_volume_series(
    monthly_df: DataFrame, recent_from: date, stable_from: date
) -> DataFrame:
    month = col("ano_mes")
    counts_by_series = {
        "total": when(month >= recent_from, col("total")),
        "monitoring": when(month >= recent_from, col("monitoring")),
        "kpi": when(month >= stable_from, col("kpi")),
        "kpi_ramp": when(month < stable_from, col("kpi")),
    }
    series = explode_rows(
        {"series": name, "ano_mes": month_label(month), "row_count": count}
        for name, count in counts_by_series.items()
    )
    return monthly_df.select(series).filter(col("row_count") > 0)


def opening_month() -> Column:
    return month_start(col("data_abertura")).alias("ano_mes")


def kpi_rule_aggregates() -> dict[str, Column]:
    return profiling.flag_agreement_aggregates(
        counts_for_kpi(), col("entrou_kpi_flag_calculada")
    )


def with_duration_check(typed_df: DataFrame) -> DataFrame:
    """Recompute each duration from its timestamps and flag mismatches with the reported value.

    A difference that overflows 64 bits is null, but the row is still flagged as a mismatch.
    """
    finished_at = coalesce("dt_resolvido", "dt_encerrado")
    reported = col("duracao_segundos")
    recomputed = col("duracao_recalculada")
    excess = try_subtract(reported, recomputed)
    shortfall = try_subtract(recomputed, reported)
    abs_diff = when(reported > recomputed, excess).otherwise(shortfall)
    lower = recomputed - DURATION_TOLERANCE_SECONDS
    upper = recomputed + DURATION_TOLERANCE_SECONDS
    return typed_df.withColumn(
        "duracao_recalculada", unix_seconds(finished_at) - unix_seconds("dt_aberto")
    ).withColumns(
        {"diff_segundos": abs_diff, "is_mismatch": ~reported.between(lower, upper)}
    )
