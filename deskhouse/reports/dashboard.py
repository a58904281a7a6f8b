"""Management dashboard metrics: KPI volume, SLA breach rankings and duration percentiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from deskhouse.functions.numbers import safe_divide
from deskhouse.functions.rules import counts_for_kpi
from deskhouse.operators.joins import lookup_join
from deskhouse.operators.ordering import with_running_totals
from deskhouse.operators.quantiles import exact_percentiles
from deskhouse.plans.dimensions import DATE_TABLE, PRODUCT, Dimensions, unpivot_members

_PERIOD_COLUMNS = ["ano", "trimestre", "mes"]


def build_kpi_rollup(daily_fact_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Roll up volume and violations by month, quarter, year and all time, per product and overall.

    Uses the pre-aggregated daily fact table, so refresh cost is independent of the incident count.
    """
    count_aggs = [
        F.sum(name).alias(name) for name in ("qtd_incidentes", "qtd_kpi_violado")
    ]
    dated_df = lookup_join(daily_fact_df, dimensions[DATE_TABLE], "data_sk", "inner")
    monthly_df = dated_df.groupBy(*_PERIOD_COLUMNS, PRODUCT.key).agg(*count_aggs)
    periods = [_PERIOD_COLUMNS[:depth] for depth in range(len(_PERIOD_COLUMNS) + 1)]
    grouping_sets = periods + [[*period, "produto"] for period in periods]
    totals_df = (
        lookup_join(monthly_df, dimensions[PRODUCT.table], PRODUCT.key, "inner")
        .groupingSets(grouping_sets, *_PERIOD_COLUMNS, "produto")
        .agg(*count_aggs)
    )
    period_level = (
        when(col("ano").isNull(), "all")
        .when(col("trimestre").isNull(), "year")
        .when(col("mes").isNull(), "quarter")
        .otherwise("month")
    )
    period_total = F.max("qtd_incidentes").over(Window.partitionBy(*_PERIOD_COLUMNS))
    return totals_df.select(
        period_level.alias("period_level"),
        "*",
        safe_divide("qtd_kpi_violado", "qtd_incidentes").alias("violation_rate"),
        safe_divide("qtd_incidentes", period_total).alias("volume_share"),
    )


def rank_sla_breaches(silver_df: DataFrame) -> DataFrame:
    """Rank products, categories and teams by SLA breach count, with their cumulative share."""
    member_counts_df = (
        unpivot_members(silver_df.filter(counts_for_kpi()), keep=["kpi_violado_fonte"])
        .groupBy("dimension", "member")
        .agg(
            count("*").alias("kpi_rows"),
            count_if("kpi_violado_fonte").alias("violated_rows"),
        )
    )
    ranked_df = with_running_totals(
        member_counts_df,
        {"members": lit(1), "violations": col("violated_rows")},
        order_by=[desc("violated_rows"), "member"],
        within=["dimension"],
    )
    return ranked_df.select(
        *member_counts_df.columns,
        safe_divide("violated_rows", "kpi_rows").alias("violation_rate"),
        col("running_members").cast("int").alias("risk_rank"),
        safe_divide("running_violations", "total_violations").alias("cumulative_share"),
    )


def compute_duration_percentiles(silver_df: DataFrame) -> DataFrame:
    """Compute exact duration percentiles per product and priority, with the mean for comparison."""
    percentiles = {
        "p50_seconds": 50,
        "p90_seconds": 90,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    valid_df = silver_df.filter(col("duracao_segundos") >= 0)
    summary_df = exact_percentiles(
        valid_df, ["produto", "prioridade_num"], "duracao_segundos", percentiles
    )
    return summary_df.withColumnRenamed("mean", "mean_seconds")
