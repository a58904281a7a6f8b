"""Data quality audits that trace incidents across extracts and layers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, greatest, struct

from deskhouse.functions.numbers import safe_divide, sum_or_zero
from deskhouse.functions.parsing import parse_timestamp
from deskhouse.functions.rows import alias_columns
from deskhouse.functions.rules import counts_for_kpi
from deskhouse.functions.times import month_label, month_start, month_of_date_key
from deskhouse.operators.frames import union_all
from deskhouse.operators.joins import lookup_join
from deskhouse.operators.ordering import with_row_number
from deskhouse.operators.profiling import find_spelling_variants
from deskhouse.plans.gold import DAILY_FACT_TABLE, FACT_TABLE
from deskhouse.plans.silver import INCIDENTS_TABLE, PRODUCT_SERIES_TABLE
from deskhouse.quality.exploration import profile_cast_failures
from deskhouse.storage.catalog import Layer

# Categorical columns whose values become dimension members, flags or model features.
VOCABULARY_COLUMNS = (
    "prioridade",
    "produto",
    "categoria",
    "grupo_designado",
    "item_configuracao",
    "aberto_por",
    "status",
)


def publish_audits(raw_df: DataFrame, silver: Layer, gold: Layer) -> None:
    """Overwrite the silver ``audit_*`` tables using raw bronze rows and the stored layers."""
    incidents_df = silver.read(INCIDENTS_TABLE)
    series_df = silver.read(PRODUCT_SERIES_TABLE)
    fact_df = gold.read(FACT_TABLE)
    daily_fact_df = gold.read(DAILY_FACT_TABLE)
    audits = {
        "arrivals": audit_arrivals(raw_df),
        "typing_losses": profile_cast_failures(raw_df),
        "spelling_variants": find_spelling_variants(raw_df, VOCABULARY_COLUMNS),
        "violation_flag": audit_violation_flags(incidents_df),
        "reconciliation": reconcile_layers(
            incidents_df, series_df, fact_df, daily_fact_df
        ),
    }
    silver.replace_all({f"audit_{name}": audit_df for name, audit_df in audits.items()})


def audit_arrivals(
    deliveries_df: DataFrame, tie_break: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Count the new, redelivered and late-arriving incidents in each extract.

    An incident is late if it was already closed when an earlier extract landed. Deliveries with the
    same landing time are sorted ascending by ``tie_break``, which must start with ``source_file``.
    """
    arrival = struct(
        "landed_at", *tie_break, parse_timestamp(col("encerrado")).alias("closed")
    )
    first_arrivals_df = (
        deliveries_df.groupBy("numero")
        .agg(F.min(arrival).alias("first"))
        .select("first.*")
    )
    arrival_counts_df = (
        lookup_join(
            first_arrivals_df, _with_previous_landing_time(deliveries_df), "landed_at"
        )
        .groupBy("source_file")
        .agg(
            count("*").alias("new"),
            count_if(col("closed") < col("previous_landing")).alias("late"),
        )
    )
    extract_counts_df = deliveries_df.groupBy("source_file").agg(
        count("*").alias("row_count"),
        count_distinct("numero").alias("distinct_numbers"),
    )
    return (
        extract_counts_df.join(arrival_counts_df, "source_file", "left")
        .fillna(0)
        .select(
            *extract_counts_df.columns,
            col("new").alias("first_deliveries"),
            (col("distinct_numbers") - col("new")).alias("redeliveries"),
            col("late").alias("late_deliveries"),
        )
    )


def _with_previous_landing_time(deliveries_df: DataFrame) -> DataFrame:
    landings_df = with_row_number(
        deliveries_df.select("landed_at").distinct(), "position", ["landed_at"]
    )
    previous_df = landings_df.select(
        (col("position") + 1).alias("position"),
        col("landed_at").alias("previous_landing"),
    )
    return lookup_join(landings_df, previous_df, "position").drop("position")


def reconcile_layers(
    silver_df: DataFrame,
    series_df: DataFrame,
    fact_df: DataFrame,
    daily_fact_df: DataFrame,
) -> DataFrame:
    """Return each layer's incident counts per opening month and whether they reconcile."""

    def aggregate_by_month(
        df: DataFrame, month: Column, **metrics: Column
    ) -> DataFrame:
        return df.groupBy(month.alias("ano_mes")).agg(*alias_columns(metrics))

    date_month = month_start(col("data_abertura"))
    key_month = month_of_date_key(col("data_sk"))
    monthly_dfs = [
        aggregate_by_month(
            silver_df,
            date_month,
            silver_rows=count("*"),
            kpi_rows=count_if(counts_for_kpi()),
        ),
        aggregate_by_month(fact_df, key_month, fact_rows=count("*")),
        aggregate_by_month(series_df, date_month, series_total=F.sum("qtd_incidentes")),
        aggregate_by_month(
            daily_fact_df, key_month, daily_total=F.sum("qtd_incidentes")
        ),
    ]
    metric_columns = [
        "silver_rows",
        "fact_rows",
        "kpi_rows",
        "series_total",
        "daily_total",
    ]
    is_balanced = (
        (col("silver_rows") == col("fact_rows"))
        & (col("kpi_rows") == col("series_total"))
        & (col("kpi_rows") == col("daily_total"))
    )
    return (
        union_all(monthly_dfs)
        .groupBy("ano_mes")
        .agg(*[sum_or_zero(name).alias(name) for name in metric_columns])
        .filter(greatest(*metric_columns) > 0)
        .withColumns({"ano_mes": month_label(col("ano_mes")), "balanced": is_balanced})
    )


def audit_violation_flags(silver_df: DataFrame) -> DataFrame:
    """Compare measured SLA breaches with the source's violation flag, per team and priority."""
    exceeds_sla = col("duracao_segundos") > col("sla_segundos")
    is_flagged = col("kpi_violado_fonte").eqNullSafe(True)
    return (
        silver_df.filter(counts_for_kpi())
        .groupBy("grupo_designado", "prioridade_num")
        .agg(
            count("*").alias("kpi_rows"),
            count(exceeds_sla).alias("measurable_rows"),
            count_if(exceeds_sla).alias("overrun_rows"),
            count_if(exceeds_sla & ~is_flagged).alias("unflagged_overruns"),
            count_if(~exceeds_sla & is_flagged).alias("flagged_within_sla"),
            safe_divide(count_if(~exceeds_sla), count(exceeds_sla)).alias("attainment"),
        )
    )
