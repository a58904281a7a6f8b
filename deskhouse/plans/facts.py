"""The star schema's fact tables: one row per incident, and a daily aggregate for dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from deskhouse.functions.numbers import exact_sum, mean_to_one_decimal
from deskhouse.functions.rules import counts_for_kpi
from deskhouse.functions.times import date_key
from deskhouse.operators.joins import lookup_join
from deskhouse.plans.dimensions import (
    CATEGORY,
    MEMBER_DIMENSIONS,
    PRODUCT,
    Dimensions,
    MemberDimension,
)

# The published columns of the incident fact, in order.
FACT_COLUMNS = (
    "numero_incidente",
    "data_sk",
    "produto_sk",
    "categoria_sk",
    "equipe_sk",
    "prioridade_num",
    "subcategoria",
    "item_configuracao",
    "status",
    "aberto_por",
    "duracao_segundos",
    "tem_incidente_pai",
    "entrou_kpi_flag_fonte",
    "entrou_kpi_flag_calculada",
    "kpi_regra_divergente",
    "kpi_violado_fonte",
    "duracao_suspeita",
    "dt_aberto",
    "dt_resolvido",
    "dt_encerrado",
)

DAILY_GRAIN = ("data_abertura", "produto", "categoria", "prioridade_num")
DAILY_TOTALS = ("qtd_incidentes", "qtd_kpi_violado", "timed_incidents", "total_seconds")
DAILY_MEASURES = ("qtd_incidentes", "qtd_kpi_violado", "duracao_media_segundos")


def with_dimension_keys(
    df: DataFrame,
    dimensions: Dimensions,
    specs: Sequence[MemberDimension] = MEMBER_DIMENSIONS,
) -> DataFrame:
    """Add ``data_sk`` and the members' surrogate keys. A null or unknown member gets a null key."""
    for dim in specs:
        df = lookup_join(df, dimensions[dim.table], dim.column)
    return df.withColumn("data_sk", date_key(col("data_abertura")))


def build_incident_fact(silver: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build one fact row per silver row. Incidents are not shuffled if the dimensions are small."""
    return with_dimension_keys(silver, dimensions).select(*FACT_COLUMNS)


def aggregate_daily_totals(
    silver: DataFrame, grain: Sequence[str] = DAILY_GRAIN
) -> DataFrame:
    """Aggregate KPI incidents to daily totals that can be added or subtracted exactly."""
    duration = col("duracao_segundos")
    return (
        silver.filter(counts_for_kpi())
        .groupBy(*grain)
        .agg(
            count("*").alias("qtd_incidentes"),
            count_if("kpi_violado_fonte").alias("qtd_kpi_violado"),
            count(duration).alias("timed_incidents"),
            exact_sum(duration).alias("total_seconds"),
        )
    )


def compute_daily_measures(
    totals: DataFrame, grain: Sequence[str] = DAILY_GRAIN
) -> DataFrame:
    """Derive dashboard measures from daily totals, reducing duration sum and count to a mean."""
    mean = mean_to_one_decimal(col("total_seconds"), col("timed_incidents"))
    return totals.withColumn("duracao_media_segundos", mean).select(
        *grain, *DAILY_MEASURES
    )


def daily_fact(
    silver: DataFrame, dimensions: Dimensions, totals: DataFrame | None = None
) -> DataFrame:
    """Build the daily fact, looking up surrogate keys after aggregation.

    Args:
        totals: precomputed `aggregate_daily_totals` of ``silver``, which is then not read.
    """
    totals = aggregate_daily_totals(silver) if totals is None else totals
    keyed = with_dimension_keys(
        compute_daily_measures(totals), dimensions, [PRODUCT, CATEGORY]
    )
    return keyed.select(
        "data_sk", PRODUCT.key, CATEGORY.key, "prioridade_num", *DAILY_MEASURES
    )
