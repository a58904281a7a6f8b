"""Silver layer: typed incidents with quality flags, the calendar and the daily feature series.

Suspect rows are flagged, never dropped or corrected, so silver always reconciles with bronze.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from deskhouse.concurrency import run_concurrently
from deskhouse.domain import (
    DELIVERY_ORDER,
    HISTORY,
    STANDARD_RULES,
    UNCLASSIFIED,
    YES,
    Period,
    ServiceRules,
)
from deskhouse.functions.parsing import (
    parse_day,
    parse_integer,
    parse_timestamp,
    parse_priority_label,
    priority_number,
)
from deskhouse.functions.rules import counts_for_kpi, is_kpi_eligible, sla_seconds
from deskhouse.operators.calendar import day_attributes, build_date_range
from deskhouse.operators.latest import latest_per_key
from deskhouse.operators.series import DailySeries
from deskhouse.plans.facts import aggregate_daily_totals
from deskhouse.storage.catalog import Layer
from deskhouse.storage.scratch import materialize_beyond_scope

INCIDENTS_TABLE = "incidentes_tratados"
QUARANTINE_TABLE = "incidentes_quarentena"
CALENDAR_TABLE = "features_calendario"
PRODUCT_SERIES_TABLE = "features_series_produto"
CATEGORY_SERIES_TABLE = "features_series_categoria"
# Table name -> segment columns of its series.
SERIES_TABLES = {
    PRODUCT_SERIES_TABLE: ["produto"],
    CATEGORY_SERIES_TABLE: ["categoria"],
}
SILVER_TABLES = (INCIDENTS_TABLE, CALENDAR_TABLE, *SERIES_TABLES)

# Output columns of the typed incidents table, in order.
SILVER_COLUMNS = (
    "numero_incidente",
    "prioridade_num",
    "prioridade_desc",
    "produto",
    "categoria",
    "subcategoria",
    "grupo_designado",
    "item_configuracao",
    "dt_aberto",
    "dt_resolvido",
    "dt_encerrado",
    "data_abertura",
    "duracao_segundos",
    "sla_segundos",
    "codigo_fechamento",
    "descricao_resumida",
    "solucao",
    "aberto_por",
    "tem_incidente_pai",
    "status",
    "entrou_kpi_flag_fonte",
    "entrou_kpi_flag_calculada",
    "kpi_regra_divergente",
    "kpi_violado_fonte",
    "duracao_suspeita",
)


def with_typed_columns(
    raw_df: DataFrame, rules: ServiceRules = STANDARD_RULES
) -> DataFrame:
    """Add all silver columns to raw rows, for jobs that need both typed and raw values.

    Only ``produto`` and ``categoria`` are overwritten: most monitoring alerts have neither, so
    nulls are treated as unclassified rather than invalid. Unused columns are never computed.
    """
    for expressions in _get_typing_expressions(raw_df.sparkSession, rules):
        raw_df = raw_df.withColumns(expressions)
    return raw_df


@lru_cache(maxsize=8)
def _get_typing_expressions(
    spark: SparkSession, rules: ServiceRules
) -> list[dict[str, Column]]:
    """Build the silver expressions, cached per session as this takes thousands of JVM calls."""
    priority = col("prioridade_num")
    has_parent = col("tem_incidente_pai")
    parsed_columns = {
        "numero_incidente": col("numero"),
        "prioridade_num": priority_number(col("prioridade")),
        "prioridade_desc": parse_priority_label(col("prioridade")),
        **{
            name: coalesce(name, lit(UNCLASSIFIED)) for name in ("produto", "categoria")
        },
        **{
            f"dt_{name}": parse_timestamp(col(name))
            for name in ("aberto", "resolvido", "encerrado")
        },
        "data_abertura": parse_day(col("aberto")),
        "duracao_segundos": parse_integer(col("duracao")),
        "tem_incidente_pai": col("incidente_pai").isNotNull(),
        "entrou_kpi_flag_fonte": col("entrou_kpi") == YES,
        "kpi_violado_fonte": col("kpi_violado") == YES,
    }
    rule_columns = {
        "sla_segundos": sla_seconds(priority, rules),
        "entrou_kpi_flag_calculada": is_kpi_eligible(
            priority, has_parent, col("status"), rules
        ),
    }
    duration_threshold = rules.suspect_factor * col("sla_segundos").cast("bigint")
    quality_flags = {
        "kpi_regra_divergente": counts_for_kpi() != col("entrou_kpi_flag_calculada"),
        "duracao_suspeita": counts_for_kpi()
        & (col("duracao_segundos") > duration_threshold),
    }
    return [parsed_columns, rule_columns, quality_flags]


def build_silver_incidents(
    raw_df: DataFrame, rules: ServiceRules = STANDARD_RULES
) -> DataFrame:
    """Build one typed silver row per raw row, in a single pass without a shuffle."""
    return with_typed_columns(raw_df, rules).select(*SILVER_COLUMNS)


def get_latest_incidents(
    deliveries_df: DataFrame, columns: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate on ``numero``, returning the given columns from the latest delivery."""
    projected_df = deliveries_df.select("numero", *DELIVERY_ORDER, *columns)
    return latest_per_key(projected_df, ["numero"], DELIVERY_ORDER).drop(
        *DELIVERY_ORDER
    )


def build_calendar_table(spark: SparkSession, calendar: Period = HISTORY) -> DataFrame:
    """Build one row per day, with calendar attributes that can be joined to any series."""
    dates_df = build_date_range(spark, calendar, "data_abertura")
    return dates_df.withColumns(day_attributes(col("data_abertura")))


def define_incident_series(segment_columns: Sequence[str]) -> DailySeries:
    return DailySeries(segment_columns, day="data_abertura", count="qtd_incidentes")


def build_kpi_series(
    silver_df: DataFrame,
    segment_columns: Sequence[str],
    calendar: Period = HISTORY,
    totals_df: DataFrame | None = None,
) -> DataFrame:
    """Build the daily KPI volume per segment, with lags, moving averages and targets.

    KPI volume is the forecast target, since total volume is mostly driven by monitoring tools.

    Args:
        totals_df: precomputed `aggregate_daily_totals` of ``silver_df``. If provided,
            ``silver_df`` is not read.
    """
    series = define_incident_series(segment_columns)
    if totals_df is None:
        return series.build(silver_df.filter(counts_for_kpi()), calendar)
    return series.build(totals_df, calendar, weight=series.count)


def quarantine_reasons(day: Column, priority: Column, calendar: Period) -> Column:
    """Return the comma-separated reasons a row cannot get dimension keys; empty for valid rows."""
    failure_conditions = {
        "no_date": day.isNull(),
        "outside_calendar": ~calendar.contains(day),
        "no_team": col("grupo_designado").isNull(),
        "no_priority": priority.isNull(),
    }
    return concat_ws(
        ",", *[when(failed, reason) for reason, failed in failure_conditions.items()]
    )


def split_valid_and_quarantined(
    raw_df: DataFrame, calendar: Period = HISTORY
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those with valid dimension keys and the rest, with their ``reasons``."""
    day = parse_day(col("aberto"))
    priority = priority_number(col("prioridade"))
    reasons = quarantine_reasons(day, priority, calendar)
    has_team = col("grupo_designado").isNotNull()
    is_valid = calendar.contains(day) & has_team & priority.isNotNull()
    quarantined_df = raw_df.filter(~is_valid.eqNullSafe(True))
    return raw_df.filter(is_valid), quarantined_df.withColumn("reasons", reasons)


class RowCountMismatchError(Exception):
    """Raised when the valid and quarantined row counts do not sum to the input row count."""


@dataclass(frozen=True)
class SilverLayer:
    """Rebuilds the silver tables from raw rows that use the short column names."""

    layer: Layer
    calendar: Period = HISTORY
    rules: ServiceRules = STANDARD_RULES

    def build(
        self, raw_df: DataFrame, quarantine: bool = False, share_totals: bool = False
    ) -> DataFrame | None:
        """Overwrite all silver tables. The series are built from the stored, already typed rows.

        Args:
            share_totals: build the series from `aggregate_daily_totals` and return those totals,
                so both series and the gold daily fact share a single scan.
        """
        incidents_df = (
            self.store_keyable(raw_df) if quarantine else self.store_incidents(raw_df)
        )
        totals_df = (
            materialize_beyond_scope(aggregate_daily_totals(incidents_df))
            if share_totals
            else None
        )
        series_by_table = {
            table: build_kpi_series(
                incidents_df, segment_columns, self.calendar, totals_df
            )
            for table, segment_columns in SERIES_TABLES.items()
        }
        calendar_df = build_calendar_table(self.layer.spark, self.calendar)
        self.layer.replace_all({CALENDAR_TABLE: calendar_df, **series_by_table})
        return totals_df

    def store_incidents(self, raw_df: DataFrame) -> DataFrame:
        """Cast and write all rows, and unpublish any stale quarantine table from an earlier run."""
        incidents_df = self._store_typed(raw_df)
        self.layer.withdraw(QUARANTINE_TABLE)
        return incidents_df

    def store_keyable(self, raw_df: DataFrame) -> DataFrame:
        """Cast and write rows with valid dimension keys; quarantine the rest raw, with reasons."""
        valid_df, quarantined_df = split_valid_and_quarantined(raw_df, self.calendar)
        valid_count, quarantined_count, input_count = run_concurrently(
            self.layer.spark,
            lambda: self._store_typed(valid_df).count(),
            lambda: self.layer.replace(QUARANTINE_TABLE, quarantined_df).count(),
            raw_df.count,
        )
        if valid_count + quarantined_count != input_count:
            raise RowCountMismatchError(
                f"of {input_count} rows, {valid_count} passed and {quarantined_count} did not"
            )
        return self.layer.read(INCIDENTS_TABLE)

    def _store_typed(self, raw_df: DataFrame) -> DataFrame:
        typed_df = build_silver_incidents(raw_df, self.rules)
        return self.layer.replace(INCIDENTS_TABLE, typed_df, day="data_abertura")
