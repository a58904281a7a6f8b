"""Generate daily product forecasts as extracts arrive, and store them alongside actuals."""

from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    lit,
    struct,
    when,
)

from deskhouse.domain import Period
from deskhouse.forecasting.features import build_forecast_examples
from deskhouse.forecasting.volume import VolumeForecaster
from deskhouse.functions.rules import counts_for_kpi
from deskhouse.functions.times import to_utc_date
from deskhouse.operators.joins import lookup_join
from deskhouse.plans.silver import define_incident_series, with_typed_columns
from deskhouse.streaming.job import IncrementalTableJob

_DATE_COLUMN = "data_abertura"
_KEY_COLUMNS = (_DATE_COLUMN, "produto", "horizon_days")
_FORECAST_COLUMNS = (
    *_KEY_COLUMNS,
    "target_day",
    "qtd_incidentes",
    "lag_7d",
    "media_movel_14d",
    "predicted",
)
_MAX_LAG = timedelta(days=14)


@dataclass(frozen=True)
class LiveForecasts(IncrementalTableJob):
    """Forecast with saved models after each landing day, using the previous day as the origin.

    Counts are stored with the date they became available, so forecasts are point-in-time correct
    regardless of how the stream is batched. Extracts must arrive in landing order. Issued forecasts
    are immutable; only ``actual`` is updated by late-arriving rows.

    Attributes:
        models: the folder containing the saved models.
    """

    name = "previsoes_emitidas"
    source_columns = ("produto", "aberto", "entrou_kpi")

    models: str = field(kw_only=True)

    def start_from(self, history: DataFrame) -> None:
        """Seed the counts table with deliveries received before the stream started."""
        counts = _count_kpi_rows(
            self.prepare(history).withColumn("origin", lit(None).cast("date"))
        )
        self.table("counts").append(counts, batch=-1)

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        """Flag KPI rows and add ``origin``, the earliest forecast origin that can use each row."""
        origin = date_sub(to_utc_date(col("landed_at")), 1).alias("origin")
        typed = with_typed_columns(deliveries, self.rules)
        return typed.select(
            origin, "produto", _DATE_COLUMN, counts_for_kpi().alias("is_kpi")
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        self.table("counts").append(_count_kpi_rows(rows), batch)
        self.issue(day_is_over=False)

    def issue(self, day_is_over: bool = True) -> None:
        """Issue pending forecasts, including the latest landing day only if ``day_is_over``."""
        counts, forecast_table = self.table("counts").read(), self.table(
            "forecasts", _KEY_COLUMNS
        )
        all_origins = sorted(
            day for [day] in counts.select("origin").dropna().distinct().collect()
        )
        origins = all_origins if day_is_over else all_origins[:-1]
        counts = counts.filter("kpi_rows > 0")
        if forecast_table.exists():
            existing_df = forecast_table.read()
            issued_origins = {
                day for [day] in existing_df.select(_DATE_COLUMN).distinct().collect()
            }
            new_df = self._forecasts(
                counts, [day for day in origins if day not in issued_origins]
            )
            forecasts = _with_actuals(
                existing_df.drop("actual").union(new_df), counts, origins
            )
            forecast_table.merge(forecasts.subtract(existing_df))
        else:
            forecast_table.replace(
                _with_actuals(self._forecasts(counts, origins), counts, origins)
            )

    def result(self) -> DataFrame:
        return self.table("forecasts", _KEY_COLUMNS).read()

    def _forecasts(self, counts: DataFrame, origins: list[date]) -> DataFrame:
        """Forecast from each origin using a point-in-time snapshot of each product's series."""
        dates = origins or [date.today()]
        period = Period(dates[0] - _MAX_LAG, dates[-1])
        as_of_counts = (
            counts.withColumn("viewer", explode(lit(origins).cast("array<date>")))
            .filter("origin IS NULL OR origin <= viewer")
            .select(struct("viewer", "produto").alias("view"), _DATE_COLUMN, "kpi_rows")
        )
        series = define_incident_series(["view"]).build(
            as_of_counts, period, weight="kpi_rows"
        )
        examples = build_forecast_examples(series, "view", period.first)
        scoring_df = examples.filter(col(_DATE_COLUMN) == col("view.viewer")).select(
            "*", "view.produto"
        )
        return (
            VolumeForecaster.load(self.layer.spark, self.models)
            .predict(scoring_df)
            .select(*_FORECAST_COLUMNS)
        )


def _count_kpi_rows(df: DataFrame) -> DataFrame:
    return df.groupBy("origin", "produto", _DATE_COLUMN).agg(
        count_if("is_kpi").alias("kpi_rows")
    )


def _with_actuals(
    forecasts: DataFrame, counts: DataFrame, origins: list[date]
) -> DataFrame:
    """Add the ``actual`` count, leaving it null for target days after the latest origin."""
    join_keys = ["produto", "target_day"]
    daily_counts = (
        counts.groupBy("produto", _DATE_COLUMN)
        .agg(F.sum("kpi_rows"))
        .toDF(*join_keys, "actual")
    )
    is_target_known = col("target_day") <= lit(max(origins, default=None))
    actual = when(is_target_known, coalesce("actual", lit(0))).alias("actual")
    return lookup_join(forecasts, daily_counts, join_keys).select(
        *_FORECAST_COLUMNS, actual
    )
