"""Build supervised examples from a daily time series and split them chronologically.

An example is identified by a forecast *origin* date, a segment and a horizon. Its features are
known as of the origin; its target is the count on the *target day* (origin plus horizon).
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, date_add, lag, when

from deskhouse.domain import STABLE_PERIOD, Period
from deskhouse.functions.rows import explode_rows
from deskhouse.operators.calendar import day_attributes

HORIZONS = (1, 7)
CALENDAR_FEATURES = (
    "ano",
    "mes",
    "dia",
    "trimestre",
    "dia_semana_num",
    "is_fim_de_semana",
    "semana_do_ano",
)
SERIES_FEATURES = (
    "qtd_incidentes",
    "lag_1d",
    "lag_7d",
    "lag_14d",
    "media_movel_7d",
    "media_movel_14d",
)
NUMERIC_FEATURES = CALENDAR_FEATURES + SERIES_FEATURES


def build_forecast_examples(
    series: DataFrame, segment: str, first_origin: date = STABLE_PERIOD.first
) -> DataFrame:
    """Build examples from `build_kpi_series` output, starting at ``first_origin``.

    Rows with missing lags are dropped. ``target`` is null if the target day is past the end of the
    series. ``same_weekday`` is the seasonal naive baseline: the count a week before the target day.
    ``level`` is the 14-day moving average excluding days before ``first_origin``, which belong to a
    different regime.
    """
    origin = col("data_abertura")
    window = Window.partitionBy(segment).orderBy(origin)
    count = col("qtd_incidentes")
    seasonal_lags = {
        f"week_before_d{n}": lag(count, 7 - n).over(window) for n in HORIZONS
    }
    level = avg(when(origin >= first_origin, count)).over(window.rowsBetween(-13, 0))
    horizons = explode_rows(
        {
            "horizon_days": n,
            "target_day": date_add(origin, n),
            "target": col(f"target_d{n}"),
            "same_weekday": col(f"week_before_d{n}"),
        }
        for n in HORIZONS
    )
    return (
        series.withColumns({**seasonal_lags, "level": level})
        .filter(origin >= first_origin)
        .dropna(subset=list(SERIES_FEATURES))
        .withColumns(day_attributes(origin))
        .select(origin, segment, *NUMERIC_FEATURES, "level", horizons)
    )


@dataclass(frozen=True)
class TimeSplit:
    """A train/test split that trains only on targets known before the first test origin.

    A random split would leak test days into the training data.

    Attributes:
        test_origins: the forecast origins in the test set.
        known_until: the inclusive cutoff date for observable targets.
    """

    test_origins: Period
    known_until: date

    def is_training(self) -> Column:
        return col("target_day") < self.test_origins.first

    def is_test(self) -> Column:
        is_target_known = col("target_day") <= self.known_until
        return self.test_origins.contains(col("data_abertura")) & is_target_known


# The last two months are held out. The two months before them are used for model selection.
HOLDOUT = TimeSplit(Period(date(2025, 11, 1), STABLE_PERIOD.last), STABLE_PERIOD.last)
VALIDATION = TimeSplit(Period(date(2025, 9, 1), date(2025, 10, 31)), date(2025, 10, 31))


def build_feature_matrix(
    examples: DataFrame, segment: str, split: TimeSplit = HOLDOUT
) -> DataFrame:
    """Return the examples with a known target, each assigned to ``train``, ``test`` or ``gap``."""
    split_name = (
        when(split.is_training(), "train")
        .when(split.is_test(), "test")
        .otherwise("gap")
    )
    columns = ["data_abertura", segment, "horizon_days", *NUMERIC_FEATURES, "target"]
    labeled_df = examples.filter(col("target_day") <= split.known_until)
    return labeled_df.select(*columns, split_name.alias("split_name"))
