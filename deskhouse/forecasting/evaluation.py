"""Evaluate forecasts against actuals and naive baselines."""

from calendar import monthrange
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    current_timestamp,
    greatest,
    lit,
    row_number,
    sqrt,
    struct,
)

from deskhouse.concurrency import map_concurrently
from deskhouse.domain import Period
from deskhouse.forecasting.features import HOLDOUT, HORIZONS, VALIDATION, TimeSplit
from deskhouse.forecasting.volume import (
    BOOSTED_TREES,
    DEFAULT_SETTINGS,
    ModelSettings,
    predict_holdout,
)
from deskhouse.functions.numbers import sum_or_zero
from deskhouse.functions.rows import explode_rows, alias_columns
from deskhouse.operators.frames import constant_rows, union_all
from deskhouse.storage import files
from deskhouse.storage.incremental import IncrementalTable

# Baseline name -> the column in the examples that holds its forecast.
BASELINES = {
    "last_day": "qtd_incidentes",
    "same_weekday": "same_weekday",
    "mean_7d": "media_movel_7d",
}
CANDIDATES = (ModelSettings(BOOSTED_TREES, trees=12, max_depth=3), DEFAULT_SETTINGS)


def mean_absolute_error(forecast_col: str) -> Column:
    return avg(F.abs(_forecast_error(forecast_col)))


def root_mean_squared_error(forecast_col: str) -> Column:
    """Return the RMSE, floored at the MAE to guard against rounding when all errors are equal."""
    return greatest(
        sqrt(avg(_forecast_error(forecast_col) ** 2)), mean_absolute_error(forecast_col)
    )


def _forecast_error(forecast_col: str) -> Column:
    return col(forecast_col) - col("target")


def compute_baseline_errors(
    examples: DataFrame, segment: str, split: TimeSplit = HOLDOUT
) -> DataFrame:
    """Compute each baseline's test errors by segment and horizon."""
    forecasts = explode_rows(
        {"baseline": name, "forecast": col(column).cast("double")}
        for name, column in BASELINES.items()
    )
    return (
        examples.filter(split.is_test())
        .select(segment, "horizon_days", "target", forecasts)
        .groupBy(segment, "horizon_days", "baseline")
        .agg(
            count("*").alias("test_days"),
            mean_absolute_error("forecast").alias("mae"),
            root_mean_squared_error("forecast").alias("rmse"),
        )
    )


def compute_errors_by_segment(predictions: DataFrame, segment: str) -> DataFrame:
    """Compute model and weekly seasonal naive baseline errors by segment and horizon."""
    return predictions.groupBy(segment, "horizon_days").agg(
        count("*").alias("test_days"),
        F.sum("target").alias("actual_total"),
        F.sum("predicted").alias("predicted_total"),
        mean_absolute_error("predicted").alias("mae"),
        root_mean_squared_error("predicted").alias("rmse"),
        mean_absolute_error("same_weekday").alias("baseline_mae"),
        root_mean_squared_error("same_weekday").alias("baseline_rmse"),
    )


def run_experiment(
    examples: DataFrame,
    segment: str,
    split: TimeSplit,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and evaluate once, returning row counts and errors per horizon across all segments."""
    dfs = [
        predict_holdout(examples, segment, split, settings),
        examples.filter(split.is_training()).select(
            "horizon_days", lit(True).alias("trained_on")
        ),
        constant_rows(
            examples.sparkSession, [{"horizon_days": horizon} for horizon in HORIZONS]
        ),
    ]
    return (
        union_all(dfs)
        .groupBy("horizon_days")
        .agg(
            count("trained_on").alias("train_rows"),
            count("predicted").alias("test_rows"),
            sum_or_zero("target").alias("actual_total"),
            mean_absolute_error("predicted").alias("mae"),
            root_mean_squared_error("predicted").alias("rmse"),
            root_mean_squared_error("same_weekday").alias("baseline_rmse"),
        )
    )


def rolling_backtest(
    examples: DataFrame, segment: str, months: Sequence[date], known_until: date
) -> DataFrame:
    """Backtest with monthly retraining. ``months`` holds the first day of each test month."""

    def evaluate_month(start: date) -> DataFrame:
        end = start.replace(day=monthrange(start.year, start.month)[1])
        metrics = run_experiment(
            examples, segment, TimeSplit(Period(start, end), known_until)
        )
        return metrics.select(lit(f"{start:%Y-%m}").alias("test_month"), "*")

    return union_all(map_concurrently(examples.sparkSession, evaluate_month, months))


def select_models(
    examples: DataFrame,
    segment: str,
    experiment_log: IncrementalTable,
    candidates: Sequence[ModelSettings] = CANDIDATES,
    split: TimeSplit = VALIDATION,
) -> DataFrame:
    """Evaluate each candidate, log its settings and metrics, and return this comparison's rows.

    For each horizon, the candidate with the lowest validation RMSE is marked ``chosen``. Ties go to
    the earlier candidate.
    """
    comparison_id = files.unique_name("comparison")

    def evaluate_candidate(index: int) -> DataFrame:
        settings = candidates[index]
        metadata = {
            "comparison": comparison_id,
            "recorded_at": current_timestamp(),
            "candidate": index,
            "model_kind": settings.kind,
            "settings": struct(*alias_columns(asdict(settings))),
        }
        return run_experiment(examples, segment, split, settings).select(
            *alias_columns(metadata), "*"
        )

    results = map_concurrently(
        examples.sparkSession, evaluate_candidate, range(len(candidates))
    )
    rank_window = Window.partitionBy("horizon_days").orderBy("rmse", "candidate")
    experiment_log.append(
        union_all(results)
        .withColumnRenamed("test_rows", "validation_rows")
        .withColumn("chosen", row_number().over(rank_window) == 1)
    )
    return experiment_log.read().filter(col("comparison") == comparison_id)
