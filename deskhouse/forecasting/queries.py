"""Forecasting queries trained and evaluated on the archived incident history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deskhouse.domain import HISTORY
from deskhouse.forecasting import evaluation
from deskhouse.forecasting.breach_risk import score_breach_risk
from deskhouse.forecasting.explanations import explain_forecasts
from deskhouse.forecasting.features import (
    HOLDOUT,
    build_feature_matrix,
    build_forecast_examples,
)
from deskhouse.forecasting.intervals import compute_prediction_intervals
from deskhouse.forecasting.live import LiveForecasts
from deskhouse.forecasting.publishing import publish_forecasts, train_and_save
from deskhouse.forecasting.volume import VolumeForecaster, predict_holdout
from deskhouse.functions.times import to_utc_date
from deskhouse.plans.dimensions import PRODUCT, build_member_dimensions
from deskhouse.plans.silver import (
    build_kpi_series,
    build_silver_incidents,
    with_typed_columns,
)
from deskhouse.sources.archive import read_history, read_updates
from deskhouse.storage.catalog import scratch_layer
from deskhouse.storage.incremental import IncrementalTable
from deskhouse.storage.scratch import materialize
from deskhouse.streaming.job import replay

BACKTEST_MONTHS = (date(2025, 10, 1), date(2025, 11, 1), date(2025, 12, 1))
# The streaming forecast job is stopped and restarted before processing this day's extracts.
RESTART_DAY = date(2026, 1, 16)


def forecast_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product feature matrix for the stable period with a time-based train/test split."""
    return build_feature_matrix(_build_examples(spark, data_dir, "produto"), "produto")


def forecast_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline forecast errors per product."""
    return evaluation.compute_baseline_errors(
        _build_examples(spark, data_dir, "produto"), "produto"
    )


def forecast_product_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day and next-week KPI volume per product on the holdout set."""
    return _forecast_volume(spark, data_dir, "produto")


def forecast_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day and next-week KPI volume per category on the holdout set."""
    return _forecast_volume(spark, data_dir, "categoria")


def forecast_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for each holdout product forecast."""
    intervals = compute_prediction_intervals(
        _materialize_examples(spark, data_dir), "produto"
    )
    return _select_with_actuals(
        intervals, "produto", "predicted", "lower_bound", "upper_bound"
    )


def forecast_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and baseline holdout errors per product."""
    predictions = predict_holdout(
        _materialize_examples(spark, data_dir), "produto", HOLDOUT
    )
    return evaluation.compute_errors_by_segment(predictions, "produto")


def forecast_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global feature importances for the product forecast."""
    train_df = _materialize_examples(spark, data_dir).filter(HOLDOUT.is_training())
    return VolumeForecaster.fit(train_df, "produto").importances(spark)


def forecast_local_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions for each holdout product forecast."""
    examples = _materialize_examples(spark, data_dir)
    train_df = examples.filter(HOLDOUT.is_training())
    forecaster = VolumeForecaster.fit(train_df, "produto")
    return explain_forecasts(forecaster, train_df, examples.filter(HOLDOUT.is_test()))


def forecast_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the product forecast on the last three months, retraining before each month."""
    examples = _materialize_examples(spark, data_dir)
    return evaluation.rolling_backtest(
        examples, "produto", BACKTEST_MONTHS, HISTORY.last
    )


def forecast_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boosted trees and a random forest on the validation months and flag the best."""
    experiment_log = IncrementalTable(scratch_layer(spark, "gold"), "experimentos")
    return evaluation.select_models(
        _materialize_examples(spark, data_dir), "produto", experiment_log
    ).select(
        "horizon_days",
        "model_kind",
        "train_rows",
        "validation_rows",
        "mae",
        "rmse",
        "baseline_rmse",
        "chosen",
    )


def forecast_publish_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labelled data, save the models, and publish the latest day's forecasts."""
    examples = _materialize_examples(spark, data_dir)
    products = build_member_dimensions(
        build_silver_incidents(read_history(spark, data_dir)), [PRODUCT]
    )
    gold = scratch_layer(spark, "gold")
    models = train_and_save(gold, examples)
    return publish_forecasts(gold, models, examples, products, HISTORY.last).drop(
        "data_abertura"
    )


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the update stream and return the issued product forecasts with actual volumes."""
    gold = scratch_layer(spark, "gold")
    updates = read_updates(spark, data_dir)
    job = LiveForecasts(
        gold, models=train_and_save(gold, _materialize_examples(spark, data_dir))
    )
    job.start_from(read_history(spark, data_dir))
    is_before_restart = to_utc_date(col("landed_at")) < RESTART_DAY
    stream = read_updates(spark, data_dir, as_stream=True)
    replay(job, stream.filter(is_before_restart), updates.filter(~is_before_restart))
    job.issue()
    return job.result()


def breach_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recent KPI incident's SLA breach probability as of its opening time."""
    return score_breach_risk(with_typed_columns(read_history(spark, data_dir)))


def _build_examples(spark: SparkSession, data_dir: str, segment_col: str) -> DataFrame:
    series = build_kpi_series(
        build_silver_incidents(read_history(spark, data_dir)), [segment_col]
    )
    return build_forecast_examples(series, segment_col)


def _materialize_examples(
    spark: SparkSession, data_dir: str, segment_col: str = "produto"
) -> DataFrame:
    return materialize(_build_examples(spark, data_dir, segment_col))


def _forecast_volume(spark: SparkSession, data_dir: str, segment_col: str) -> DataFrame:
    predictions = predict_holdout(
        _materialize_examples(spark, data_dir, segment_col), segment_col, HOLDOUT
    )
    return _select_with_actuals(predictions, segment_col, "predicted")


def _select_with_actuals(
    forecasts: DataFrame, segment_col: str, *values: str
) -> DataFrame:
    actual = col("target").alias("actual")
    return forecasts.select(
        "data_abertura", segment_col, "horizon_days", "target_day", actual, *values
    )
