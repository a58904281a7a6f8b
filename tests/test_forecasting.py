"""Test that the models outperform naive baselines on holdout data without look-ahead leakage."""

from collections import Counter
from datetime import date, timedelta
from itertools import permutations, product
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql.functions import col, explode, lit, when

from deskhouse.concurrency import map_concurrently
from deskhouse.domain import UNCLASSIFIED
from deskhouse.forecasting import queries
from deskhouse.forecasting.evaluation import select_models
from deskhouse.forecasting.explanations import compute_shapley_values
from deskhouse.forecasting.features import (
    HOLDOUT,
    NUMERIC_FEATURES,
    SERIES_FEATURES,
    build_forecast_examples,
)
from deskhouse.forecasting.publishing import (
    forecast_table_name,
    publish_forecasts,
    train_and_save,
)
from deskhouse.forecasting.volume import (
    ModelSettings,
    VolumeForecaster,
    predict_holdout,
)
from deskhouse.plans.dimensions import build_member_dimensions
from deskhouse.plans.silver import build_kpi_series, build_silver_incidents
from deskhouse.sources.archive import read_history
from deskhouse.storage.incremental import IncrementalTable
from deskhouse.storage.scratch import materialize
from tests import brute_force
from tests.builders import read_archive_table, deliveries, make_incident
from tests.comparison import assert_rows, collect_rows


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rmse(errors: pd.Series) -> float:
    return np.sqrt((errors**2).mean())


def examples_of(raw_df, segment: str = "produto"):
    return materialize(
        build_forecast_examples(
            build_kpi_series(build_silver_incidents(raw_df), [segment]), segment
        )
    )


@pytest.mark.parametrize(
    ("query", "segment", "archive"),
    [
        (queries.forecast_product_volume, "produto", "sf0.1"),
        (queries.forecast_category_volume, "categoria", "sf0.01"),
    ],
    indirect=["archive"],
)
def test_forecasts_outperform_seasonal_naive_and_mean_baselines(
    spark, query, segment, archive
):
    examples = to_pandas(examples_of(read_history(spark, archive), segment))
    forecasts = to_pandas(query(spark, archive)).merge(examples, validate="one_to_one")
    assert len(forecasts) == (60 + 54) * examples[segment].nunique()
    assert (forecasts.actual == forecasts.target).all() and (
        forecasts.predicted >= 0
    ).all()
    train_mean = examples.target[
        examples.target_day < HOLDOUT.test_origins.first
    ].mean()
    for _, group in forecasts.groupby("horizon_days"):
        assert rmse(group.predicted - group.actual) < rmse(
            group.same_weekday - group.actual
        )
        assert rmse(group.predicted - group.actual) < rmse(train_mean - group.actual)
        assert 0.75 < group.predicted.sum() / group.actual.sum() < 1.33


@pytest.mark.parametrize("segment", ["produto", "categoria"])
def test_forecast_totals_match_actuals_at_100x_volume(spark, archives, segment):
    examples_df = examples_of(read_history(spark, archives["sf0.1"]), segment)
    volume_columns = [*SERIES_FEATURES, "level", "target"]
    scaled_df = examples_df.withColumns(
        {name: col(name) * 100 for name in volume_columns}
    )
    for _, group in to_pandas(predict_holdout(scaled_df, segment, HOLDOUT)).groupby(
        "horizon_days"
    ):
        assert group.predicted.sum() == pytest.approx(group.target.sum(), rel=0.03)


def test_high_cardinality_segment_is_treated_as_categorical(spark):
    segment_id = col("id") % 1100
    examples_df = spark.range(22_000).select(
        segment_id.cast("string").alias("shop"),
        col("id").alias("data_abertura"),
        explode(lit([1, 7])).alias("horizon_days"),
        when(segment_id % 22 == 0, 0).otherwise(500).alias("target"),
        *[lit(0).alias(name) for name in (*NUMERIC_FEATURES, "level")],
    )
    forecaster = VolumeForecaster.fit(
        examples_df, "shop", ModelSettings(trees=1, max_depth=1)
    )
    assert all(
        len(model.stages[0].labels) == 1100 for model in forecaster.models.values()
    )
    forecasts = to_pandas(forecaster.predict(examples_df))
    np.testing.assert_allclose(forecasts.predicted, forecasts.target)


def test_future_counts_do_not_leak_into_forecasts(spark, archives):
    cutoff = date(2025, 11, 15)

    def predict_through_cutoff(raw_df):
        predictions_df = predict_holdout(examples_of(raw_df), "produto", HOLDOUT)
        through_cutoff_df = predictions_df.where(col("data_abertura") <= cutoff)
        return through_cutoff_df.select(
            "data_abertura", "produto", "horizon_days", "predicted"
        )

    history_df = read_history(spark, archives["sf0.01"])
    inflated_df = history_df.union(
        history_df.where(col("aberto").between("2025-11-16", "2026"))
    )
    assert_rows(
        predict_through_cutoff(inflated_df),
        collect_rows(predict_through_cutoff(history_df)),
    )


def test_segment_error_metrics_match_forecast_residuals(spark, archives):
    forecasts = to_pandas(queries.forecast_product_volume(spark, archives["odd"]))
    forecasts["error"] = forecasts.predicted - forecasts.actual
    expected_rows = [
        (
            product,
            horizon,
            len(group),
            group.actual.sum(),
            group.error.abs().mean(),
            rmse(group.error),
        )
        for (product, horizon), group in forecasts.groupby(["produto", "horizon_days"])
    ]
    metrics = to_pandas(queries.forecast_error_by_segment(spark, archives["odd"]))
    columns = ["produto", "horizon_days", "test_days", "actual_total", "mae", "rmse"]
    actual = metrics[columns].sort_values(columns[:2], ignore_index=True)
    expected = pd.DataFrame(expected_rows, columns=columns)
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False)


@pytest.mark.parametrize(
    ("archive", "total"), [("sf0.01", 1), ("empty", 0)], indirect=["archive"]
)
def test_feature_importances_are_ranked_and_normalized(spark, archive, total):
    importances = to_pandas(queries.forecast_feature_importance(spark, archive))
    assert set(importances.horizon_days) == {1, 7}
    for _, group in importances.sort_values("importance_rank").groupby("horizon_days"):
        assert sorted(group.feature) == sorted(["produto", *NUMERIC_FEATURES])
        assert group.importance.is_monotonic_decreasing
        assert group.importance.sum() == pytest.approx(total)
        assert group.importance[group.feature == "ano"].item() == 0


def test_base_value_and_contributions_sum_to_prediction(spark, archives):
    explanations = to_pandas(
        queries.forecast_local_explanations(spark, archives["sf0.001"])
    )
    by_forecast = explanations.groupby(["data_abertura", "produto", "horizon_days"])
    assert set(by_forecast.size()) == {len(["produto", *NUMERIC_FEATURES, "level"])}
    assert set(explanations.groupby("horizon_days").base_value.nunique()) == {1}
    reconstructed = by_forecast.base_value.first() + by_forecast.contribution.sum()
    np.testing.assert_allclose(reconstructed, by_forecast.predicted.first(), atol=1e-9)
    forecasts = to_pandas(queries.forecast_product_volume(spark, archives["sf0.001"]))
    np.testing.assert_allclose(
        reconstructed, forecasts.groupby(by_forecast.keys).predicted.first(), atol=1e-9
    )
    assert not explanations.contribution[explanations.feature == "ano"].any()


@pytest.mark.parametrize(
    ("kind", "size"),
    [
        (GBTRegressor, {"maxIter": 2}),
        (RandomForestRegressor, {"numTrees": 3, "bootstrap": False}),
    ],
)
def test_contributions_match_exact_shapley_values(spark, kind, size):
    # On a full grid, marginalizing out a feature is equivalent to averaging over its values.
    grid = list(np.ndindex(3, 2, 4))
    rows = [
        (Vectors.dense(point), float(point[0] * point[2] - 5 * point[1]))
        for point in grid
    ]
    train_df = spark.createDataFrame(rows, ["features", "label"]).coalesce(1).cache()
    ensemble = kind(maxDepth=4, seed=1, **size).fit(train_df)
    base_value, contributions = compute_shapley_values(spark, ensemble)
    scored_rows = (
        ensemble.transform(train_df)
        .withColumn("contributions", contributions)
        .collect()
    )
    predictions = {tuple(row.features): row.prediction for row in scored_rows}

    def compute_conditional_mean(point, coalition) -> float:
        return fmean(
            predictions[sample]
            for sample in grid
            if all(sample[i] == point[i] for i in coalition)
        )

    assert base_value == pytest.approx(fmean(predictions.values()))
    feature_orders = list(permutations(range(3)))
    for row in scored_rows:
        expected = np.zeros(3)
        for order in feature_orders:
            coalition_values = [
                compute_conditional_mean(row.features, order[:count])
                for count in range(4)
            ]
            expected[list(order)] += np.diff(coalition_values) / len(feature_orders)
        np.testing.assert_allclose(row.contributions, expected, atol=1e-9)


def test_prediction_interval_coverage_is_near_90_percent(spark, archives):
    intervals = to_pandas(
        queries.forecast_prediction_intervals(spark, archives["sf0.1"])
    )
    assert intervals.predicted.between(
        intervals.lower_bound, intervals.upper_bound
    ).all()
    is_covered = intervals.actual.between(intervals.lower_bound, intervals.upper_bound)
    assert 0.86 < is_covered.mean() < 0.94
    is_high_volume = intervals.produto.isin(
        intervals.groupby("produto").actual.sum().nlargest(10).index
    )
    assert (
        0.85 < is_covered[is_high_volume].mean() < 0.95
        and 0.85 < is_covered[~is_high_volume].mean() < 0.95
    )
    forecasts = to_pandas(queries.forecast_product_volume(spark, archives["sf0.1"]))
    joined = intervals.merge(
        forecasts, on=["data_abertura", "produto", "horizon_days"], how="outer"
    )
    np.testing.assert_allclose(joined.predicted_x, joined.predicted_y, equal_nan=False)


def test_backtest_uses_expanding_window_and_outperforms_baseline(spark, archives):
    folds = to_pandas(queries.forecast_rolling_backtest(spark, archives["sf0.01"]))
    folds = folds.sort_values(["test_month", "horizon_days"])
    product_count = folds.test_rows.iloc[0] // 31
    assert list(folds.train_rows / product_count) == [272, 266, 303, 297, 333, 327]
    assert list(folds.test_rows / product_count) == [31, 31, 30, 30, 30, 24]
    assert (folds.mae <= folds.rmse).all() and (folds.rmse < folds.baseline_rmse).all()


def test_selects_model_with_lowest_validation_error(spark, archives):
    candidates = to_pandas(queries.forecast_model_selection(spark, archives["sf0.01"]))
    assert len(candidates) == 4 and (candidates.rmse < candidates.baseline_rmse).all()
    for horizon, group in candidates.sort_values("rmse").groupby("horizon_days"):
        assert list(group.chosen) == [True, False]
        assert (
            group.train_rows * (61 - horizon) == group.validation_rows * (243 - horizon)
        ).all()


def test_experiment_log_records_settings_for_every_run(spark, layer):
    examples_df = examples_of(deliveries(spark, [make_incident()]))
    log = IncrementalTable(layer, "log")
    candidate_settings = [
        ModelSettings(trees=2, max_depth=1),
        ModelSettings(trees=1, max_depth=2, seed=3),
    ]
    for settings in candidate_settings:
        select_models(examples_df, "produto", log, [settings])
    logged_rows = log.read().orderBy("recorded_at").where("horizon_days = 1").collect()
    assert [
        ModelSettings(**row.settings.asDict()) for row in logged_rows
    ] == candidate_settings


def test_latest_forecast_is_near_moving_average(spark, archives):
    published = to_pandas(queries.forecast_publish_latest(spark, archives["sf0.1"]))
    assert set(published.target_day) == {date(2026, 1, 1), date(2026, 1, 7)}
    for _, group in published.groupby("horizon_days"):
        assert group.produto_sk.notna().all() and group.produto_sk.is_unique
        assert 0.5 < group.predicted.sum() / group.media_movel_14d.sum() < 2


@pytest.mark.parametrize("archive", ["sf0.01", "odd"], indirect=True)
def test_streaming_forecasts_use_point_in_time_features(spark, archive):
    updates = read_archive_table(archive, "incident_updates")
    row_availability = [
        (row, date.min) for row in read_archive_table(archive, "incidents")
    ]
    row_availability += [
        (row, row["landed_at"].date() - timedelta(1)) for row in updates
    ]
    origins = {origin for _, origin in row_availability} - {date.min}
    kpi_rows = [
        (
            UNCLASSIFIED if row["produto"] is None else row["produto"],
            opened_at and opened_at.date(),
            available_from,
        )
        for row, available_from in row_availability
        if row["entrou_kpi"] == "SIM"
        for opened_at in [brute_force.read_time(row["aberto"])]
    ]
    final_counts = Counter(row[:2] for row in kpi_rows)
    expected = []
    for origin in origins:
        as_of_counts = Counter(row[:2] for row in kpi_rows if row[2] <= origin)
        for name, horizon in product({name for name, _ in as_of_counts}, (1, 7)):
            lagged_counts = [
                as_of_counts[name, origin - timedelta(lag)] for lag in range(14)
            ]
            target_day = origin + timedelta(horizon)
            actual = (
                final_counts[name, target_day] if target_day <= max(origins) else None
            )
            features = (
                lagged_counts[0],
                lagged_counts[7],
                round(fmean(lagged_counts), 2),
            )
            expected.append((origin, name, horizon, target_day, *features, actual))

    forecasts_df = queries.stream_forecast_scoring(spark, archive)
    assert_rows(forecasts_df.drop("predicted"), expected)
    for _, group in to_pandas(forecasts_df).groupby("horizon_days"):
        recent_volume = group.media_movel_14d.sum()
        assert (group.predicted >= 0).all()
        assert (
            len(kpi_rows) < 2000
            or recent_volume / 3 < group.predicted.sum() < 3 * recent_volume
        )


def test_republishing_overwrites_only_the_same_origin(spark, layer):
    raw_df = deliveries(spark, [make_incident()])
    examples_df = examples_of(raw_df)
    dimensions = build_member_dimensions(build_silver_incidents(raw_df))
    models = train_and_save(layer, examples_df)
    monday = date(2025, 12, 29)
    tuesday = date(2025, 12, 30)
    for origin in (monday, tuesday, tuesday):
        publish_forecasts(layer, models, examples_df, dimensions, origin)
    published_df = layer.read(forecast_table_name()).select(
        "data_abertura", "horizon_days"
    )
    assert_rows(published_df, [(monday, 1), (monday, 7), (tuesday, 1), (tuesday, 7)])


@pytest.mark.parametrize("archive", ["sf0.01", "sf0.1"], indirect=True)
def test_breach_risk_meets_auc_and_calibration_thresholds_on_holdout(spark, archive):
    scored = to_pandas(queries.breach_risk_scoring(spark, archive))
    assert scored.numero.is_unique and scored.risk.between(0, 1).all()
    labeled = scored.dropna()
    is_breached = labeled.violated.astype(bool)
    positive_scores = labeled.risk[is_breached].to_numpy()
    negative_scores = labeled.risk[~is_breached].to_numpy()
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.65 and abs(labeled.risk.mean() - is_breached.mean()) <= 0.06


@pytest.mark.parametrize("archive", ["odd", "empty"], indirect=True)
def test_breach_risk_handles_edge_cases_and_unseen_values(spark, archive):
    assert (
        to_pandas(queries.breach_risk_scoring(spark, archive)).risk.between(0, 1).all()
    )


def test_empty_history_produces_no_forecasts(spark, archives):
    forecast_queries = [
        queries.forecast_product_volume,
        queries.forecast_prediction_intervals,
        queries.forecast_local_explanations,
        queries.forecast_publish_latest,
        queries.stream_forecast_scoring,
    ]
    row_counts = map_concurrently(
        spark, lambda query: query(spark, archives["empty"]).count(), forecast_queries
    )
    assert not any(row_counts)
