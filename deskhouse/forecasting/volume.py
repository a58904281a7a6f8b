"""Forecast daily KPI volume with one tree ensemble per horizon, across all segments.

A global model lets low-volume segments learn weekly seasonality from high-volume ones, and
trains as one distributed job instead of one small job per segment.

The target is normalized by the segment's recent level. On raw counts, the trees would waste splits
separating large segments from small ones. At high volume, where there is little noise, their
coarse piecewise-constant predictions would also underperform a weekly seasonal naive baseline.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from deskhouse.concurrency import map_concurrently
from deskhouse.domain import UNCLASSIFIED
from deskhouse.forecasting.features import HORIZONS, NUMERIC_FEATURES, TimeSplit
from deskhouse.operators.frames import constant_rows, union_all
from deskhouse.storage import files

BOOSTED_TREES = "boosted_trees"
RANDOM_FOREST = "random_forest"

_MIN_BINS = 32
_EXAMPLES_PER_TASK = 5_000
# Added to the level so that sparse segments, whose level is unreliable, get a similar scale.
_LEVEL_FLOOR = 10.0


@dataclass(frozen=True)
class ModelSettings:
    """Ensemble type and hyperparameters. ``learning_rate`` applies to boosting only."""

    kind: str = RANDOM_FOREST
    trees: int = 30
    max_depth: int = 6
    min_leaf_examples: int = 20
    learning_rate: float = 0.2
    seed: int = 7

    def regressor(self, categories: int) -> Estimator:
        common_params = {
            "labelCol": "target_in_units",
            "weightCol": "unit",
            "maxDepth": self.max_depth,
            "maxBins": max(_MIN_BINS, categories),
            "minInstancesPerNode": self.min_leaf_examples,
            "seed": self.seed,
        }
        if self.kind == RANDOM_FOREST:
            return RandomForestRegressor(numTrees=self.trees, **common_params)
        if self.kind == BOOSTED_TREES:
            return GBTRegressor(
                maxIter=self.trees, stepSize=self.learning_rate, **common_params
            )
        raise ValueError(f"unknown model kind {self.kind!r}")


DEFAULT_SETTINGS = ModelSettings()


@dataclass(frozen=True)
class VolumeForecaster:
    """One fitted model per horizon, each with its own segment encoding."""

    models: Mapping[int, PipelineModel]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        segment_col: str,
        settings: ModelSettings = DEFAULT_SETTINGS,
    ) -> "VolumeForecaster":
        """Fit on labelled rows from `build_forecast_examples`.

        The input should be materialized because it is scanned several times.
        """

        def fit_horizon(horizon: int) -> PipelineModel:
            return _fit_model(
                train_df.filter(col("horizon_days") == horizon), segment_col, settings
            )

        models = map_concurrently(train_df.sparkSession, fit_horizon, HORIZONS)
        return cls(dict(zip(HORIZONS, models, strict=True)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VolumeForecaster":
        paths = [_model_folder(folder, horizon) for horizon in HORIZONS]
        models = map_concurrently(spark, PipelineModel.load, paths)
        return cls(dict(zip(HORIZONS, models, strict=True)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the models to ``folder``, which must not already contain any."""
        models_by_path = {
            _model_folder(folder, horizon): model
            for horizon, model in self.models.items()
        }
        map_concurrently(
            spark, lambda path: models_by_path[path].save(path), models_by_path
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add a non-negative ``predicted`` column."""
        predicted = greatest(col("prediction") * target_scale(), lit(0.0)).alias(
            "predicted"
        )
        return union_all(
            model.transform(examples.filter(col("horizon_days") == horizon)).select(
                *examples.columns, predicted
            )
            for horizon, model in self.models.items()
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features per horizon by importance (share of training error reduction)."""
        rows = []
        for horizon, model in self.models.items():
            scores = model.stages[-1].featureImportances.toArray()
            feature_scores = zip(get_feature_names(model), scores, strict=True)
            ranked = sorted(feature_scores, key=lambda pair: (-pair[1], pair[0]))
            rows += [
                {
                    "horizon_days": horizon,
                    "feature": feature,
                    "importance": float(importance),
                    "importance_rank": rank,
                }
                for rank, (feature, importance) in enumerate(ranked, start=1)
            ]
        return constant_rows(spark, rows)


def target_scale() -> Column:
    """Return the per-row scale factor that converts model output to an incident count."""
    return col("level") + _LEVEL_FLOOR


def get_feature_names(model: PipelineModel) -> list[str]:
    """Return feature names in vector order, starting with the segment column."""
    return [model.stages[0].getInputCol(), *NUMERIC_FEATURES]


def predict_holdout(
    examples: DataFrame,
    segment_col: str,
    split: TimeSplit,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit on the split's training set and return predictions for its test set."""
    forecaster = VolumeForecaster.fit(
        examples.filter(split.is_training()), segment_col, settings
    )
    return forecaster.predict(examples.filter(split.is_test()))


def _fit_model(
    train_df: DataFrame, segment_col: str, settings: ModelSettings
) -> PipelineModel:
    # Safe to collect: segment cardinality (e.g. products) doesn't grow with incident volume.
    segment_counts = dict(train_df.groupBy(segment_col).count().collect())
    if not segment_counts:
        # MLlib rejects empty input, so fit on placeholder rows to get a constant zero forecast.
        placeholder_row = dict.fromkeys(train_df.columns, 0) | {
            segment_col: UNCLASSIFIED
        }
        placeholder_df = constant_rows(train_df.sparkSession, [placeholder_row] * 2)
        return _fit_model(placeholder_df, segment_col, settings)

    labels = sorted(label for label in segment_counts if label is not None)
    stages = [
        StringIndexerModel.from_labels(
            labels, segment_col, "segment_code", handleInvalid="keep"
        ),
        VectorAssembler(
            inputCols=["segment_code", *NUMERIC_FEATURES], outputCol="features"
        ),
        settings.regressor(categories=len(labels) + 1),
    ]
    # Bagging samples by row position, so deterministic partitioning and sorting keep the fit
    # reproducible, even after retries.
    num_partitions = ceil(sum(segment_counts.values()) / _EXAMPLES_PER_TASK)
    key_cols = [segment_col, "data_abertura"]
    partitioned_df = train_df.repartition(
        num_partitions, *key_cols
    ).sortWithinPartitions(key_cols)
    scaled_target = col("target") / target_scale()
    labelled_df = partitioned_df.withColumns(
        {"unit": target_scale(), "target_in_units": scaled_target}
    )
    return Pipeline(stages=stages).fit(labelled_df)


def _model_folder(folder: str, horizon: int) -> str:
    return files.join(folder, f"horizon-{horizon}")
