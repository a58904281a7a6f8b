"""Decompose each forecast into additive feature contributions using exact Shapley values.

As in TreeSHAP (Lundberg et al., 2020), a row follows both branches of a split on an excluded
feature, weighted by their fractions of the training rows. Each leaf contributes its value times one
factor per feature on its path: an indicator that the row satisfies the splits if the feature is
included, or the training fraction if it is excluded. The Shapley value of such a product is the
integral of a polynomial (Owen, 1972), which Gauss-Legendre quadrature computes exactly with a few
points.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    avg,
    col,
    inline_outer,
    lit,
    pandas_udf,
    transform,
)

from deskhouse.concurrency import map_concurrently
from deskhouse.forecasting.volume import (
    VolumeForecaster,
    target_scale,
    get_feature_names,
)
from deskhouse.operators.frames import core_count, union_all
from deskhouse.storage import files
from deskhouse.storage.scratch import temporary_scratch_folder

Ensemble = GBTRegressionModel | RandomForestRegressionModel

# Plain tuples, so that executors can unpickle them without having this package installed.
# A split decision on the path to a leaf: the threshold or left categories, whether the split is
# categorical, whether the path goes left, and the fraction of training rows that took that branch.
_Decision = tuple[list[float], bool, bool, float]
# A leaf's value, weighted within the ensemble, and the decisions on its path by feature index.
_Leaf = tuple[float, dict[int, list[_Decision]]]


def explain_forecasts(
    forecaster: VolumeForecaster, train_df: DataFrame, examples: DataFrame
) -> DataFrame:
    """Return feature contributions, with one row per example and feature.

    ``base_value`` plus the contributions equals ``predicted``. ``base_value`` is the mean forecast
    over the training examples for each horizon. The segment's recent ``level``, which scales the
    ensemble's output, is also reported as a feature. ``predicted`` is the raw model output, before
    negative forecasts are clipped to zero.
    """
    spark = examples.sparkSession
    mean_scales = dict(
        train_df.groupBy("horizon_days").agg(avg(target_scale())).collect()
    )

    def explain_horizon(horizon: int) -> DataFrame:
        # Repartition because the data is small but CPU-intensive: each example visits every leaf.
        horizon_df = examples.where(col("horizon_days") == horizon).repartition(
            core_count(spark)
        )
        return _explain_model(
            forecaster.models[horizon], horizon_df, mean_scales.get(horizon, 0.0)
        )

    return union_all(map_concurrently(spark, explain_horizon, forecaster.models))


def compute_shapley_values(
    spark: SparkSession, ensemble: Ensemble
) -> tuple[float, Column]:
    """Return the ensemble's mean training output and a column of per-feature contributions."""
    leaves = _read_leaves(spark, ensemble)
    base_value = sum(
        value
        * np.prod(
            [fraction for decisions in path.values() for *_, fraction in decisions]
        )
        for value, path in leaves
    )
    return float(base_value), _compute_contributions(
        vector_to_array(ensemble.getFeaturesCol()), leaves
    )


def _explain_model(
    model: PipelineModel, examples: DataFrame, mean_scale: float
) -> DataFrame:
    """Decompose one model's forecasts, each the product of ensemble output and target scale.

    The change in each factor is weighted by the mean of the other factor's base and actual values.
    """
    feature_names = [*get_feature_names(model), "level"]
    base_value, contributions = compute_shapley_values(
        examples.sparkSession, model.stages[-1]
    )
    tree_contribs = transform(
        "in_units", lambda value: value * (target_scale() + mean_scale) / 2
    )
    level_contrib = (target_scale() - mean_scale) * (col("prediction") + base_value) / 2
    feature_contribs = arrays_zip(
        lit(feature_names).alias("feature"),
        array(*[col(name).cast("string") for name in feature_names]).alias(
            "feature_value"
        ),
        array_append(tree_contribs, level_contrib).alias("contribution"),
    )
    return (
        model.transform(examples)
        .withColumn("in_units", contributions)
        .select(
            "data_abertura",
            feature_names[0],
            "horizon_days",
            inline_outer(feature_contribs),
            lit(base_value * mean_scale).alias("base_value"),
            (col("prediction") * target_scale()).alias("predicted"),
        )
    )


def _read_leaves(spark: SparkSession, ensemble: Ensemble) -> list[_Leaf]:
    """Collect leaves from the ensemble's saved node table. The model settings bound its size."""
    with temporary_scratch_folder(spark, "model") as folder:
        ensemble.save(files.join(folder, "ensemble"))
        nodes_df = spark.read.parquet(files.join(folder, "ensemble", "data"))
        node_rows = nodes_df.select("treeID", "nodeData.*").collect()
    nodes: dict[tuple[int, int], Row] = {
        (node.treeID, node.id): node for node in node_rows
    }
    weights = np.array(ensemble.treeWeights)
    if ensemble.hasParam("numTrees"):
        weights /= len(weights)

    def iter_leaves(node: Row, path: dict[int, list[_Decision]]) -> Iterator[_Leaf]:
        if node.leftChild < 0:
            yield node.prediction * weights[node.treeID], path
            return
        feature, split_values, num_categories = node.split
        for goes_left, child_id in ((True, node.leftChild), (False, node.rightChild)):
            child = nodes[node.treeID, child_id]
            fraction = child.impurityStats[0] / node.impurityStats[0]
            decision = (split_values, num_categories >= 0, goes_left, fraction)
            yield from iter_leaves(
                child, path | {feature: [*path.get(feature, []), decision]}
            )

    return [
        leaf
        for tree_id in range(len(weights))
        for leaf in iter_leaves(nodes[tree_id, 0], {})
    ]


def _compute_contributions(features: Column, leaves: list[_Leaf]) -> Column:
    max_path_features = max(len(path) for _, path in leaves)
    points, weights = np.polynomial.legendre.leggauss(max_path_features // 2 + 1)
    inclusion_prob, weights = ((points + 1) / 2)[:, None, None], weights / 2

    def matches_path(values: np.ndarray, decisions: list) -> np.ndarray:
        masks = [
            (
                np.isin(values, split_values)
                if is_categorical
                else values <= split_values[0]
            )
            == goes_left
            for split_values, is_categorical, goes_left, _ in decisions
        ]
        return np.all(masks, axis=0)

    @pandas_udf("array<double>")
    def shapley_udf(vectors: pd.Series) -> pd.Series:
        columns = np.stack(vectors.to_numpy()).T
        contributions = np.zeros(columns.shape)
        for value, path in leaves:
            if not path:
                continue
            included = np.array(
                [matches_path(columns[index], path[index]) for index in path]
            )
            excluded = np.array(
                [
                    [np.prod([fraction for *_, fraction in path[index]])]
                    for index in path
                ]
            )
            factors = inclusion_prob * included + (1 - inclusion_prob) * excluded
            integrals = np.tensordot(
                weights, factors.prod(axis=1, keepdims=True) / factors, axes=1
            )
            contributions[list(path)] += value * (included - excluded) * integrals
        return pd.Series(list(contributions.T))

    return shapley_udf(features)
