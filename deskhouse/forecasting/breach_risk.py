"""Estimate the probability that a KPI incident will breach its SLA, at the time it is opened."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, floor, lit, struct, when

from deskhouse.domain import NO, STABLE_PERIOD, YES, Period
from deskhouse.functions.rules import counts_for_kpi
from deskhouse.functions.times import to_utc_ntz, to_utc_date
from deskhouse.plans.silver import get_latest_incidents
from deskhouse.storage.scratch import materialize

TRAINING_PERIOD = Period(STABLE_PERIOD.first, date(2025, 10, 31))

_OPEN_TIME_FEATURES = (
    "prioridade_num",
    "produto",
    "categoria",
    "grupo_designado",
    "aberto_por",
)
_HASH_BUCKETS = 2**14
# The L2 penalty does not scale with dataset size, so estimates for rare categories shrink toward
# the mean while those for frequent categories are driven by the data.
_L2_PENALTY = 10.0


def score_breach_risk(
    deliveries: DataFrame, train_period: Period = TRAINING_PERIOD
) -> DataFrame:
    """Train on KPI incidents opened in ``train_period`` and score the ``risk`` of later ones.

    ``deliveries`` is the output of `with_typed_columns`. ``violated`` is the label, if known.
    """
    violated = when(col("kpi_violado").isin(YES, NO), col("kpi_violado") == YES)
    opened_date = col("data_abertura")
    payload = struct(*_OPEN_TIME_FEATURES, "dt_aberto", violated.alias("violated"))
    # Non-KPI records can still supersede a KPI record, but don't need the payload to do so.
    latest = get_latest_incidents(
        deliveries, [when(counts_for_kpi(), payload).alias("kpi")]
    )
    incidents = materialize(
        latest.select("numero", "kpi.*")
        .withColumn("data_abertura", to_utc_date(col("dt_aberto")))
        .filter(opened_date >= train_period.first)
        .withColumns(_build_features())
    )
    train_df = incidents.filter(
        train_period.contains(opened_date) & col("violated").isNotNull()
    )
    scoring_df = incidents.filter(opened_date > train_period.last)
    example_count = train_df.count()
    if not example_count:
        return scoring_df.select("numero", "violated", lit(0.5).alias("risk"))
    scored = _fit_model(train_df, example_count).transform(scoring_df)
    return scored.select(
        "numero", "violated", vector_to_array("probability")[1].alias("risk")
    )


def _build_features() -> dict[str, Column]:
    """Build all features as categoricals. Hashing needs no vocabulary and handles unseen values."""
    hour = F.hour(to_utc_ntz(col("dt_aberto")))
    features = {
        **{name: col(name) for name in _OPEN_TIME_FEATURES},
        "weekday": dayofweek("data_abertura"),
        "hour": hour,
        "shift": floor(hour / 4),
    }
    return {name: column.cast("string") for name, column in features.items()}


def _fit_model(train_df: DataFrame, example_count: int) -> PipelineModel:
    """Fit on distinct examples weighted by count, so duplicates add no cost to solver passes."""
    feature_cols = list(_build_features())
    weighted = train_df.groupBy(
        *feature_cols, col("violated").cast("double").alias("label")
    ).count()
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=_L2_PENALTY / example_count,
        standardization=False,
        tol=1e-4,
    )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted)
