"""Publish forecasts for each dimension member to the gold layer for dashboards."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskhouse.forecasting.volume import VolumeForecaster
from deskhouse.operators.joins import lookup_join
from deskhouse.plans.dimensions import PRODUCT, Dimensions, MemberDimension
from deskhouse.storage import files
from deskhouse.storage.catalog import Layer


def forecast_table_name(segment: MemberDimension = PRODUCT) -> str:
    return f"fato_previsoes_{segment.name}"


def train_and_save(
    gold: Layer, examples: DataFrame, segment: MemberDimension = PRODUCT
) -> str:
    """Fit on all labeled examples, save the models to a new folder and return its path."""
    model_folder = gold.folder("_models", files.unique_name(segment.name))
    forecaster = VolumeForecaster.fit(
        examples.dropna(subset=["target"]), segment.column
    )
    forecaster.save(gold.spark, model_folder)
    return model_folder


def publish_forecasts(
    gold: Layer,
    model_folder: str,
    examples: DataFrame,
    dimensions: Dimensions,
    origin: date,
    segment: MemberDimension = PRODUCT,
) -> DataFrame:
    """Score one origin with saved models, replace its rows in the forecast table and return them.

    Rows for other origins are preserved. Their surrogate keys are looked up again because
    rebuilding gold can reassign them.
    """
    table_name = forecast_table_name(segment)
    is_origin = col("data_abertura") == origin
    scored = VolumeForecaster.load(gold.spark, model_folder).predict(
        examples.filter(is_origin)
    )
    value_cols = [
        "horizon_days",
        "target_day",
        "qtd_incidentes",
        "media_movel_14d",
        "predicted",
    ]
    forecasts = scored.select("data_abertura", segment.column, *value_cols)
    if gold.has(table_name):
        forecasts = forecasts.unionByName(
            gold.read(table_name).filter(~is_origin).drop(segment.key)
        )
    joined_df = lookup_join(forecasts, dimensions[segment.table], segment.column)
    fact_df = joined_df.select(
        "data_abertura", segment.column, segment.key, *value_cols
    )
    return gold.replace(table_name, fact_df).filter(is_origin)
