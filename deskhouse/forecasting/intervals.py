"""Prediction intervals for volume forecasts, to plan staffing for peak rather than average days.

Uses split conformal prediction (Lei et al., 2018) per segment: the out-of-sample residuals of an
earlier fit estimate the error of the current fit on later days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, sqrt, when

from deskhouse.concurrency import map_concurrently
from deskhouse.forecasting.features import HOLDOUT, VALIDATION, TimeSplit
from deskhouse.forecasting.volume import predict_holdout
from deskhouse.operators.joins import lookup_join
from deskhouse.storage.scratch import materialize


def compute_prediction_intervals(
    examples: DataFrame,
    segment: str,
    coverage: float = 0.9,
    calibration_split: TimeSplit = VALIDATION,
    split: TimeSplit = HOLDOUT,
) -> DataFrame:
    """Return the `predict_holdout` output for ``split`` with ``lower_bound`` and ``upper_bound``.

    The intervals contain roughly a ``coverage`` fraction of each segment's targets, provided the
    error distribution is unchanged since calibration. The calibration period must end before the
    test period begins. High-volume segments are overdispersed, so each segment has its own margin,
    scaled by the square root of the forecast. Segments without calibration data get null bounds.
    """
    calibration_df, test_df = map_concurrently(
        examples.sparkSession,
        lambda time_split: predict_holdout(examples, segment, time_split),
        [calibration_split, split],
    )
    predicted = col("predicted")
    join_keys = [segment, "horizon_days"]
    scale = sqrt(predicted + 1)
    scaled_error = F.abs(col("target") - predicted) / scale
    margins = materialize(
        calibration_df.groupBy(join_keys).agg(
            percentile(scaled_error, coverage).alias("margin")
        )
    )
    half_width = col("margin") * scale
    lower = when(half_width > predicted, 0.0).otherwise(predicted - half_width)
    bounds = {"lower_bound": lower, "upper_bound": predicted + half_width}
    return lookup_join(test_df, margins, join_keys).withColumns(bounds).drop("margin")
