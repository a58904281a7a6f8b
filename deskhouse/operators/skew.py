"""Separate the few hot keys that would skew a window from keys that suit a plain window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskhouse.operators.joins import null_safe_semi_join, not_matching
from deskhouse.storage.scratch import materialize

HOT_KEY_SETTING = "spark.deskhouse.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 5000


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return (regular-key rows, hot-key rows). Materialize ``df`` first: it is read three times."""
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    hot_keys = materialize(
        df.groupBy(key).count().filter(col("count") > threshold).select(key)
    )
    return not_matching(df, hot_keys, [key]), null_safe_semi_join(df, hot_keys, [key])
