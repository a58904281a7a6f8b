"""Deduplicate records by keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Other columns break ties deterministically.

    Rows are pre-aggregated before the shuffle, so a hot key sends only one row per task. Select the
    needed columns first: each row is shuffled as a single struct, which prevents column pruning.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max(struct(*dict.fromkeys([*order_by, *value_cols])))
    latest_df = df.groupBy(*keys).agg(latest_row.alias("_winner"))
    return latest_df.select(*keys, "_winner.*").select(*keys, *value_cols)
