"""SCD Type 2 history of each incident's main attributes across extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from deskhouse.operators.latest import latest_per_key

TRACKED_COLUMNS = ("status", "grupo_designado", "prioridade", "produto")


def build_change_history(
    df: DataFrame,
    tracked_cols: Sequence[str] = TRACKED_COLUMNS,
    tie_break: Sequence[str] = ("source_file",),
) -> DataFrame:
    """Return one row per incident version, valid from its arrival until a tracked column changes.

    Records that landed together are first deduplicated, keeping the last by ``tie_break``. This
    leaves at most one row per incident and arrival time, regardless of the number of duplicates.
    """
    projected = df.select("numero", "landed_at", *tie_break, *tracked_cols)
    deduplicated = latest_per_key(projected, ["numero", "landed_at"], tie_break)
    window = Window.partitionBy("numero").orderBy("landed_at")
    state = struct(*tracked_cols)
    valid_to = lead("landed_at").over(window)
    return (
        deduplicated.withColumn("previous", lag(state).over(window))
        .filter(~state.eqNullSafe(col("previous")))
        .select(
            "numero",
            row_number().over(window).alias("version_number"),
            *tracked_cols,
            col("landed_at").alias("valid_from"),
            valid_to.alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )
