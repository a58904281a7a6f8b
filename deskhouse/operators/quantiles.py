"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from deskhouse.operators.ordering import with_running_totals


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``row_count``, ``mean`` and the named nearest-rank percentiles per key.

    ``value_col`` must be non-null. Spark's built-in exact percentile collects a group's values in
    one task. This builds a histogram first and finds the ranks from cumulative counts, which are
    distributed across tasks.
    """
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    ranked = with_running_totals(histogram, {"rows": col("_rows")}, [value_col], keys)
    running_count = col("running_rows")
    total = col("total_rows")
    return ranked.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"),
        *[
            F.min(
                when(100 * running_count >= percentile * total, col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        ],
        (F.sum(col(value_col).cast("double") * col("_rows")) / F.sum("_rows")).alias(
            "mean"
        ),
    )
