"""Check a fact table's foreign keys against its dimensions."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from deskhouse.functions.numbers import sum_or_zero
from deskhouse.operators.frames import constant_rows, union_all


class IntegrityError(Exception):
    """Raised when a fact table has orphan rows for a blocking foreign key."""

    def __init__(self, orphans: Mapping[str, int]) -> None:
        summary = ", ".join(
            f"{count} on {key}" for key, count in sorted(orphans.items())
        )
        super().__init__(f"fact rows without a dimension match: {summary}")
        self.orphans = dict(orphans)


def check_foreign_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], blocking: Collection[str]
) -> DataFrame:
    """Return one row per foreign key, with the number of fact rows that have no dimension match.

    ``dimensions`` maps each key column to the dimension with a column of the same name. A null key
    is always an orphan. The fact table is scanned once for all keys and pre-aggregated to a count
    per key value before the shuffle, so skewed keys add no cost.
    """
    fact_keys = fact.unpivot([], list(dimensions), "foreign_key", "value").withColumn(
        "uses", lit(1)
    )
    dimension_keys = [
        dimension.select(
            lit(key).alias("foreign_key"), col(key).alias("value")
        ).withColumn("known", col("value").isNotNull())
        for key, dimension in dimensions.items()
    ]
    key_names = constant_rows(
        fact.sparkSession, [{"foreign_key": key} for key in dimensions]
    )
    value_counts = (
        union_all([fact_keys, *dimension_keys, key_names])
        .groupBy("foreign_key", "value")
        .agg(F.count("uses").alias("uses"), (count_if("known") == 0).alias("unknown"))
    )
    row_count = col("uses")
    return (
        value_counts.groupBy("foreign_key")
        .agg(
            sum_or_zero(row_count).alias("fact_rows"),
            sum_or_zero(when(col("unknown"), row_count)).alias("orphan_rows"),
            sum_or_zero(when(col("value").isNull(), row_count)).alias("null_key_rows"),
        )
        .withColumn("blocking", col("foreign_key").isin(*blocking))
        .withColumn("passed", col("orphan_rows") == 0)
    )


def require_integrity(checks: DataFrame) -> None:
    """Raise `IntegrityError` if any blocking check from `check_foreign_keys` failed."""
    failed = checks.filter(col("blocking") & ~col("passed")).collect()
    if failed:
        raise IntegrityError({row.foreign_key: row.orphan_rows for row in failed})
