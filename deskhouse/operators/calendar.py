"""Date ranges, calendar attributes and gap filling for sparse daily tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_format,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    lag,
    lead,
    lit,
    month,
    quarter,
    sequence,
    weekofyear,
    when,
    year,
)

from deskhouse.domain import Period
from deskhouse.operators.frames import core_count

# Spark numbers the days of the week from Sunday.
SUNDAY = 1
SATURDAY = 7


def build_date_range(spark: SparkSession, period: Period, date_col: str) -> DataFrame:
    """Return one row per day of the period."""
    offsets = spark.range(0, period.days, numPartitions=1)
    return offsets.select(
        date_add(lit(period.first), col("id").cast("int")).alias(date_col)
    )


def day_attributes(day: Column) -> dict[str, Column]:
    """Return the calendar attributes of a date, keyed by their published column names."""
    return {
        "ano": year(day),
        "mes": month(day),
        "dia": dayofmonth(day),
        "trimestre": quarter(day),
        "dia_semana_num": dayofweek(day),
        "dia_semana_nome": date_format(day, "EEEE"),
        "is_fim_de_semana": dayofweek(day).isin(SUNDAY, SATURDAY),
        "semana_do_ano": weekofyear(day),
    }


def get_covered_period(df: DataFrame, date_col: str) -> Period | None:
    """Return the period from the earliest to the latest date, or None if there are no dates."""
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    return Period(min_date, max_date) if min_date else None


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], date_col: str, period: Period, step: int = 1
) -> DataFrame:
    """Add null-valued rows so that each key has a row for every ``step``-th day of the period.

    The input must have at most one row per key and date, with all dates aligned to those days. Each
    row generates the dates up to the next row of its key, which avoids joining to a date spine. A
    key has at most one row per day of the period, and the result stays partitioned by key for
    downstream window functions.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    is_first = lag(date_col).over(window).isNull()
    fill_end = coalesce(date_sub(lead(date_col).over(window), 1), lit(period.last))
    # Fix the partition count: sizing it from the sparse input would give far too few partitions.
    bounds_df = df.repartition(core_count(df.sparkSession), *keys).withColumns(
        {
            "_back": when(is_first, datediff(lit(period.first), date_col)).otherwise(0),
            "_ahead": datediff(fill_end, date_col),
        }
    )
    offset = col("_offset")
    value_cols = [name for name in df.columns if name not in (date_col, *keys)]
    offsets = sequence("_back", "_ahead", lit(step))
    return bounds_df.withColumn("_offset", explode(offsets)).select(
        date_add(date_col, offset).alias(date_col),
        *keys,
        *[when(offset == 0, col(name)).alias(name) for name in value_cols],
    )
