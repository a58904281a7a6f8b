"""Row numbers and running totals over ordered groups of any size.

A plain window sorts each group in one task. Here the rows are range-partitioned into similar sizes;
each partition is summed independently and offset by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from deskhouse.operators.joins import broadcast_if_small, null_safe_join
from deskhouse.storage import files
from deskhouse.storage.scratch import materialize

_PARTITION_COLUMN = "_slice"


def top_n_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows in ascending order, with ``row_position``.

    A scan of only the leading sort column finds the cutoff value. The full scan can then skip row
    groups beyond the cutoff, and each task emits only its local top rows.
    """
    leading_col = col(order_by[0])
    [cutoff] = df.orderBy(leading_col).limit(n).agg(F.max(leading_col)).first()
    candidates = df.filter(leading_col.isNull() | (leading_col <= cutoff))
    position = row_number().over(Window.orderBy(*order_by)).alias("row_position")
    return candidates.orderBy(*order_by).limit(n).select(position, "*")


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must define a total order."""
    numbered = with_running_totals(df, {output_col: lit(1)}, order_by, within)
    return numbered.select(*df.columns, col(f"running_{output_col}").alias(output_col))


def with_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` for each amount.

    ``order_by`` must leave no ties within a group, and the amounts must not be null.
    """
    # Range boundaries are sampled. Materialize so that every reader, and every retry after an
    # executor loss, sees the same partitions.
    repartitioned = df.repartitionByRange(*within, *order_by)
    partitioned = materialize(
        repartitioned.withColumn(_PARTITION_COLUMN, spark_partition_id())
    )
    is_single_partition = files.count_input_files(partitioned) == 1
    if is_single_partition:
        # Only small inputs end up in one partition. coalesce(1) lets the windows skip the shuffle.
        partitioned = partitioned.coalesce(1)

    window = Window.partitionBy(_PARTITION_COLUMN, *within)
    cumulative = window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summed = partitioned.withColumns(
        {
            f"running_{name}": F.sum(amount).over(cumulative)
            for name, amount in amounts.items()
        }
    )
    if is_single_partition:
        totals = {
            f"total_{name}": F.sum(amount).over(window)
            for name, amount in amounts.items()
        }
        return summed.withColumns(totals).drop(_PARTITION_COLUMN)

    offsets = broadcast_if_small(
        materialize(_compute_partition_offsets(partitioned, amounts, within))
    )
    adjusted = {
        f"running_{n}": col(f"running_{n}") + col(f"_before_{n}") for n in amounts
    }
    return (
        null_safe_join(summed, offsets, [_PARTITION_COLUMN, *within], "inner")
        .withColumns(adjusted)
        .drop(_PARTITION_COLUMN, *[f"_before_{name}" for name in amounts])
    )


def _compute_partition_offsets(
    partitioned: DataFrame, amounts: Mapping[str, Column], within: Sequence[str]
) -> DataFrame:
    """Compute each group's partition offsets and totals. The window sees one row per partition."""
    subtotals = partitioned.groupBy(_PARTITION_COLUMN, *within).agg(
        *[F.sum(amount).alias(f"_in_{name}") for name, amount in amounts.items()]
    )
    group_window = Window.partitionBy(*within)
    columns = []
    for name in amounts:
        subtotal = col(f"_in_{name}")
        offset = (
            F.sum(subtotal).over(group_window.orderBy(_PARTITION_COLUMN)) - subtotal
        )
        total = F.sum(subtotal).over(group_window)
        columns += [offset.alias(f"_before_{name}"), total.alias(f"total_{name}")]
    return subtotals.select(_PARTITION_COLUMN, *within, *columns)
