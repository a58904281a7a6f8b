"""Apply vectorised Python functions to a column in Arrow blocks of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskhouse.functions.rows import quoted

# Maps a block of input values to output columns, each with one entry per input value.
Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]

BLOCK_BYTES = 16 * 1024 * 1024


def add_columns(
    df: DataFrame,
    input_col: Column,
    added_ddl: str,
    kernel_factory: Callable[[], Kernel],
    carry: Sequence[Column | str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply a kernel to ``input_col`` and append the columns declared in ``added_ddl``.

    ``carry`` lists the passthrough columns and defaults to all columns whose names don't conflict
    with an added one. ``kernel_factory`` is called once per task. A single value larger than
    ``block_bytes`` gets its own block.
    """
    added_schema = StructType.fromDDL(added_ddl)
    arrow_fields = to_arrow_schema(added_schema)
    selected_df = df.select(
        input_col, *(carry or map(quoted, df.drop(*added_schema.names).columns))
    )
    # Use positional names because some valid Spark column names don't round-trip through Python.
    positional_df = selected_df.toDF(
        *[f"_{position}" for position in range(len(selected_df.columns))]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            for block in _blocks(batch, block_bytes):
                result = block.remove_column(0)
                for field, values in zip(
                    arrow_fields, kernel(block.column(0)), strict=True
                ):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result
            # Workers are reused across tasks and would retain freed Arrow memory in later stages.
            pa.default_memory_pool().release_unused()

    result_df = positional_df.mapInArrow(
        process_batches, StructType([*positional_df.schema[1:], *added_schema])
    )
    return result_df.toDF(*selected_df.columns[1:], *added_schema.names)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Expand group offsets into a group index for each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each group defined by ``offsets``."""
    return np.diff(counts_to_offsets(values)[offsets])


def split_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Return a NumPy view of each numeric list."""
    return np.split(lists.values.to_numpy(), lists.offsets.to_numpy())[1:-1]


def _blocks(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.column(0).nbytes > max_bytes:
        midpoint = batch.num_rows // 2
        yield from _blocks(batch.slice(0, midpoint), max_bytes)
        yield from _blocks(batch.slice(midpoint), max_bytes)
    elif batch.num_rows:
        yield batch
