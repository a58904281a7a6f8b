"""Read uploaded .xlsx workbooks in parallel.

Spark has no built-in .xlsx reader, so each workbook is parsed in Python inside a task. Header
validation and column selection run in Spark, using the same rules as for CSV files.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, inline_outer, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskhouse.operators.frames import core_count, repartition_if_small
from deskhouse.sources import xlsx
from deskhouse.sources.headers import header_error, header_positions, extract_columns
from deskhouse.sources.landing import IS_WHOLE_FILE, REASON, REJECTED_TEXT
from deskhouse.storage.listing import find_empty_files, read_files, source_file

# The sheet to which the ticketing system exports incidents.
INCIDENT_SHEET = "Dataset Geral"

# Keep tasks small: decoding costs a thousand times more than shuffling the compressed bytes.
_MIN_BYTES_PER_TASK = 32 * 1024
_ROWS_PER_CHUNK = 2000
_CHUNK_SCHEMA = "fault string, header array<string>, rows array<struct<sheet_row int, cells array<string>>>"

# Serialize the parser with the task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def screen_workbook_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read and validate files as in `screen_workbooks`, identifying each by ``source_file``."""
    files_df = read_files(spark, uris, "binaryFile")
    empty_files_df = find_empty_files(files_df, uris).withColumn("content", lit(b""))
    workbooks_df = files_df.select(source_file(files_df), "content").union(
        empty_files_df
    )
    # Repartition round-robin to avoid skew: a scan assigns all the largest files to its first task.
    num_partitions = max(1, min(len(uris), core_count(spark)))
    return _parse_and_validate(workbooks_df.repartition(num_partitions), INCIDENT_SHEET)


def screen_workbooks(workbooks_df: DataFrame, sheet: str = INCIDENT_SHEET) -> DataFrame:
    """Validate workbooks for landing and return each non-empty data row with its ``sheet_row``.

    A workbook that is corrupt, lacks the sheet or has an invalid header produces a single rejected
    row. Columns other than ``content`` are kept as lineage.
    """
    return _parse_and_validate(
        repartition_if_small(workbooks_df, bytes_per_task=_MIN_BYTES_PER_TASK), sheet
    )


def _parse_and_validate(workbooks_df: DataFrame, sheet: str) -> DataFrame:
    lineage_columns = [name for name in workbooks_df.columns if name != "content"]
    header = col("header")
    chunks_df = _decode(workbooks_df, sheet).withColumns(
        {
            REASON: coalesce("fault", header_error(header)),
            "positions": header_positions(header),
        }
    )
    is_accepted = col(REASON).isNull()
    is_header_chunk = col("rows").isNull()
    return (
        chunks_df.where(is_accepted != is_header_chunk)
        .select("*", inline_outer("rows"))
        .select(
            *lineage_columns,
            "sheet_row",
            *extract_columns(col("cells"), col("positions")),
            REASON,
            when(~is_accepted, array_join(header, ",", "")).alias(REJECTED_TEXT),
            (~is_accepted).alias(IS_WHOLE_FILE),
        )
    )


def _decode(workbooks_df: DataFrame, sheet: str) -> DataFrame:
    """Decode each workbook into a header or error chunk with no rows, then bounded row chunks."""
    schema = StructType(
        [*workbooks_df.drop("content").schema, *StructType.fromDDL(_CHUNK_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_chunks(content: bytes) -> Iterator[dict]:
        try:
            numbered_rows = xlsx.read_sheet(content, sheet)
        except xlsx.UnreadableWorkbookError as error:
            yield {"fault": str(error)}
            return
        row_number, cells = next(numbered_rows, (None, None))
        header = cells if row_number == 1 else []
        yield {"header": header}
        while rows := list(islice(numbered_rows, _ROWS_PER_CHUNK)):
            yield {"header": header, "rows": rows}

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_row_count = [], 0
        for batch in batches:
            for workbook in batch.to_pylist():
                for chunk in iter_chunks(workbook.pop("content")):
                    buffer.append(workbook | chunk)
                    buffered_row_count += 1 + len(chunk.get("rows", ()))
                    if buffered_row_count >= _ROWS_PER_CHUNK:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_row_count = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return workbooks_df.mapInArrow(decode_batches, schema)
