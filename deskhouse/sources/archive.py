"""Read the archive: a folder of past deliveries as Parquet tables named ``<table>.parquet``."""

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, regexp_extract, xxhash64
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from deskhouse.concurrency import map_chunks_concurrently
from deskhouse.domain import KNOWN_HEADERS, SOURCE_COLUMNS
from deskhouse.operators.frames import core_count, union_all
from deskhouse.sources.landing import text_schema
from deskhouse.storage import files
from deskhouse.storage.listing import list_files
from deskhouse.streaming.runner import create_file_stream_reader

# When landing time and source file are equal, the update takes precedence over the history row.
ARCHIVE_TIE_BREAK = ("source_file", "is_update")

_BUCKETS_PER_CORE = 5
# Spark's placeholder for a null partition value in a path.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def delivery_schema(source_columns: Iterable[str] = SOURCE_COLUMNS) -> StructType:
    """Return the raw schema: the source columns as strings, ``source_file`` and ``landed_at``."""
    return text_schema([*source_columns, "source_file"]).add(
        "landed_at", TimestampType()
    )


def read_history(
    spark: SparkSession, data_dir: str, as_stream: bool = False
) -> DataFrame:
    """Read the monthly extracts as raw rows."""
    reader = create_file_stream_reader(spark) if as_stream else spark.read
    return reader.schema(delivery_schema()).parquet(_path(data_dir, "incidents"))


def read_updates(
    spark: SparkSession, data_dir: str, as_stream: bool = False
) -> DataFrame:
    """Read the incremental extracts that followed the history. They add the ``canal`` column."""
    reader = create_file_stream_reader(spark) if as_stream else spark.read
    schema = delivery_schema(KNOWN_HEADERS)
    return reader.schema(schema).parquet(_path(data_dir, "incident_updates"))


def read_history_and_updates(
    spark: SparkSession, data_dir: str, stream_history: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the history and update tables, each with an ``is_update`` flag."""
    return (
        read_history(spark, data_dir, stream_history).withColumn(
            "is_update", lit(False)
        ),
        read_updates(spark, data_dir).withColumn("is_update", lit(True)),
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the tables from `read_history_and_updates`."""
    return union_all(read_history_and_updates(spark, data_dir))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an archived table, interpreting its timezone-naive timestamps as UTC instants."""
    path = _path(data_dir, table)
    fields = [
        (
            StructField(field.name, TimestampType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in spark.read.parquet(path).schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def restore_files(archived: DataFrame, folder: str, extension: str) -> None:
    """Write one file per archived ``file_id`` (a number or hex digest) to a new shared folder.

    Each file contains the ``content`` (text or bytes) of its rows, each followed by a line feed.
    """
    # Spark lists a folder with one task per subfolder. Bucketing limits that to a few per core.
    spark = archived.sparkSession
    num_buckets = _BUCKETS_PER_CORE * core_count(spark)
    bucketed = archived.select(
        pmod(xxhash64("file_id"), num_buckets).alias("shelf"),
        coalesce(col("file_id").cast("string"), lit(_NULL_PARTITION)).alias("file_id"),
        coalesce(col("content").cast("binary"), lit(b"")).alias("content"),
    ).repartition("shelf")
    if mount_path := files.mounted_path(spark, folder):
        _write_to_mount(bucketed, Path(mount_path), extension)
    else:
        text_df = bucketed.withColumn("content", col("content").cast("string"))
        text_df.write.partitionBy("shelf", "file_id").text(folder)
        written_paths = [unquote(uri) for uri in list_files(spark, folder)]
        map_chunks_concurrently(
            spark,
            lambda paths: files.add_extension(spark, paths, extension),
            written_paths,
        )


def restored_file_id(path: str) -> Column:
    """Extract the ``file_id`` string from the path of a file written by `restore_files`."""
    return regexp_extract(path, r"/file_id=([^/.]+)[/.][^/]+$", 1)


def _write_to_mount(bucketed: DataFrame, folder: Path, extension: str) -> None:
    """Write and name the files directly from executor tasks.

    On a mounted file system, Spark's writer creates a folder, a checksum file and up to three
    ``chmod`` processes per file, and the driver still has to fix the extension afterwards.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Write to a temporary file and rename it atomically, so task retries are idempotent.
        temp_name = f"_draft-{uuid.uuid4().hex}"
        rows = (row for batch in batches for row in batch.to_pylist())
        for (bucket, file_id), file_rows in groupby(
            rows, itemgetter("shelf", "file_id")
        ):
            temp_path = folder / f"shelf={bucket}" / temp_name
            temp_path.parent.mkdir(exist_ok=True)
            with temp_path.open("wb") as file:
                file.writelines(file_row["content"] + b"\n" for file_row in file_rows)
            temp_path.replace(temp_path.with_name(f"file_id={file_id}.{extension}"))
        return iter(())

    folder.mkdir(parents=True)
    bucketed.sortWithinPartitions("shelf", "file_id").mapInArrow(
        write_partition, "file_id string"
    ).count()


def _path(data_dir: str, table: str) -> str:
    return files.join(data_dir, f"{table}.parquet")
