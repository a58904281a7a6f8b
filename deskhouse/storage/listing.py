"""List and bulk-read files. Files are identified by URI, matching Spark's lineage metadata."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace

from deskhouse.session import defaults
from deskhouse.storage import files

_SMALL_FILE_SETTINGS = {
    # The default open cost of 4 MB per file limits each task to a handful of files.
    "spark.sql.files.openCostInBytes": "64k",
    # By default a cached DataFrame keeps all its shuffle partitions, each written as a tiny file.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark list input paths with one task per core instead of one per path."""
    num_tasks = str(spark.sparkContext.defaultParallelism)
    return defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make the task count scale with total file size rather than file count."""
    return defaults(spark, _SMALL_FILE_SETTINGS)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """List file URIs recursively, including empty files but not those Spark treats as hidden."""
    if not files.exists(spark, folder):
        return []
    with limit_listing_parallelism(spark):
        files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return sorted(uri.replace(":///", ":/") for uri in files.input_uris(files_df))


def read_files(
    spark: SparkSession, uris: Sequence[str], format: str, **options: str
) -> DataFrame:
    """Read exactly the given files, escaping any glob characters in their paths."""
    paths = [files.escape_glob(unquote(uri)) for uri in uris]
    with limit_listing_parallelism(spark):
        return spark.read.load(paths, format, recursiveFileLookup=True, **options)


def find_empty_files(files_df: DataFrame, uris: Sequence[str]) -> DataFrame:
    """Return the ``source_file`` of each zero-byte file, which the binary file reader skips."""
    non_empty_df = files_df.select(source_file(files_df))
    return build_file_table(files_df.sparkSession, uris).join(
        non_empty_df, "source_file", "left_anti"
    )


def source_file(df: DataFrame) -> Column:
    """Return each row's source file URI, normalized to match `list_files`."""
    uri = df.metadataColumn("_metadata")["file_path"]
    return replace(uri, lit(":///"), lit(":/")).alias("source_file")


def build_file_table(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Build a DataFrame with one ``source_file`` row per URI."""
    return spark.createDataFrame(pa.table({"source_file": pa.array(uris, pa.string())}))
