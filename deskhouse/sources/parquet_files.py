"""Read typed Parquet extracts whose schemas may differ from file to file."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import chain
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, struct

from deskhouse.concurrency import map_chunks_concurrently
from deskhouse.domain import KNOWN_HEADERS, REQUIRED_HEADERS
from deskhouse.functions.formatting import format_as_text
from deskhouse.functions.rows import alias_columns, quoted
from deskhouse.operators.frames import union_all
from deskhouse.sources.landing import EXTRA_CELLS, refused_files
from deskhouse.storage import files
from deskhouse.storage.listing import read_files, source_file


def screen_parquet_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read and validate Parquet for the landing zone: one row per record or per rejected file.

    Files that share a schema are read in a single scan, and their values are converted to strings.
    """
    schema_chunks = map_chunks_concurrently(
        spark, partial(files.parquet_layouts, spark), list(map(unquote, uris))
    )
    uris_by_schema = defaultdict(list)
    for schema, uri in zip(chain(*schema_chunks), uris, strict=True):
        uris_by_schema[schema].append(uri)
    corrupt_files = refused_files(
        spark, uris_by_schema.pop(None, []), "damaged Parquet file"
    )
    return union_all(
        [
            corrupt_files,
            *[
                _screen_same_schema_files(spark, group)
                for group in uris_by_schema.values()
            ],
        ]
    )


def _screen_same_schema_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    try:
        df = read_files(spark, uris, "parquet")
    except AnalysisException as error:
        return refused_files(
            spark, uris, f"unreadable Parquet columns: {error.getCondition()}"
        )
    text_columns = {
        field.name: format_as_text(df[quoted(field.name)], field.dataType)
        for field in df.schema
    }
    if missing := [
        header for header in REQUIRED_HEADERS.values() if header not in text_columns
    ]:
        return refused_files(spark, uris, f"missing headers: {', '.join(missing)}")
    known_columns = {
        name: text_columns.pop(header)
        for name, header in KNOWN_HEADERS.items()
        if header in text_columns
    }
    cells = [
        struct(*alias_columns({"header": header, "value": value}))
        for header, value in text_columns.items()
    ]
    return df.select(
        source_file(df), *alias_columns(known_columns), array(*cells).alias(EXTRA_CELLS)
    )
