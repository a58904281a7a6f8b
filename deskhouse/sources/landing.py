"""The landing zone, which stores extracts of every format as all-string Parquet.

Using only strings keeps schemas compatible. With inferred types, a column that happens to be empty
in one file and numeric in the next would break ingestion.
"""

import re
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import chain, count

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    current_timestamp,
    explode,
    get,
    lit,
    md5,
)
from pyspark.sql.types import StringType, StructField, StructType

from deskhouse.domain import DELIVERY_ORDER, KNOWN_HEADERS, REQUIRED_HEADERS
from deskhouse.functions.formatting import format_as_text
from deskhouse.functions.rows import quoted
from deskhouse.operators.frames import repartition_if_small
from deskhouse.storage import files
from deskhouse.storage.listing import build_file_table

# Format readers return validated rows: lineage, the source columns and these four. Extra cells
# are (header, value) pairs for unexpected columns. The reason is null on accepted rows.
EXTRA_CELLS = "further_cells"
REASON = "reason"
REJECTED_TEXT = "refused_text"
IS_WHOLE_FILE = "is_whole_file"

# Columns required in every landing file.
LANDED_COLUMNS = (*REQUIRED_HEADERS.values(), *DELIVERY_ORDER)
# Columns added by landing and bronze. Source columns with the same name get a numeric suffix.
METADATA_COLUMNS = (
    *DELIVERY_ORDER,
    "sheet_row",
    "_ingested_at",
    "_source_file",
    "_ingest_run",
)

# Spark ignores folders starting with a dot or underscore, and treats other symbols as globs.
_DELIVERY_NAME = re.compile(r"[A-Za-z0-9][\w.-]*")


class MissingColumnsError(ValueError):
    """Raised when an extract is missing required columns."""


class LandingZone:
    """An append-only folder of landed extracts.

    Each *delivery* is a new, immutable subfolder that becomes visible only once fully written.
    Other systems may add their own all-string Parquet files or folders under the same rules.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.uploads_folder = files.join(folder, "uploads")
        self.incidents_folder = files.join(folder, "incidentes")
        self.intake_folder = files.join(folder, "intake")
        self.refused_folder = files.join(folder, "refused")

    def create(self) -> "LandingZone":
        for folder in (self.uploads_folder, self.incidents_folder, self.refused_folder):
            files.make_folder(self.spark, folder)
        return self

    def land(
        self, df: DataFrame, delivery: str | None = None, file_per: str | None = None
    ) -> None:
        """Write the rows as strings under the source headers. Extra columns keep their names.

        Args:
            df: columns of any non-nested type, named by short name or source header.
                ``source_file`` and ``landed_at`` default to the delivery name and current time.
            delivery: a name that makes the call idempotent: an existing delivery is left as is.
            file_per: a column to partition by, so that each file contains only one of its values.
        """
        delivery = delivery or _new_delivery_name()
        df = df.withColumnsRenamed(KNOWN_HEADERS)
        input_columns = set(df.columns)
        if missing := [
            header
            for header in REQUIRED_HEADERS.values()
            if header not in input_columns
        ]:
            raise MissingColumnsError(f"the extract lacks the columns {missing}")
        lineage = {"source_file": lit(delivery), "landed_at": current_timestamp()}
        df = df.withColumns(
            {name: lineage[name] for name in lineage if name not in input_columns}
        )
        non_string_fields = [
            field for field in df.schema if field.dataType != StringType()
        ]
        text_df = df.withColumns(
            {
                f.name: format_as_text(df[quoted(f.name)], f.dataType)
                for f in non_string_fields
            }
        )
        if file_per:
            # Partition by a hash, since the raw value may not be a valid folder name.
            keyed_df = repartition_if_small(text_df, file_per).withColumn(
                "_extract", md5(file_per)
            )
            writer = keyed_df.write.partitionBy("_extract")
        else:
            writer = text_df.write
        self._deliver(writer, self.incidents_folder, delivery)

    def receive(self, validated: DataFrame, delivery: str | None = None) -> None:
        """`land` a format reader's accepted rows and quarantine rejected rows with their reason."""
        delivery = delivery or _new_delivery_name()
        is_rejected = col(REASON).isNotNull()
        validated.persist()
        try:
            rejected = validated.filter(is_rejected).drop(*KNOWN_HEADERS, EXTRA_CELLS)
            self._deliver(rejected.write, self.refused_folder, delivery)
            accepted = validated.filter(~is_rejected).drop(
                REASON, REJECTED_TEXT, IS_WHOLE_FILE
            )
            self.land(_with_extra_columns(accepted), delivery)
        finally:
            validated.unpersist()

    def holds(self, delivery: str) -> bool:
        return files.exists(self.spark, files.join(self.incidents_folder, delivery))

    def deliveries(self) -> list[str]:
        return files.list_names(self.spark, self.incidents_folder)

    def columns(self, deliveries: Sequence[str]) -> list[str]:
        """Return the column names of the deliveries' merged schema, read from Parquet footers."""
        folders = [
            files.join(self.incidents_folder, files.escape_glob(name))
            for name in deliveries
        ]
        schema = self._read_merged(folders, text_schema(LANDED_COLUMNS)).schema
        if non_string_columns := [
            field.name for field in schema if field.dataType != StringType()
        ]:
            raise ValueError(
                f"landing files must hold text only, but {non_string_columns} are typed"
            )
        return schema.names

    def read(self) -> DataFrame:
        """Read all landed rows, merging schemas across files."""
        return self._read_merged([self.incidents_folder], text_schema(LANDED_COLUMNS))

    def read_refused(self) -> DataFrame:
        """Read the lineage, rejection reason and text of quarantined files, records and lines."""
        fallback_schema = text_schema(["source_file", REASON, REJECTED_TEXT]).add(
            IS_WHOLE_FILE, "boolean"
        )
        return self._read_merged([self.refused_folder], fallback_schema)

    def _deliver(self, writer: DataFrameWriter, folder: str, delivery: str) -> None:
        if not _DELIVERY_NAME.fullmatch(delivery):
            raise ValueError(
                f"the delivery name {delivery!r} must match {_DELIVERY_NAME.pattern}"
            )
        target = files.join(folder, delivery)
        if not files.exists(self.spark, target):
            with files.drafted(self.spark, self.folder, target) as staging_path:
                writer.parquet(staging_path)

    def _read_merged(
        self, folders: Sequence[str], fallback_schema: StructType
    ) -> DataFrame:
        try:
            return self.spark.read.parquet(
                *folders, mergeSchema=True, recursiveFileLookup=True
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.spark.read.schema(fallback_schema).parquet(*folders)


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def refused_files(spark: SparkSession, uris: Sequence[str], reason: str) -> DataFrame:
    """Build one whole-file rejection row per URI, in the format readers' output schema."""
    null_columns = dict.fromkeys(
        [*KNOWN_HEADERS, REJECTED_TEXT], lit(None).cast("string")
    )
    cells = lit(None).cast("array<struct<header string, value string>>")
    rejection_columns = {REASON: lit(reason), IS_WHOLE_FILE: lit(True)}
    return build_file_table(spark, uris).withColumns(
        {**null_columns, EXTRA_CELLS: cells, **rejection_columns}
    )


def with_short_names(df: DataFrame) -> DataFrame:
    """Rename landing or bronze columns from source headers to their short names."""
    return df.withColumnsRenamed(
        {header: name for name, header in KNOWN_HEADERS.items()}
    )


def _with_extra_columns(df: DataFrame) -> DataFrame:
    """Expand extra cells into columns. Case-insensitive name collisions get a numeric suffix."""
    cells = col(EXTRA_CELLS)
    headers = sorted(
        row[0] for row in df.select(explode(cells["header"])).distinct().collect()
    )
    used_names = {
        name.lower()
        for name in (*df.columns, *KNOWN_HEADERS.values(), *METADATA_COLUMNS)
    }

    def build_column(header: str) -> Column:
        candidates = chain([header], (f"{header} ({suffix})" for suffix in count(2)))
        name = next(name for name in candidates if name.lower() not in used_names)
        used_names.add(name.lower())
        position = array_position(cells["header"], header).cast("int") - 1
        return get(cells, position)["value"].alias(name)

    return df.select("*", *map(build_column, headers)).drop(EXTRA_CELLS)


def _new_delivery_name() -> str:
    return files.unique_name(f"{datetime.now(UTC):%Y%m%dT%H%M%S}")
