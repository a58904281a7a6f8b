"""Lakehouse layers as catalog schemas, in managed or external storage."""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskhouse.concurrency import map_concurrently
from deskhouse.functions.rows import quoted
from deskhouse.session import PARQUET_TIMESTAMP_SETTINGS, defaults
from deskhouse.storage import files
from deskhouse.storage.scratch import scratch_folder

MANAGED = "managed"
EXTERNAL = "external"
SESSION_CATALOG = "spark_catalog"

# Folder name prefixes for overwritten tables and appended tables, respectively.
EDITION = "edition"
GENERATION = "generation"

# A backup table's name encodes the staging table replacing it and its original name.
_RETIRED = re.compile(r"retired_(?P<draft>draft_[0-9a-f]{32})_(?P<table>.+)")


@dataclass(frozen=True)
class Storage:
    """Storage configuration for the layers. Nothing else changes between environments.

    Attributes:
        mode: ``managed`` leaves location and cleanup to the catalog. ``external`` stores each layer
            in ``<root>/<layer>`` and never deletes files there.
        root: any folder that Spark can write to; required for external storage.
        catalog: the catalog that contains the layers' schemas.
        schema_prefix: prepended to each layer's name, so that environments can share a catalog.
        partition_by_day: partition incident-level tables by opening date to enable partition
            pruning on date ranges. This adds a shuffle, and is worthwhile once a day's rows
            fill a file.
    """

    mode: str = MANAGED
    root: str | None = None
    catalog: str = SESSION_CATALOG
    schema_prefix: str = ""
    partition_by_day: bool = False

    def __post_init__(self) -> None:
        if self.mode not in (MANAGED, EXTERNAL):
            raise ValueError(
                f"unknown storage mode {self.mode!r}: use {MANAGED} or {EXTERNAL}"
            )
        if self.mode == EXTERNAL and not (self.root or "").strip():
            raise ValueError("external storage needs a root folder")


class BucketSpec(NamedTuple):
    count: int
    columns: Sequence[str]


@dataclass(frozen=True)
class Layer:
    """A lakehouse schema and its tables."""

    spark: SparkSession
    storage: Storage
    name: str

    @property
    def schema_name(self) -> str:
        return f"{quoted(self.storage.catalog)}.{quoted(self.storage.schema_prefix + self.name)}"

    def qualified(self, table: str) -> str:
        return f"{self.schema_name}.{quoted(table)}"

    def create(self) -> "Layer":
        """Create the schema if needed, and roll back any `replace` interrupted by a crash."""
        statement = f"CREATE SCHEMA IF NOT EXISTS {self.schema_name}"
        if self.storage.mode == EXTERNAL:
            self.spark.sql(f"{statement} LOCATION :folder", {"folder": self.folder()})
        else:
            self.spark.sql(statement)
        self._reinstate_retired()
        return self

    def folder(self, *names: str) -> str:
        """Return a path under the layer's storage location."""
        if self.storage.mode == EXTERNAL:
            return files.join(self.storage.root, self.name, *names)
        return files.join(
            self.spark.catalog.getDatabase(self.schema_name).locationUri, *names
        )

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def replace(self, table: str, rows: DataFrame, day: str | None = None) -> DataFrame:
        """Overwrite the table's data and schema, and return the stored table.

        The rows are staged first and swapped in once the write completes. A failure therefore
        leaves the previous table intact, and ``rows`` may be derived from that table.

        Args:
            day: the partition column, if ``partition_by_day`` is set. It then becomes the last
                column.
        """
        partition_columns = [day] if day and self.storage.partition_by_day else []
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        writer = (
            rows.hint("rebalance", day).write.partitionBy(day)
            if partition_columns
            else rows.write
        )
        with defaults(self.spark, PARQUET_TIMESTAMP_SETTINGS):
            if self.storage.mode == MANAGED:
                with self._passing_name() as staging:
                    writer.saveAsTable(self.qualified(staging), format="parquet")
                    self._take_over(table, staging)
            else:
                folder = self.folder(table, files.unique_name(EDITION))
                writer.parquet(folder)
                self.attach(table, folder, rows.schema, partition_columns)
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run `replace` on several independent tables concurrently."""
        dfs = map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )
        return dict(zip(tables, dfs, strict=True))

    def attach(
        self,
        table: str,
        folder: str,
        schema: StructType,
        partition_columns: Sequence[str] = (),
    ) -> None:
        """Register the Parquet files in ``folder`` under the table name.

        If the table is unpartitioned and its schema is unchanged, it stays available throughout.
        """
        qualified_name = self.qualified(table)
        if not partition_columns and self._is_unpartitioned_with(table, schema):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION :folder", {"folder": folder}
            )
            return
        layout = (
            f"PARTITIONED BY ({_format_column_list(partition_columns)})"
            if partition_columns
            else ""
        )
        if not partition_columns and not self.has(table):
            self._declare(table, folder, schema)
            return
        with self._passing_name() as staging:
            self._declare(staging, folder, schema, layout)
            self._take_over(table, staging)

    def withdraw(self, table: str) -> None:
        """Drop the table if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    def superseded_folders(self) -> list[str]:
        """List the folders of old table versions in this layer, for an operator to delete.

        Call this only between runs: folders still being written also appear unused.
        """
        superseded = []
        for table in self.spark.catalog.listTables(self.schema_name):
            if table.tableType != "EXTERNAL":
                continue
            metadata_df = self.spark.sql(
                f"DESCRIBE EXTENDED {self.qualified(table.name)} AS JSON"
            )
            location_parts = json.loads(metadata_df.first()[0])["location"].split("/")
            superseded += [
                self.folder(table.name, name)
                for name in files.list_names(self.spark, self.folder(table.name))
                if name.startswith((EDITION, GENERATION)) and name not in location_parts
            ]
        return superseded

    def write_bucketed(self, rows: DataFrame, folder: str, buckets: BucketSpec) -> None:
        """Write bucketed rows to a new folder, so joins on the bucket columns don't shuffle them.

        Spark keeps bucketing metadata only in the catalog, so a table is registered temporarily.
        """
        num_buckets, columns = buckets
        writer = rows.repartition(num_buckets, *columns).write.bucketBy(
            num_buckets, *columns
        )
        with self._passing_name() as table:
            writer.saveAsTable(self.qualified(table), format="parquet", path=folder)

    def read_bucketed(
        self, folder: str, schema: StructType, buckets: BucketSpec
    ) -> DataFrame:
        """Read a folder written by `write_bucketed` with the same bucket spec."""
        layout = f"CLUSTERED BY ({_format_column_list(buckets.columns)}) INTO {buckets.count} BUCKETS"
        with self._passing_name() as table:
            self._declare(table, folder, schema, layout)
            return self.read(table)

    def _take_over(self, table: str, staging: str) -> None:
        """Swap in the staging table. The previous table is dropped last, or restored on failure."""
        backup = f"retired_{staging}_{table}"
        renames = (
            [(table, backup), (staging, table)]
            if self.has(table)
            else [(staging, table)]
        )
        with ExitStack() as rollback:
            for old_name, new_name in renames:
                self._rename(old_name, new_name)
                rollback.callback(self._find_partitions, old_name)
                rollback.callback(self._rename, new_name, old_name)
                self._find_partitions(new_name)
            rollback.pop_all()
        self.withdraw(backup)

    def _reinstate_retired(self) -> None:
        """Restore backup tables left by interrupted swaps to their original names."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {self.schema_name}").collect()
        table_names = {row.tableName for row in table_rows if not row.isTemporary}
        for backup_match in filter(None, map(_RETIRED.fullmatch, table_names)):
            if (
                backup_match["draft"] in table_names
                and backup_match["table"] not in table_names
            ):
                self._rename(backup_match.string, backup_match["table"])
                self._find_partitions(backup_match["table"])

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} RENAME TO {quoted(new_name)}"
        )

    def _find_partitions(self, table: str) -> None:
        """Sync partition metadata, since not every catalog updates it when a table moves."""
        if ("# Partition Information", "") in self._description(table):
            self.spark.sql(f"REPAIR TABLE {self.qualified(table)} SYNC PARTITIONS")

    def _description(self, table: str) -> list[tuple[str, str]]:
        """Return column names and types using only the catalog. Partition columns appear twice."""
        column_rows = self.spark.sql(
            f"DESCRIBE TABLE {self.qualified(table)}"
        ).collect()
        return [(row.col_name, row.data_type) for row in column_rows]

    def _is_unpartitioned_with(self, table: str, schema: StructType) -> bool:
        expected_columns = [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        return self.has(table) and self._description(table) == expected_columns

    def _declare(
        self, table: str, folder: str, schema: StructType, layout: str = ""
    ) -> None:
        name = self.qualified(table)
        columns_ddl = schema.toNullable().toDDL()
        statement = f"CREATE TABLE {name} ({columns_ddl}) USING parquet {layout} LOCATION :folder"
        self.spark.sql(statement, {"folder": folder})

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        """Yield a unique staging table name, and drop that table on exit."""
        table = f"draft_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.withdraw(table)


def scratch_storage(spark: SparkSession) -> Storage:
    """Return external storage in the scratch folder, with a unique schema prefix."""
    return Storage(
        EXTERNAL, scratch_folder(spark, "lakehouse"), schema_prefix=_scratch_prefix()
    )


def scratch_layer(spark: SparkSession, name: str) -> Layer:
    return Layer(spark, scratch_storage(spark), name).create()


@contextmanager
def managed_trial_layer(spark: SparkSession, name: str) -> Iterator[Layer]:
    """Create a managed layer in the scratch folder, and drop its schema and tables on exit."""
    layer = Layer(spark, Storage(MANAGED, schema_prefix=_scratch_prefix()), name)
    sql_args = {"folder": scratch_folder(spark, "warehouse")}
    spark.sql(f"CREATE SCHEMA {layer.schema_name} LOCATION :folder", sql_args)
    try:
        yield layer
    finally:
        spark.sql(f"DROP SCHEMA {layer.schema_name} CASCADE")


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(map(quoted, columns))


def _scratch_prefix() -> str:
    return f"trial_{uuid.uuid4().hex}_"
