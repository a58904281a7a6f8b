"""Append and upsert support for plain Parquet files, which cannot be updated in place."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from deskhouse.operators.joins import lookup_join, not_matching
from deskhouse.operators.latest import latest_per_key
from deskhouse.storage import files
from deskhouse.storage.catalog import BucketSpec, Layer
from deskhouse.storage.journal import Journal

_VERSION = "_version"
_RETAINED = "_kept"


@dataclass(frozen=True)
class _Manifest:
    """A table's data folders and the ID of its last committed batch."""

    schema: dict | None = None
    base: Sequence[str] = ()
    changes: Sequence[str] = ()
    buckets: int | None = None
    batch: int | None = None


class IncrementalTable:
    """A merge-on-read table: base data plus later changes, resolved to the latest row per key.

    A merge writes only its own rows; every ``compact_after`` merges, the changes are compacted into
    a new base. Each write goes to a new folder that is committed once complete, so an interrupted
    job leaves the table unchanged. Passing a monotonically increasing ``batch`` ID makes a write
    idempotent: replayed batches are skipped. Concurrent writers are not supported.

    Args:
        keys: the columns that identify a row. Key comparisons are null-safe.
        buckets: the number of buckets for the base, bucketed by key. Requires non-null keys.
            Reads and lookups then shuffle only the changes, never the base.
    """

    def __init__(
        self,
        layer: Layer,
        name: str,
        keys: Sequence[str] = (),
        buckets: int | None = None,
        compact_after: int = 16,
    ) -> None:
        self._layer = layer
        self._folder = layer.folder(name)
        self._keys = list(keys)
        self._buckets = buckets
        self._compact_after = compact_after
        self._journal = Journal(layer.spark, files.join(self._folder, "_versions"))

    def exists(self) -> bool:
        return bool(self._latest()[1].base)

    def last_batch(self) -> int | None:
        return self._latest()[1].batch

    def holds(self, batch: int | None) -> bool:
        """Return whether this batch or a later one has been committed."""
        if batch is None:
            return False
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch <= last_batch_id

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes don't affect the returned DataFrame."""
        _, manifest = self._latest()
        if not manifest.base:
            raise FileNotFoundError(f"nothing has been stored in {self._folder}")
        base_df = self._scan_base(manifest)
        if not manifest.changes:
            return base_df
        changes_df = self._scan_changes(manifest)
        if manifest.buckets:
            unchanged_df = lookup_join(
                base_df, changes_df.select(self._keys), self._keys, "left_anti"
            )
        else:
            unchanged_df = not_matching(base_df, changes_df, self._keys)
        if len(manifest.changes) > 1:
            changes_df = latest_per_key(changes_df, self._keys, [_VERSION, _RETAINED])
        return unchanged_df.select(base_df.columns).union(
            changes_df.filter(_RETAINED).select(base_df.columns)
        )

    def last_written(self) -> DataFrame:
        """Return the rows inserted or updated by the latest write."""
        _, manifest = self._latest()
        last_write = replace(
            manifest, base=manifest.base[-1:], changes=manifest.changes[-1:]
        )
        if last_write.changes:
            return (
                self._scan_changes(last_write)
                .filter(_RETAINED)
                .drop(_VERSION, _RETAINED)
            )
        return self._scan_base(last_write)

    def recent_keys(self, num_merges: int) -> DataFrame:
        """Return the keys changed by the last ``num_merges`` merges.

        Falls back to all keys if any of those merges have been compacted.
        """
        _, manifest = self._latest()
        start = len(manifest.changes) - num_merges
        recent = replace(manifest, changes=manifest.changes[start:])
        return (self.read() if start < 0 else self._scan_changes(recent)).select(
            self._keys
        )

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        if not self.holds(batch):
            version, previous = self._latest()
            base = [self._write(rows, self._buckets)]
            manifest = _Manifest(
                rows.schema.jsonValue(), base, (), self._buckets, previous.batch
            )
            self._commit(version, manifest, batch)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows to a small table without keys. Appends are compacted like merged changes."""
        if self._keys:
            raise ValueError(f"{self._folder} has keys: merge into it instead")
        version, manifest = self._latest()
        if not manifest.base:
            self.replace(rows, batch)
        elif len(manifest.base) > self._compact_after:
            self.replace(self.read().union(self._conform(manifest, rows)), batch)
        elif not self.holds(batch):
            new_folder = self._write(self._conform(manifest, rows))
            self._commit(
                version, replace(manifest, base=[*manifest.base, new_folder]), batch
            )

    def merge(
        self, rows: DataFrame, batch: int | None = None, delete: str | None = None
    ) -> None:
        """Upsert rows by key.

        Args:
            rows: at most one upsert per key, which takes precedence over any deletes for that key.
            delete: a boolean column of ``rows`` marking the keys to delete. It is not stored.
        """
        if self.holds(batch):
            return
        rows = rows.withColumn(_RETAINED, ~col(delete) if delete else lit(True))
        rows = rows.drop(delete) if delete else rows
        version, manifest = self._latest()
        if not manifest.base:
            self.replace(rows.filter(_RETAINED).drop(_RETAINED), batch)
            return
        if len(manifest.changes) >= self._compact_after:
            self.replace(self.read())
            version, manifest = self._latest()
        new_folder = self._write(
            self._conform(manifest, rows, _RETAINED).withColumn(_VERSION, lit(version))
        )
        self._commit(
            version, replace(manifest, changes=[*manifest.changes, new_folder]), batch
        )

    def _latest(self) -> tuple[int, _Manifest]:
        version, record = self._journal.latest()
        return version, _Manifest(**record)

    def _commit(
        self, previous_version: int, manifest: _Manifest, batch: int | None
    ) -> None:
        if batch is not None:
            manifest = replace(manifest, batch=batch)
        self._journal.add(previous_version + 1, asdict(manifest))

    def _conform(
        self, manifest: _Manifest, rows: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Reorder and cast columns to match the table schema, which all folders must share."""
        schema = StructType.fromJson(manifest.schema)
        if set(rows.columns) != {*schema.names, *extra_columns}:
            raise ValueError(
                f"{self._folder} has the columns {schema.names}, not {rows.columns}"
            )
        return rows.select(
            *[rows[field.name].cast(field.dataType) for field in schema], *extra_columns
        )

    def _write(self, rows: DataFrame, num_buckets: int | None = None) -> str:
        name = files.unique_name("rows")
        if num_buckets:
            self._layer.write_bucketed(
                rows, self._path(name), BucketSpec(num_buckets, self._keys)
            )
        else:
            rows.write.parquet(self._path(name))
        return name

    def _scan_base(self, manifest: _Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        folders = map(self._path, manifest.base)
        if manifest.buckets:
            [folder] = folders
            return self._layer.read_bucketed(
                folder, schema, BucketSpec(manifest.buckets, self._keys)
            )
        return self._layer.spark.read.schema(schema).parquet(*folders)

    def _scan_changes(self, manifest: _Manifest) -> DataFrame:
        schema = (
            StructType.fromJson(manifest.schema)
            .add(_RETAINED, "boolean")
            .add(_VERSION, "integer")
        )
        return self._layer.spark.read.schema(schema).parquet(
            *map(self._path, manifest.changes)
        )

    def _path(self, name: str) -> str:
        return files.join(self._folder, name)
