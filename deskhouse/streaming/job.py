"""Base classes and shared helpers for streaming jobs.

Extracts can arrive months late, so jobs set no watermark and never drop late rows. A job's final
result is independent of batch boundaries, arrival order and restarts.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from deskhouse.domain import SOURCE_COLUMNS, STANDARD_RULES, ServiceRules
from deskhouse.operators.frames import union_all
from deskhouse.storage import files
from deskhouse.storage.catalog import Layer
from deskhouse.storage.incremental import IncrementalTable
from deskhouse.storage.scratch import scratch_scope, temporary_scratch_folder
from deskhouse.streaming.history import AppendOnlyTable
from deskhouse.streaming.runner import create_file_stream_reader, run_available


@dataclass(frozen=True)
class StreamingJob(ABC):
    """Consumes a stream of raw deliveries and incrementally updates a stored result.

    The checkpoint, state and output are stored in the layer, in a folder with the job's ``name``.
    A new instance on the same layer resumes where the previous one stopped.

    Attributes:
        feed: identifies the input stream. A new feed starts from scratch to avoid double counting.
        period_days: the partition size in days for jobs that keep a history. Use 1 once a day's
            rows fill a file. It must not change for an existing feed.
    """

    name: ClassVar[str]
    source_columns: ClassVar[tuple[str, ...]] = SOURCE_COLUMNS

    layer: Layer
    rules: ServiceRules = STANDARD_RULES
    feed: str = "deliveries"
    period_days: int = 7

    def run(self, deliveries: DataFrame) -> None:
        """Process all data that has arrived since the last run."""
        run_available(
            self.writer(deliveries), self.layer.folder(self.name, self.feed, "progress")
        )

    @abstractmethod
    def writer(self, deliveries: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer, without a trigger or checkpoint location."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""


class IncrementalTableJob(StreamingJob):
    """A streaming job that applies each micro-batch to incremental tables."""

    @abstractmethod
    def prepare(self, deliveries: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit each batch's updated groups."""

    @abstractmethod
    def store(self, rows: DataFrame, batch: int) -> None:
        """Write one micro-batch to the tables. The last batch may be replayed after a restart."""

    def writer(self, deliveries: DataFrame) -> DataStreamWriter:
        def store_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.layer.spark):
                self.store(batch_df, batch_id)

        return (
            self.prepare(deliveries)
            .writeStream.outputMode("update")
            .foreachBatch(store_batch)
        )

    def table(self, name: str, keys: Sequence[str] = ()) -> IncrementalTable:
        return IncrementalTable(
            self.layer, files.join(self.name, self.feed, name), keys
        )

    def history(self, schema: str, name: str = "history") -> AppendOnlyTable:
        folder = self.layer.folder(self.name, self.feed, name)
        return AppendOnlyTable(self.layer.spark, folder, schema, self.period_days)


def replay(job: StreamingJob, backlog_df: DataFrame, late_df: DataFrame) -> DataFrame:
    """Run a new job on a backlog stream, restart it with late-arriving data, and return its result.

    The backlog is streamed in place. Only the late rows are copied to a staging folder, without
    the source columns that the job doesn't read.
    """
    spark = job.layer.spark
    unused_columns = set(SOURCE_COLUMNS) - set(job.source_columns)
    with temporary_scratch_folder(spark, "inbox") as staging_path:
        late_stream_df = (
            create_file_stream_reader(spark)
            .schema(late_df.schema)
            .parquet(staging_path)
        )
        deliveries = union_all([backlog_df, late_stream_df])
        job.run(deliveries)
        late_df.drop(*unused_columns).write.mode("append").parquet(staging_path)
        job.run(deliveries)
    return job.result()
