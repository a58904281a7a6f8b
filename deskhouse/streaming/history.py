"""Streaming job history, partitioned by time so a batch reads only the periods it can affect."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, explode, floor, lit, sequence, unix_seconds

from deskhouse.functions.times import SECONDS_PER_DAY
from deskhouse.storage import files
from deskhouse.storage.listing import limit_listing_parallelism

PERIOD = "_period"


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table with one folder per batch, partitioned by periods of ``days``.

    Batch writes are atomic and idempotent: a replayed batch is skipped. Data never expires, so
    rows can arrive arbitrarily late.

    Attributes:
        columns: the DDL schema of the stored rows, excluding the period partition column.
    """

    spark: SparkSession
    folder: str
    columns: str
    days: int

    def period(self, timestamp: Column | str, offset_seconds: int = 0) -> Column:
        """Return the index of the period containing a timestamp. Nulls map to period 0."""
        epoch_seconds = coalesce(unix_seconds(timestamp), lit(0)) + offset_seconds
        return floor(epoch_seconds / (self.days * SECONDS_PER_DAY))

    def periods_near(
        self, df: DataFrame, start: Column, end: Column, seconds: int
    ) -> list[int]:
        """Return the periods within ``seconds`` of any row's time range.

        The size of the collected result is bounded by the date range, regardless of row count.
        """
        periods = explode(
            sequence(self.period(start, -seconds), self.period(end, seconds))
        )
        return [period for [period] in df.select(periods).distinct().collect()]

    def holds(self, batch: int) -> bool:
        return files.exists(self.spark, self._folder_of(batch))

    def is_empty(self) -> bool:
        return not files.list_names(self.spark, self.folder)

    def append(
        self,
        df: DataFrame,
        period: Column,
        batch: int,
        derived: Mapping[str, Column] | None = None,
    ) -> None:
        """Append a batch. The ``derived`` columns are added last to avoid shuffling them."""
        if not self.holds(batch):
            # Rebalancing coalesces a small period into one file and splits a large one across tasks.
            rebalanced_df = df.withColumn(PERIOD, period).hint("rebalance", PERIOD)
            with files.drafted(
                self.spark, self.folder, self._folder_of(batch)
            ) as staging_path:
                rebalanced_df.withColumns(derived or {}).write.partitionBy(
                    PERIOD
                ).parquet(staging_path)

    def read(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Read the given periods (default: all), pruning other partitions before listing files."""
        partition_glob = (
            f"{PERIOD}={'*' if periods is None else files.glob_for_names(periods)}"
        )
        folders = files.matches(
            self.spark, files.join(self._folder_of("*"), partition_glob)
        )
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(self.columns).parquet(*folders)

    def _folder_of(self, batch: int | str) -> str:
        return files.join(self.folder, f"batch={batch}")
