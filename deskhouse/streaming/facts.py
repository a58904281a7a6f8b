"""Streaming jobs that update the fact tables between rebuilds of the gold layer."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col
from pyspark.sql.streaming import DataStreamWriter

from deskhouse.plans.dimensions import MEMBER_DIMENSIONS, Dimensions
from deskhouse.plans.facts import (
    DAILY_GRAIN,
    FACT_COLUMNS,
    compute_daily_measures,
    aggregate_daily_totals,
    with_dimension_keys,
)
from deskhouse.plans.silver import with_typed_columns
from deskhouse.streaming.job import StreamingJob, IncrementalTableJob


@dataclass(frozen=True)
class FactAppender(StreamingJob):
    """Appends incoming rows to a fact table, with surrogate keys from the published dimensions.

    Rows that reference a missing dimension member are kept and flagged with ``needs_keys``.
    """

    name = "appended_fact"

    dimensions: Dimensions = field(kw_only=True)

    def writer(self, deliveries: DataFrame) -> DataStreamWriter:
        null_key_flags = array(*[col(dim.key).isNull() for dim in MEMBER_DIMENSIONS])
        fact_df = with_dimension_keys(
            with_typed_columns(deliveries, self.rules), self.dimensions
        ).select(
            *FACT_COLUMNS,
            "source_file",
            array_contains(null_key_flags, True).alias("needs_keys")
        )
        return fact_df.writeStream.format("parquet").option("path", self._folder())

    def result(self) -> DataFrame:
        return self.layer.spark.read.parquet(self._folder())

    def _folder(self) -> str:
        return self.layer.folder(self.name, self.feed, "data")


class StreamingDailyFact(IncrementalTableJob):
    """Maintains the daily KPI aggregate. State is kept per group rather than per incident."""

    name = "daily_fact"
    source_columns = (
        "prioridade",
        "produto",
        "categoria",
        "aberto",
        "duracao",
        "entrou_kpi",
        "kpi_violado",
    )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return aggregate_daily_totals(with_typed_columns(deliveries, self.rules))

    def store(self, rows: DataFrame, batch: int) -> None:
        # The rows are running totals, not increments, so the upsert is idempotent.
        self.table("totals", DAILY_GRAIN).merge(rows)

    def result(self) -> DataFrame:
        return compute_daily_measures(self.table("totals", DAILY_GRAIN).read())
