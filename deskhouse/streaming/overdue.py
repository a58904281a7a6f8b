"""Track KPI incidents that are still unresolved past their SLA deadline."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, unix_seconds, when

from deskhouse.functions.rules import counts_for_kpi, due_at
from deskhouse.plans.silver import with_typed_columns
from deskhouse.session import ROCKSDB_STATE_SETTINGS, defaults
from deskhouse.storage.scratch import materialize
from deskhouse.streaming.job import IncrementalTableJob


@dataclass(frozen=True)
class OverdueIncidents(IncrementalTableJob):
    """Lists overdue incidents as of the latest ``landed_at`` timestamp.

    The state store holds each incident's latest delivery. The stored table contains only
    unresolved KPI incidents. Overdue status is evaluated at read time, so rows don't need to be
    rewritten as time passes.

    Attributes:
        tie_break: the columns that break ties between deliveries with the same ``landed_at``.
    """

    name = "overdue_incidents"
    source_columns = (
        "numero",
        "prioridade",
        "grupo_designado",
        "aberto",
        "resolvido",
        "encerrado",
        "entrou_kpi",
    )

    tie_break: Sequence[str] = ("source_file",)

    def run(self, deliveries: DataFrame) -> None:
        with defaults(deliveries.sparkSession, ROCKSDB_STATE_SETTINGS):
            super().run(deliveries)

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        is_unresolved = (
            counts_for_kpi() & col("resolvido").isNull() & col("encerrado").isNull()
        )
        details = struct(
            "grupo_designado", "prioridade_num", "dt_aberto", "sla_segundos"
        )
        open_details = when(is_unresolved, details).alias("open")
        updates_df = with_typed_columns(deliveries, self.rules).withColumn(
            "delivery", struct("landed_at", *self.tie_break, open_details)
        )
        # Cast to nullable so the state schema stays stable if a batch infers a non-nullable field.
        delivery = col("delivery").cast(
            updates_df.schema["delivery"].dataType.toNullable()
        )
        return updates_df.groupBy("numero").agg(
            F.max(delivery).alias("latest"), bool_or(is_unresolved).alias("was_open")
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        # Incidents that were never open only advance the as-of time, so null out their keys and
        # deduplicate them to a few rows.
        incident_key = when(col("was_open"), col("numero")).alias("numero")
        updates_df = materialize(
            rows.select(incident_key, "latest.landed_at", "latest.open").distinct()
        )
        changes_df = updates_df.dropna(subset=["numero"]).select(
            "numero", "open.*", col("open").isNull().alias("settled")
        )
        self.table("unresolved", ["numero"]).merge(changes_df, batch, delete="settled")

        clock_table = self.table("clock")
        landing_times_df = (
            updates_df.select("landed_at").union(clock_table.read())
            if clock_table.exists()
            else updates_df
        )
        clock_table.replace(
            landing_times_df.agg(F.max("landed_at").alias("landed_at")), batch
        )

    def result(self) -> DataFrame:
        as_of = self.table("clock").read().scalar()
        return (
            self.table("unresolved", ["numero"])
            .read()
            .filter(due_at() < as_of)
            .withColumn("overdue_seconds", unix_seconds(as_of) - unix_seconds(due_at()))
            .drop("sla_segundos")
        )
