"""Alert on spikes in a team's incident volume."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from deskhouse.functions.rules import counts_for_kpi
from deskhouse.plans.silver import with_typed_columns
from deskhouse.streaming.job import IncrementalTableJob

_ALERT_KEYS = ("grupo_designado", "window_start")


@dataclass(frozen=True)
class SpikeAlerts(IncrementalTableJob):
    """Upserts an alert for each team and sliding window with at least ``min_rows`` incidents.

    State is kept per team and window, so it grows with time rather than with data volume.
    """

    name = "spike_alerts"
    source_columns = ("grupo_designado", "aberto", "prioridade", "entrou_kpi")

    min_rows: int = 10
    length: str = "60 minutes"
    slide: str = "15 minutes"

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        window = F.window("dt_aberto", self.length, self.slide)
        is_critical = col("prioridade_num").isin(*self.rules.kpi_priorities)
        return (
            with_typed_columns(deliveries, self.rules)
            .groupBy("grupo_designado", window["start"].alias("window_start"))
            .agg(
                count("*").alias("row_count"),
                count_if(is_critical).alias("critical_rows"),
                count_if(counts_for_kpi()).alias("kpi_rows"),
            )
            .filter(col("row_count") >= self.min_rows)
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        self.table("alerts", _ALERT_KEYS).merge(rows)

    def result(self) -> DataFrame:
        return self.table("alerts", _ALERT_KEYS).read()
