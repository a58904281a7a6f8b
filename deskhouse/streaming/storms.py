"""Incrementally sessionize monitoring alerts per configuration item to detect alert storms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, unix_seconds, when

from deskhouse.domain import BURST_GAP_SECONDS
from deskhouse.functions.parsing import parse_timestamp
from deskhouse.functions.rules import is_monitoring_alert, has_no_intervention
from deskhouse.operators.joins import lookup_join
from deskhouse.operators.sessions import time_bucket, with_session
from deskhouse.storage.scratch import materialize
from deskhouse.streaming.job import IncrementalTableJob

_ITEM_COLUMN = "item_configuracao"
_BURST_KEYS = (_ITEM_COLUMN, "first_opened")
_BURST_LOG_SCHEMA = f"""{_ITEM_COLUMN} string, first_opened timestamp, last_opened timestamp,
    alert_rows bigint, untouched_rows bigint, sign int"""


@dataclass(frozen=True)
class AlertStorms(IncrementalTableJob):
    """Detect storms: bursts of at least ``min_rows`` alerts, at most ``gap_seconds`` apart.

    Bursts of every size are stored, since a late alert can extend a burst or merge two of them.
    Spark's session windows would need a watermark for that, and put an item's alerts in one task.

    Each burst is written to every period it overlaps, so a batch only needs to read the periods
    near its own alerts, regardless of burst duration. The log is append-only: when a burst grows,
    its previous version is retracted by an entry with a negative sign.
    """

    name = "alert_storms"
    source_columns = (_ITEM_COLUMN, "aberto", "aberto_por", "status")

    min_rows: int = 3
    gap_seconds: int = BURST_GAP_SECONDS

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        opened_at = parse_timestamp(col("aberto"))
        alerts = deliveries.filter(is_monitoring_alert()).select(
            _ITEM_COLUMN,
            opened_at.alias("first_opened"),
            opened_at.alias("last_opened"),
            lit(1).alias("alert_rows"),
            when(has_no_intervention(), 1).otherwise(0).alias("untouched_rows"),
        )
        return alerts.dropna(subset=list(_BURST_KEYS))

    def store(self, df: DataFrame, batch_id: int) -> None:
        history = self.history(_BURST_LOG_SCHEMA)
        start = col("first_opened")
        end = col("last_opened")
        if history.holds(batch_id):
            return
        bucket = time_bucket(start, self.gap_seconds).alias("slot")
        new_bursts = materialize(_totals(df.groupBy(_ITEM_COLUMN, bucket)).drop("slot"))
        existing_bursts = new_bursts.limit(0)
        if not history.is_empty():
            nearby_entries = history.read(
                history.periods_near(new_bursts, start, end, self.gap_seconds)
            )
            existing_bursts = materialize(
                _get_active_bursts(self._within_reach(nearby_entries, new_bursts))
            )
        merged_bursts = self._joined(new_bursts.union(existing_bursts))
        changelog = merged_bursts.withColumn("sign", lit(1)).union(
            existing_bursts.withColumn("sign", lit(-1))
        )
        periods = explode(sequence(history.period(start), history.period(end)))
        history.append(changelog, periods, batch_id)

    def result(self) -> DataFrame:
        return _get_active_bursts(
            self.history(_BURST_LOG_SCHEMA)
            .read()
            .filter(col("alert_rows") >= self.min_rows)
        )

    def _joined(self, bursts: DataFrame) -> DataFrame:
        sessions = with_session(
            bursts,
            [_ITEM_COLUMN],
            "first_opened",
            "last_opened",
            self.gap_seconds,
            label="first_opened",
        )
        return _totals(sessions.groupBy(_ITEM_COLUMN, "session")).drop("session")

    def _within_reach(
        self, stored_bursts: DataFrame, new_bursts: DataFrame
    ) -> DataFrame:
        """Return the stored bursts that could merge with new alerts for the same item."""
        time_bounds = new_bursts.groupBy(_ITEM_COLUMN).agg(
            (unix_seconds(F.min("first_opened")) - self.gap_seconds).alias("earliest"),
            (unix_seconds(F.max("last_opened")) + self.gap_seconds).alias("latest"),
        )
        return (
            lookup_join(stored_bursts, time_bounds, _ITEM_COLUMN, "inner")
            .filter(unix_seconds("last_opened") >= col("earliest"))
            .filter(unix_seconds("first_opened") <= col("latest"))
            .select(*stored_bursts.columns)
        )


def _get_active_bursts(changelog: DataFrame) -> DataFrame:
    """Return the distinct bursts that have not been retracted."""
    burst_columns = changelog.drop("sign").columns
    return (
        changelog.groupBy(burst_columns)
        .agg(F.sum("sign").alias("net"))
        .filter("net > 0")
        .select(burst_columns)
    )


def _totals(grouped_bursts: GroupedData) -> DataFrame:
    return grouped_bursts.agg(
        F.min("first_opened").alias("first_opened"),
        F.max("last_opened").alias("last_opened"),
        F.sum("alert_rows").alias("alert_rows"),
        F.sum("untouched_rows").alias("untouched_rows"),
    )
