"""Refresh stored tables from incremental extracts without rewriting the history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from deskhouse.domain import (
    DELIVERY_ORDER,
    OPTIONAL_HEADERS,
    STANDARD_RULES,
    Period,
    ServiceRules,
)
from deskhouse.functions.rules import counts_for_kpi
from deskhouse.operators.frames import union_all
from deskhouse.operators.joins import lookup_join, null_safe_semi_join, null_safe_join
from deskhouse.operators.latest import latest_per_key
from deskhouse.plans.facts import (
    DAILY_GRAIN,
    DAILY_TOTALS,
    compute_daily_measures,
    aggregate_daily_totals,
)
from deskhouse.plans.silver import (
    SILVER_COLUMNS,
    define_incident_series,
    with_typed_columns,
)
from deskhouse.storage import files
from deskhouse.storage.catalog import Layer
from deskhouse.storage.incremental import IncrementalTable
from deskhouse.storage.scratch import materialize

_NUMBER = "numero_incidente"

UNCHANGED = "kept"
UPDATED = "updated"
INSERTED = "inserted"


@dataclass(frozen=True)
class ChangeSet:
    """The rows removed from and added to a table by a merge."""

    removed: DataFrame
    added: DataFrame


class CurrentIncidents:
    """A silver table holding the latest delivery of each incident.

    ``merge_action`` records a row's state relative to the initial load: kept, updated or inserted.
    The initial load writes one bucket per shuffle partition, reusing the partitioning of its only
    shuffle. Later merges and reads then shuffle only the updates.

    Args:
        columns: the silver columns to store in addition to the incident number and lineage columns.
    """

    def __init__(
        self,
        layer: Layer,
        name: str = "incidentes_atuais",
        columns: Sequence[str] = (*SILVER_COLUMNS, *OPTIONAL_HEADERS),
        rules: ServiceRules = STANDARD_RULES,
    ) -> None:
        num_buckets = int(layer.spark.conf.get("spark.sql.shuffle.partitions"))
        self._table = IncrementalTable(layer, name, [_NUMBER], num_buckets)
        self._columns = list(dict.fromkeys([_NUMBER, *columns, *DELIVERY_ORDER]))
        self._rules = rules

    def read(self) -> DataFrame:
        return self._table.read()

    def revision(self) -> int:
        """Return the number of loads and merges applied to the table."""
        return self._table.last_batch() or 0

    def changed_since(self, revision: int) -> DataFrame:
        """Return the keys of incidents that may have changed after the given `revision`."""
        return self._table.recent_keys(self.revision() - revision)

    def load(self, history: DataFrame) -> None:
        """Fully reload the table from raw deliveries."""
        latest_df = self._latest(history).withColumn("merge_action", lit(UNCHANGED))
        self._table.replace(latest_df, self.revision() + 1)

    def merge(self, updates_df: DataFrame, recall: Sequence[str] = ()) -> ChangeSet:
        """Upsert incidents, ignoring deliveries older than the stored row.

        Args:
            recall: limits the silver columns returned for removed rows. They are materialized
                during the merge, so reading them does not rescan the table.
        """
        target_df = self.read()
        source_df = materialize(self._latest(updates_df))
        matched_df = _semi_join_on_number(target_df, source_df)
        if recall:
            projected_df = matched_df.select(
                _NUMBER, *DELIVERY_ORDER, "merge_action", *recall
            )
            target_df = matched_df = materialize(projected_df)
        version = struct(*DELIVERY_ORDER)
        stored_version = col("stored")
        prev_action = col("was")
        stored_versions_df = matched_df.select(
            _NUMBER, version.alias("stored"), col("merge_action").alias("was")
        )
        # On a version tie, only rows from the initial load are replaced, so merges are idempotent.
        should_upsert = (
            stored_version.isNull()
            | (version > stored_version)
            | ((version == stored_version) & (prev_action == UNCHANGED))
        )
        action = when(prev_action.isin(UNCHANGED, UPDATED), UPDATED).otherwise(INSERTED)
        upserts_df = source_df.join(stored_versions_df, _NUMBER, "left").filter(
            should_upsert
        )
        self._table.merge(
            upserts_df.select(*self._columns, action.alias("merge_action")),
            self.revision() + 1,
        )
        added_df = self._table.last_written()
        return ChangeSet(
            removed=_semi_join_on_number(target_df, added_df), added=added_df
        )

    def _latest(self, raw_df: DataFrame) -> DataFrame:
        missing_columns = [
            name for name in OPTIONAL_HEADERS if name not in raw_df.columns
        ]
        aligned_df = raw_df.withColumns(
            dict.fromkeys(missing_columns, lit(None).cast("string"))
        )
        typed_df = with_typed_columns(aligned_df, self._rules).select(*self._columns)
        return latest_per_key(typed_df, [_NUMBER], DELIVERY_ORDER)


def _semi_join_on_number(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Semi-join on incident number with plain equality, as a null-safe join cannot use buckets."""
    return lookup_join(left_df, right_df.select(_NUMBER), _NUMBER, "left_semi")


class DailyAggregate:
    """The daily KPI aggregate over each incident's latest delivery.

    A corrected incident must be retracted from its previous group, so a narrow state table tracks
    each incident's contribution.
    """

    def __init__(self, layer: Layer, name: str = "fato_diario_atual") -> None:
        input_columns = [
            *DAILY_GRAIN,
            "entrou_kpi_flag_fonte",
            "kpi_violado_fonte",
            "duracao_segundos",
        ]
        self._incidents = CurrentIncidents(
            layer, files.join(name, "incidents"), input_columns
        )
        self._totals = IncrementalTable(layer, files.join(name, "totals"), DAILY_GRAIN)

    def read(self) -> DataFrame:
        return compute_daily_measures(self._totals.read())

    def load(self, history: DataFrame) -> None:
        self._incidents.load(history)
        self._rebuild_if_behind()

    def refresh(self, updates_df: DataFrame) -> None:
        """Insert, update or delete only the groups affected by the updates."""
        self._rebuild_if_behind()
        changes = self._incidents.merge(updates_df)
        retractions_df = aggregate_daily_totals(changes.removed).withColumns(
            {name: -col(name) for name in DAILY_TOTALS}
        )
        deltas_df = materialize(
            union_all([aggregate_daily_totals(changes.added), retractions_df])
        )
        updated_totals_df = (
            union_all(
                [
                    null_safe_semi_join(self._totals.read(), deltas_df, DAILY_GRAIN),
                    deltas_df,
                ]
            )
            .groupBy(*DAILY_GRAIN)
            .agg(*[F.sum(name).alias(name) for name in DAILY_TOTALS])
            .withColumn("emptied", col("qtd_incidentes") == 0)
        )
        self._totals.merge(
            updated_totals_df, self._incidents.revision(), delete="emptied"
        )

    def _rebuild_if_behind(self) -> None:
        """Rebuild stale totals after a load, or a refresh interrupted between its two writes."""
        revision = self._incidents.revision()
        if not self._totals.holds(revision):
            self._totals.replace(
                aggregate_daily_totals(self._incidents.read()), revision
            )


class IncrementalSeries:
    """A stored KPI feature series that supports late-arriving rows and calendar extensions.

    Daily counts are stored for all dates, including those outside the calendar, so extending the
    calendar does not require rescanning the incidents.
    """

    def __init__(self, layer: Layer, segment_columns: Sequence[str]) -> None:
        name = "_".join(["series_atuais", *segment_columns])
        self._definition = define_incident_series(segment_columns)
        self._keys = [self._definition.day, *segment_columns]
        self._counts = IncrementalTable(layer, files.join(name, "counts"))
        self._series = IncrementalTable(layer, files.join(name, "series"), self._keys)

    def read(self) -> DataFrame:
        return self._series.read().drop("change_kind")

    def add(self, silver_df: DataFrame, calendar: Period, batch: int) -> DataFrame:
        """Add silver rows to the daily counts, then upsert and return the changed series rows.

        Args:
            calendar: must cover the calendar of the previous call.
            batch: a monotonically increasing batch ID; a replayed batch is counted only once.
        """
        count_column = self._definition.count
        kpi_df = silver_df.filter(counts_for_kpi())
        self._counts.append(
            kpi_df.groupBy(*self._keys).agg(count("*").alias(count_column)), batch
        )
        series_df = self._definition.build(
            self._counts.read(), calendar, weight=count_column
        )
        self._series.merge(self._changed(series_df))
        return self._series.last_written()

    def _changed(self, series_df: DataFrame) -> DataFrame:
        if not self._series.exists():
            return series_df.withColumn("change_kind", lit(INSERTED))
        values = struct(*[name for name in series_df.columns if name not in self._keys])
        stored_df = self.read().select(*self._keys, values.alias("stored"))
        change_kind = when(col("stored").isNull(), INSERTED).otherwise(UPDATED)
        return (
            null_safe_join(series_df, stored_df, self._keys, "left")
            .filter(~values.eqNullSafe(col("stored")))
            .select(*series_df.columns, change_kind.alias("change_kind"))
        )
