"""A star schema of current incidents, updated incrementally from each extract."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from deskhouse.concurrency import run_concurrently
from deskhouse.domain import STANDARD_RULES, Period, ServiceRules
from deskhouse.functions.times import date_key
from deskhouse.operators.frames import union_all
from deskhouse.operators.integrity import require_integrity
from deskhouse.operators.joins import lookup_join
from deskhouse.plans.dimensions import (
    CATEGORY,
    PRIORITY_TABLE,
    PRODUCT,
    Dimensions,
    build_dimensions,
)
from deskhouse.plans.facts import (
    FACT_COLUMNS,
    compute_daily_measures,
    aggregate_daily_totals,
    with_dimension_keys,
)
from deskhouse.plans.gold import (
    DAILY_FACT_TABLE,
    FACT_TABLE,
    FOREIGN_KEYS,
    check_star_schema,
    read_dimensions,
)
from deskhouse.plans.refresh import ChangeSet, CurrentIncidents
from deskhouse.plans.silver import (
    QUARANTINE_TABLE,
    SILVER_COLUMNS,
    build_silver_incidents,
    quarantine_reasons,
)
from deskhouse.storage.catalog import Layer
from deskhouse.storage.incremental import IncrementalTable
from deskhouse.storage.scratch import materialize

_NUMBER = "numero_incidente"
_DAY = "data_abertura"
_DAILY_KEYS = ("data_sk", PRODUCT.key, CATEGORY.key, "prioridade_num")
_FREE_TEXT = ("descricao_resumida", "solucao")


@dataclass(frozen=True)
class IncrementalStarSchema:
    """Five dimensions, a fact table of each incident's latest record, and its daily aggregate.

    Surrogate keys are stable. An incident whose keys cannot be resolved is quarantined, even if it
    was published before, and is revalidated on every refresh. To complete an interrupted refresh,
    run it again.
    """

    layer: Layer
    rules: ServiceRules = STANDARD_RULES

    def fact(self) -> DataFrame:
        return self._table(FACT_TABLE, _NUMBER).read()

    def daily_fact(self) -> DataFrame:
        return self._table(DAILY_FACT_TABLE, *_DAILY_KEYS).read()

    def withheld(self) -> DataFrame:
        return self._table(QUARANTINE_TABLE, _NUMBER).read()

    def load(self, history: DataFrame, calendar: Period) -> None:
        """Run a full load from raw records. Existing dimension members keep their keys."""
        incidents = self._incidents()
        dimensions, _ = run_concurrently(
            self.layer.spark,
            lambda: self._extend(history, calendar),
            lambda: incidents.load(history),
        )
        validated = _with_quarantine_reasons(incidents.read(), calendar)
        self._table(QUARANTINE_TABLE, _NUMBER).replace(
            validated.filter("reasons != ''")
        )
        valid_df = with_dimension_keys(validated.filter("reasons = ''"), dimensions)
        self._table(FACT_TABLE, _NUMBER).replace(
            valid_df.select(*FACT_COLUMNS, "source_file")
        )
        self._check(dimensions)
        self._table(DAILY_FACT_TABLE, *_DAILY_KEYS).replace(
            _aggregate_daily(self.fact())
        )
        self._mark_finished()

    def refresh(self, updates: DataFrame, calendar: Period) -> None:
        """Write only the rows affected by the updates or by new calendar days."""
        incidents = self._incidents()
        stale_days = self._table("_stale_days")
        checkpoint = stale_days.last_batch() or 0
        is_behind = checkpoint < incidents.revision()
        dimensions, merged = run_concurrently(
            self.layer.spark,
            lambda: self._extend(updates, calendar),
            lambda: incidents.merge(updates, recall=[_DAY]),
        )
        affected, old_days = (
            self._affected_since(checkpoint) if is_behind else self._affected(merged)
        )
        validated = materialize(_with_quarantine_reasons(affected, calendar))
        is_quarantined = col("reasons") != ""
        keyed = with_dimension_keys(validated, dimensions).withColumn(
            "gone", is_quarantined
        )

        # Persist the incidents' previous dates before the merge, or a failure would lose them.
        stale_days.replace(
            union_all(
                [stale_days.read(), old_days, _select_date_keys(validated)]
            ).distinct()
        )
        changes = keyed.select(*FACT_COLUMNS, "source_file", "gone")
        self._table(FACT_TABLE, _NUMBER).merge(changes, delete="gone")
        self._table(QUARANTINE_TABLE, _NUMBER).replace(validated.filter(is_quarantined))
        self._check(dimensions)
        self._recount(stale_days.read())
        self._mark_finished()

    def _affected(self, merged: ChangeSet) -> tuple[DataFrame, DataFrame]:
        """Return the incidents to validate after a merge, and their previous date keys."""
        quarantined = lookup_join(
            self.withheld(), merged.added.select(_NUMBER), _NUMBER, "left_anti"
        )
        affected = union_all([merged.added, quarantined.drop("reasons")])
        return affected.dropna(subset=[_NUMBER]), _select_date_keys(merged.removed)

    def _affected_since(self, revision: int) -> tuple[DataFrame, DataFrame]:
        """Like `_affected`, but reread the rows changed since ``revision`` after a failed run."""
        incidents = self._incidents()
        pending = (
            self.withheld().select(_NUMBER).union(incidents.changed_since(revision))
        )
        incident_numbers = materialize(pending.distinct())
        old_days = lookup_join(
            self.fact(), incident_numbers, _NUMBER, "left_semi"
        ).select("data_sk")
        return (
            lookup_join(incidents.read(), incident_numbers, _NUMBER, "left_semi"),
            old_days,
        )

    def _mark_finished(self) -> None:
        """Clear the stale days and record the incident revision that the star schema reflects."""
        empty_df = self.fact().select("data_sk").limit(0)
        self._table("_stale_days").replace(empty_df, self._incidents().revision())

    def _extend(self, raw: DataFrame, calendar: Period) -> Dimensions:
        existing = read_dimensions(self.layer)
        extended = dict(
            build_dimensions(
                build_silver_incidents(raw, self.rules), calendar, existing
            )
        )
        if PRIORITY_TABLE in existing:
            priorities = extended[PRIORITY_TABLE].union(existing[PRIORITY_TABLE])
            extended[PRIORITY_TABLE] = priorities.distinct()
        return self.layer.replace_all(extended)

    def _check(self, dimensions: Dimensions) -> None:
        require_integrity(
            check_star_schema(self.fact(), dimensions, blocking=tuple(FOREIGN_KEYS))
        )

    def _recount(self, days: DataFrame) -> None:
        outdated = lookup_join(self.daily_fact(), days, "data_sk", "left_semi")
        current = _aggregate_daily(
            lookup_join(self.fact(), days, "data_sk", "left_semi")
        )
        changes = outdated.withColumn("gone", lit(True)).union(
            current.select("*", lit(False))
        )
        self._table(DAILY_FACT_TABLE, *_DAILY_KEYS).merge(changes, delete="gone")

    def _incidents(self) -> CurrentIncidents:
        columns = [name for name in SILVER_COLUMNS if name not in _FREE_TEXT]
        return CurrentIncidents(self.layer, columns=columns, rules=self.rules)

    def _table(self, name: str, *keys: str) -> IncrementalTable:
        return IncrementalTable(self.layer, name, keys)


def _with_quarantine_reasons(incidents: DataFrame, calendar: Period) -> DataFrame:
    reasons = quarantine_reasons(col(_DAY), col("prioridade_num"), calendar)
    return incidents.withColumn("reasons", reasons).drop("merge_action")


def _select_date_keys(incidents: DataFrame) -> DataFrame:
    return incidents.select(date_key(col(_DAY)).alias("data_sk"))


def _aggregate_daily(fact: DataFrame) -> DataFrame:
    return compute_daily_measures(
        aggregate_daily_totals(fact, _DAILY_KEYS), _DAILY_KEYS
    )
