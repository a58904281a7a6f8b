"""Match child incidents to their parents, regardless of arrival order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from deskhouse.functions.parsing import parse_timestamp
from deskhouse.functions.times import SECONDS_PER_DAY
from deskhouse.operators.joins import null_safe_semi_join
from deskhouse.operators.trailing import with_time_since
from deskhouse.storage.scratch import materialize
from deskhouse.streaming.job import IncrementalTableJob

_PARENT = "parent_numero"
_SEEN_SCHEMA = f"numero string, {_PARENT} string, opened timestamp"
_MATCH_SCHEMA = f"numero string, {_PARENT} string, delay bigint"


@dataclass(frozen=True)
class ParentChildMatcher(IncrementalTableJob):
    """Stores a match when a child was opened at most ``max_delay_seconds`` after its parent.

    Late data can give any row a new or closer match, so every row's incident number, parent and
    opening time are retained, and each batch reads the history within the maximum delay of its
    rows. A stream-stream join would pair every delivery of a parent with every delivery of its
    children in a single task. An as-of join finds the closest match without that cross product.
    """

    name = "parent_matches"
    source_columns = ("numero", "incidente_pai", "aberto")

    max_delay_seconds: int = SECONDS_PER_DAY

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.select(
            "numero",
            nullif("incidente_pai", "numero").alias(_PARENT),
            parse_timestamp(col("aberto")).alias("opened"),
        ).dropna(subset=["opened"])

    def store(self, rows: DataFrame, batch: int) -> None:
        history = self.history(_SEEN_SCHEMA)
        opened_at = col("opened")
        batch_df = materialize(rows.distinct())

        # A new match requires either a new child or a new parent row for an existing child.
        children_df = _filter_children(batch_df)
        candidates_df = batch_df
        if not history.is_empty():
            periods = history.periods_near(
                batch_df, opened_at, opened_at, self.max_delay_seconds
            )
            history_df = history.read(periods)
            affected_children_df = null_safe_semi_join(
                _filter_children(history_df), _as_parents(batch_df), [_PARENT]
            )
            children_df = materialize(
                children_df.union(affected_children_df).distinct()
            )
            candidates_df = history_df.union(batch_df)
        history.append(batch_df, history.period(opened_at), batch)
        parents_df = null_safe_semi_join(
            _as_parents(candidates_df),
            children_df.select(_PARENT).distinct(),
            [_PARENT],
        )
        delays_df = with_time_since(
            children_df, parents_df, _PARENT, "opened", self.max_delay_seconds, "delay"
        )
        self.history(_MATCH_SCHEMA, "matches").append(
            delays_df.drop("opened"), lit(0), batch
        )

    def result(self) -> DataFrame:
        matches_df = (
            self.history(_MATCH_SCHEMA, "matches")
            .read()
            .withColumnRenamed("numero", "child_numero")
        )
        return matches_df.groupBy("child_numero", _PARENT).agg(
            F.min("delay").alias("delay_seconds")
        )


def _filter_children(df: DataFrame) -> DataFrame:
    return df.filter(col(_PARENT).isNotNull())


def _as_parents(df: DataFrame) -> DataFrame:
    return df.select(col("numero").alias(_PARENT), "opened")
