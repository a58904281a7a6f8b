"""Deduplicate incident states across overlapping extracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskhouse.domain import SOURCE_COLUMNS
from deskhouse.functions.parsing import parse_timestamp
from deskhouse.functions.rows import text_digest
from deskhouse.operators.joins import null_safe_semi_join, not_matching
from deskhouse.storage.scratch import materialize
from deskhouse.streaming.job import IncrementalTableJob

_DIGEST = "_digest"
_STATE_SCHEMA = ", ".join(
    [*[f"{name} string" for name in SOURCE_COLUMNS], f"{_DIGEST} binary"]
)


class StreamingDeduplicator(IncrementalTableJob):
    """Appends each distinct combination of source column values the first time it is seen.

    A digest column lets the output table serve as the deduplication state. Streaming
    ``dropDuplicates`` would keep the full history in its state store and shuffle all duplicates of
    a row to one task. Here each task deduplicates locally before the shuffle. Duplicates share an
    opening time, so a batch is only compared with the partitions covering its opening times.
    """

    name = "distinct_states"

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.select(*SOURCE_COLUMNS)

    def store(self, rows: DataFrame, batch: int) -> None:
        history = self.history(_STATE_SCHEMA)
        opened_at = parse_timestamp(col("aberto"))
        states_df = rows.distinct()
        digest = {_DIGEST: text_digest(SOURCE_COLUMNS)}
        is_first_batch = history.is_empty()
        # The first batch has no history to compare against, so skip materializing it, unless its
        # streaming session lacks the adaptive query execution needed to split skewed partitions.
        if (
            is_first_batch
            and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            history.append(states_df, history.period(opened_at), batch, derived=digest)
            return
        states_df = materialize(states_df.withColumns(digest))
        if not is_first_batch:
            history_df = history.read(
                history.periods_near(states_df, opened_at, opened_at, seconds=0)
            )
            # Semi-join first so a small batch can be broadcast, avoiding a shuffle of the history.
            duplicates_df = materialize(
                null_safe_semi_join(history_df.select(_DIGEST), states_df, [_DIGEST])
            )
            states_df = not_matching(states_df, duplicates_df, [_DIGEST])
        history.append(states_df, history.period(opened_at), batch)

    def result(self) -> DataFrame:
        return self.history(_STATE_SCHEMA).read().drop(_DIGEST)
