"""Replay the archive through the streaming jobs in scratch storage, with stops and restarts.

Run these scenarios to validate a new cluster or storage system before production ingestion.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, length, lit

from deskhouse.concurrency import run_concurrently
from deskhouse.domain import KNOWN_HEADERS, SOURCE_COLUMNS, Period
from deskhouse.functions.numbers import sum_or_zero
from deskhouse.functions.rows import alias_columns
from deskhouse.functions.times import to_utc_date
from deskhouse.operators.frames import repartition_if_small, union_all
from deskhouse.operators.profiling import profile_text_columns
from deskhouse.plans.dimensions import build_member_dimensions
from deskhouse.plans.silver import build_silver_incidents
from deskhouse.sources.archive import (
    ARCHIVE_TIE_BREAK,
    read_history_and_updates,
    read_history,
    read_table,
    read_updates,
)
from deskhouse.sources.csv_extracts import screen_csv
from deskhouse.sources.json_extracts import screen_json
from deskhouse.sources.landing import LandingZone, with_short_names
from deskhouse.storage import files
from deskhouse.storage.catalog import scratch_layer
from deskhouse.storage.scratch import scratch_folder
from deskhouse.streaming.bronze import BronzeTable
from deskhouse.streaming.facts import FactAppender, StreamingDailyFact
from deskhouse.streaming.families import ParentChildMatcher
from deskhouse.streaming.job import replay
from deskhouse.streaming.overdue import OverdueIncidents
from deskhouse.streaming.redeliveries import StreamingDeduplicator
from deskhouse.streaming.spikes import SpikeAlerts
from deskhouse.streaming.storms import AlertStorms

# The first bronze ingestion run processes the extracts that landed before this cutoff.
FIRST_INGEST = datetime(2025, 10, 1, tzinfo=UTC)
# Extracts that landed in these periods reach the streaming jobs out of order, after a restart.
DELAYED_HISTORY = Period(date(2025, 8, 1), date(2025, 8, 31))
DELAYED_UPDATES = Period(date(2026, 1, 10), date(2026, 1, 16))


def bronze_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows with their run number after three runs, the last with no new data."""
    layer = scratch_layer(spark, "bronze")
    zone = _scratch_landing_zone(spark)
    bronze = BronzeTable(layer, zone)
    history_df = read_history(spark, data_dir)
    is_early = col("landed_at") < FIRST_INGEST
    for delivery_df in (history_df.filter(is_early), history_df.filter(~is_early)):
        zone.land(delivery_df, file_per="source_file")
        bronze.ingest()
    bronze.ingest()
    return _read_with_ingest_run(bronze).select(
        *SOURCE_COLUMNS, "source_file", "ingest_run"
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows after ingesting the history and then the updates, which add a column."""
    layer = scratch_layer(spark, "bronze")
    zone = _scratch_landing_zone(spark)
    bronze = BronzeTable(layer, zone)
    for delivery_df in (read_history(spark, data_dir), read_updates(spark, data_dir)):
        zone.land(repartition_if_small(delivery_df))
        bronze.ingest()
    return _read_with_ingest_run(bronze).select(
        *KNOWN_HEADERS, "source_file", "ingest_run"
    )


def bronze_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a three-batch ingestion after one batch, resume it, and return per-extract metrics."""
    layer = scratch_layer(spark, "bronze")
    zone = _scratch_landing_zone(spark)
    zone.land(read_history(spark, data_dir), file_per="source_file")
    files_per_batch = ceil(files.count_input_files(zone.read()) / 3)
    BronzeTable(layer, zone).ingest(files_per_batch=files_per_batch, one_batch=True)
    restarted = BronzeTable(layer, zone)
    restarted.ingest(files_per_batch=files_per_batch)
    return (
        with_short_names(restarted.read())
        .groupBy("source_file")
        .agg(
            count("*").alias("row_count"),
            count_distinct("numero").alias("distinct_numbers"),
            sum_or_zero(length("descricao_resumida")).alias("description_chars"),
        )
    )


def bronze_reset_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze metrics for four runs: history, updates, no new data, and a history reload."""
    history_df = repartition_if_small(read_history(spark, data_dir))
    run_summaries: list[DataFrame] = []
    layer = scratch_layer(spark, "bronze")
    zone = _scratch_landing_zone(spark)

    def ingest_and_summarize(landing: LandingZone, reset: bool = False) -> None:
        bronze = BronzeTable(layer, landing)
        bronze.ingest(reset)
        bronze_df = with_short_names(bronze.read())
        metrics = {
            "run_number": len(run_summaries) + 1,
            "was_reset": reset,
            "row_count": count("*"),
            "distinct_numbers": count_distinct("numero"),
            "has_canal": "canal" in bronze_df.columns,
        }
        run_summaries.append(bronze_df.agg(*alias_columns(metrics)))

    zone.land(history_df)
    ingest_and_summarize(zone)
    zone.land(read_updates(spark, data_dir))
    ingest_and_summarize(zone)
    ingest_and_summarize(zone)
    history_only_zone = _scratch_landing_zone(spark)
    history_only_zone.land(history_df)
    ingest_and_summarize(history_only_zone, reset=True)
    return union_all(run_summaries)


def bronze_mixed_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV, JSON and typed extracts into one bronze table and profile its columns."""

    def read_extracts(table: str, source_format: str) -> DataFrame:
        archive_df = repartition_if_small(read_table(spark, data_dir, table))
        return archive_df.withColumn("source_format", lit(source_format))

    layer = scratch_layer(spark, "bronze")
    zone = _scratch_landing_zone(spark)
    loaders = {
        "csv": lambda: zone.receive(
            screen_csv(read_extracts("incident_csv_files", "csv"))
        ),
        "json": lambda: zone.receive(
            screen_json(read_extracts("incident_json_lines", "json"))
        ),
        "sheet": lambda: zone.land(read_extracts("incident_sheet_rows", "sheet")),
    }
    run_concurrently(spark, *loaders.values())
    bronze = BronzeTable(layer, zone)
    bronze.ingest()
    columns = list(KNOWN_HEADERS.values())
    return profile_text_columns(bronze.read(), columns, "source_format", list(loaders))


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows appended from the updates, using dimensions built from the history."""
    dimensions = build_member_dimensions(
        build_silver_incidents(read_history(spark, data_dir))
    )
    job = FactAppender(scratch_layer(spark, "gold"), dimensions=dimensions)
    return replay(
        job, *_split_late_extracts(read_updates, spark, data_dir, DELAYED_UPDATES)
    ).select(
        "numero_incidente",
        "source_file",
        "data_sk",
        "produto_sk",
        "categoria_sk",
        "equipe_sk",
        "prioridade_num",
        "duracao_segundos",
        "entrou_kpi_flag_fonte",
        "kpi_regra_divergente",
        "kpi_violado_fonte",
        "duracao_suspeita",
        "needs_keys",
    )


def stream_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily KPI aggregate, built incrementally by streaming the history."""
    job = StreamingDailyFact(scratch_layer(spark, "gold"))
    return replay(
        job, *_split_late_extracts(read_history, spark, data_dir, DELAYED_HISTORY)
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated incident states from the history and updates."""
    job = StreamingDeduplicator(scratch_layer(spark, "silver"))
    return replay(job, *read_history_and_updates(spark, data_dir, stream_history=True))


def stream_overdue_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI incidents still unresolved past their SLA when the last extract landed."""
    job = OverdueIncidents(scratch_layer(spark, "gold"), tie_break=ARCHIVE_TIE_BREAK)
    return replay(job, *read_history_and_updates(spark, data_dir, stream_history=True))


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a team received at least ten incidents."""
    job = SpikeAlerts(scratch_layer(spark, "gold"))
    return replay(
        job, *_split_late_extracts(read_history, spark, data_dir, DELAYED_HISTORY)
    )


def stream_alert_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert storms: bursts of three or more monitoring alerts on one configuration item."""
    job = AlertStorms(scratch_layer(spark, "gold"))
    return replay(
        job, *_split_late_extracts(read_history, spark, data_dir, DELAYED_HISTORY)
    )


def stream_parent_child_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the child incidents opened within a day of their parent, with the minimum delay."""
    job = ParentChildMatcher(scratch_layer(spark, "gold"))
    return replay(
        job, *_split_late_extracts(read_history, spark, data_dir, DELAYED_HISTORY)
    )


def _scratch_landing_zone(spark: SparkSession) -> LandingZone:
    return LandingZone(spark, scratch_folder(spark, "landing")).create()


def _read_with_ingest_run(bronze: BronzeTable) -> DataFrame:
    return with_short_names(bronze.read()).withColumnRenamed(
        "_ingest_run", "ingest_run"
    )


def _split_late_extracts(
    read_fn: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    delayed_period: Period,
) -> tuple[DataFrame, DataFrame]:
    """Split a table into an on-time stream and a batch of the extracts landed in the period."""
    is_delayed = delayed_period.contains(to_utc_date(col("landed_at")))
    on_time_df = read_fn(spark, data_dir, as_stream=True).filter(~is_delayed)
    return on_time_df, read_fn(spark, data_dir).filter(is_delayed)
