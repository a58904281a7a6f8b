"""Profiling and audit queries over the archived extracts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskhouse.concurrency import run_concurrently
from deskhouse.domain import SOURCE_COLUMNS
from deskhouse.operators import profiling
from deskhouse.operators.ordering import top_n_rows
from deskhouse.plans.dimensions import build_member_dimensions
from deskhouse.plans.facts import DAILY_GRAIN, daily_fact, with_dimension_keys
from deskhouse.plans.silver import build_kpi_series, build_silver_incidents
from deskhouse.quality import audits, exploration
from deskhouse.quality.findings import update_findings
from deskhouse.quality.report import publish_exploration
from deskhouse.sources.archive import (
    ARCHIVE_TIE_BREAK,
    read_history_and_updates,
    read_deliveries,
    read_history,
    read_updates,
)
from deskhouse.storage.catalog import scratch_layer
from deskhouse.storage.scratch import materialize


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis, write its detail tables and return the summary."""
    layer = scratch_layer(spark, "bronze")
    return publish_exploration(layer, read_history(spark, data_dir))


def source_findings_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality findings for the source system, marking those cleared by the updates."""
    layer = scratch_layer(spark, "bronze")
    history_df, _ = read_history_and_updates(spark, data_dir)
    for raw_df in (history_df, read_deliveries(spark, data_dir)):
        _, register_df = run_concurrently(
            spark,
            partial(publish_exploration, layer, raw_df),
            partial(update_findings, layer, raw_df, tie_break=ARCHIVE_TIE_BREAK),
        )
    return register_df.drop("is_original")


def incident_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first ten raw rows by incident number and extract."""
    raw_df = read_history(spark, data_dir).select(*SOURCE_COLUMNS, "source_file")
    return top_n_rows(raw_df, 10, ["numero", "source_file"])


def profile_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of the history, used to size the calendar."""
    return exploration.profile_opening_period(read_history(spark, data_dir))


def profile_null_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of missing values in each source column."""
    return profiling.profile_missing_values(
        read_history(spark, data_dir), SOURCE_COLUMNS
    )


def profile_duplicate_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate incident numbers. An empty result means the number is a unique key."""
    history_df = read_history(spark, data_dir)
    return profiling.summarize_duplicates(
        history_df, "numero", "source_file", SOURCE_COLUMNS
    )


def profile_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank priority and status values by row count."""
    return profiling.value_frequencies(
        read_history(spark, data_dir), exploration.FREQUENCY_COLUMNS
    )


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values in each of the six candidate dimension columns."""
    return profiling.compute_cardinalities(
        read_history(spark, data_dir), exploration.DIMENSION_CANDIDATES
    )


def profile_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that duplicate a dimension member or fail to match a business rule."""
    return profiling.find_spelling_variants(
        read_history(spark, data_dir), audits.VOCABULARY_COLUMNS
    )


def kpi_rule_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month that are KPI-flagged but ineligible, or eligible but not flagged."""
    return exploration.check_kpi_rule_by_month(read_history(spark, data_dir))


def missing_product_by_opener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing products by opener, to compare monitoring alerts with manual incidents."""
    return exploration.missing_products(read_history(spark, data_dir))


def duration_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose reported and timestamp-derived durations differ by more than a minute."""
    return exploration.duration_mismatches(read_history(spark, data_dir))


def sla_outliers_by_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count KPI rows lasting over ten times their SLA, grouped by the source violation flag."""
    return exploration.extreme_durations(read_history(spark, data_dir))


def monthly_volume_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volumes showing the increase from monitoring and the early adoption ramp."""
    return exploration.monthly_volumes(read_history(spark, data_dir))


def typing_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated values that fail to cast, per typed column."""
    return exploration.profile_cast_failures(read_history(spark, data_dir))


def extract_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column data drift between the history and the new extracts."""
    history_df = read_history(spark, data_dir)
    updates_df = read_updates(spark, data_dir)
    return profiling.compute_drift(history_df, updates_df, audits.VOCABULARY_COLUMNS)


def extract_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, redelivered and late-arriving incidents per extract."""
    return audits.audit_arrivals(read_deliveries(spark, data_dir), ARCHIVE_TIE_BREAK)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver, the product series and both fact tables by month."""
    extra_columns = (
        "grupo_designado",
        "duracao_segundos",
        "entrou_kpi_flag_fonte",
        "kpi_violado_fonte",
    )
    silver_df = materialize(
        build_silver_incidents(read_history(spark, data_dir)).select(
            *DAILY_GRAIN, *extra_columns
        )
    )
    member_dims = build_member_dimensions(silver_df)
    return audits.reconcile_layers(
        silver_df,
        build_kpi_series(silver_df, ["produto"]),
        with_dimension_keys(silver_df, member_dims),
        daily_fact(silver_df, member_dims),
    )


def sla_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measured SLA breaches with the source violation flag, per team and priority."""
    return audits.audit_violation_flags(
        build_silver_incidents(read_history(spark, data_dir))
    )
