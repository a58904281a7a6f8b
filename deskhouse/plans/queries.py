"""Silver, gold and incremental refresh queries over the archive. Tables use temporary storage."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from deskhouse.concurrency import map_concurrently
from deskhouse.config import LakehouseConfig
from deskhouse.domain import EXTENDED_HISTORY, HISTORY, YES
from deskhouse.functions.rows import explode_rows
from deskhouse.functions.times import to_utc_date
from deskhouse.operators.calendar import get_covered_period
from deskhouse.operators.frames import repartition_if_small, union_all
from deskhouse.operators.integrity import IntegrityError
from deskhouse.operators.joins import lookup_join
from deskhouse.operators.series import DailySeries
from deskhouse.plans import dimensions, facts, gold, silver
from deskhouse.plans.current_star import IncrementalStarSchema
from deskhouse.plans.history import build_change_history
from deskhouse.plans.inventory import inventory
from deskhouse.plans.lakehouse import Lakehouse
from deskhouse.plans.refresh import CurrentIncidents, DailyAggregate, IncrementalSeries
from deskhouse.sources.archive import (
    ARCHIVE_TIE_BREAK,
    read_deliveries,
    read_history,
    read_table,
    read_updates,
)
from deskhouse.storage.catalog import (
    Layer,
    managed_trial_layer,
    scratch_layer,
    scratch_storage,
)
from deskhouse.storage.scratch import materialize


def silver_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every raw row and add its SLA, both KPI flags and the suspect-duration flag."""
    return silver.build_silver_incidents(read_history(spark, data_dir))


def silver_series_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled daily KPI series per product, with lags, moving averages and targets."""
    return silver.build_kpi_series(silver_incidents(spark, data_dir), ["produto"])


def silver_series_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled daily KPI series per category, with lags, moving averages and targets."""
    return silver.build_kpi_series(silver_incidents(spark, data_dir), ["categoria"])


def silver_series_team_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily KPI series per team and priority, including unknown values."""
    segment_columns = ["grupo_designado", "prioridade_num"]
    return silver.build_kpi_series(silver_incidents(spark, data_dir), segment_columns)


def event_type_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily series features per event type over the date range of a generic event log."""
    events_df = read_table(spark, data_dir, "events").dropna(subset=["ts"])
    daily_df = materialize(
        events_df.groupBy(
            to_utc_date(col("ts")).alias("event_date"), "event_type"
        ).count()
    )
    series = DailySeries(["event_type"], day="event_date", count="event_count")
    return series.build(
        daily_df, get_covered_period(daily_df, "event_date") or HISTORY, weight="count"
    )


def silver_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four silver tables and return a summary of each."""
    layer = scratch_layer(spark, "silver")
    silver.SilverLayer(layer).build(repartition_if_small(read_history(spark, data_dir)))
    return inventory(layer, silver.SILVER_TABLES).drop("written")


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history into valid and quarantined rows, and return the latter with reasons."""
    layer = scratch_layer(spark, "silver")
    silver.SilverLayer(layer).store_keyable(
        repartition_if_small(read_history(spark, data_dir))
    )
    return layer.read(silver.QUARANTINE_TABLE).select(
        "numero", "source_file", "aberto", "grupo_designado", "prioridade", "reasons"
    )


def gold_member_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product, category and team dimensions and return their members and keys."""
    member_dims = dimensions.build_member_dimensions(silver_incidents(spark, data_dir))
    return dimensions.union_member_dimensions(
        scratch_layer(spark, "gold").replace_all(member_dims)
    )


def gold_dim_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct priority and label with its SLA."""
    distinct_priorities_df = read_history(spark, data_dir).dropDuplicates(
        ["prioridade"]
    )
    return dimensions.build_priority_dimension(
        silver.build_silver_incidents(distinct_priorities_df)
    )


def gold_fact_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact row per raw row, with surrogate keys for date, product, category and team."""
    incidents_df = silver_incidents(spark, data_dir)
    return facts.build_incident_fact(
        incidents_df, dimensions.build_member_dimensions(incidents_df)
    )


def gold_fact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate KPI volume, violations and mean duration by day, product, category and priority."""
    incidents_df = silver_incidents(spark, data_dir)
    member_dims = dimensions.build_member_dimensions(
        incidents_df, [dimensions.PRODUCT, dimensions.CATEGORY]
    )
    return facts.daily_fact(incidents_df, member_dims)


def gold_integrity_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan fact rows per dimension and whether they block publishing."""
    key_columns = (
        *facts.DAILY_GRAIN,
        "grupo_designado",
        "prioridade_desc",
        "sla_segundos",
    )
    incidents_df = materialize(silver_incidents(spark, data_dir).select(*key_columns))
    dims = dimensions.build_dimensions(incidents_df)
    return gold.check_star_schema(facts.with_dimension_keys(incidents_df, dims), dims)


def gold_datamart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and summarize the star schema, with the orphan count if the integrity check fails."""
    silver_layer = silver.SilverLayer(scratch_layer(spark, "silver"))
    incidents_df = silver_layer.store_incidents(
        repartition_if_small(read_history(spark, data_dir))
    )
    gold_layer = scratch_layer(spark, "gold")
    try:
        gold.build_gold(gold_layer, incidents_df)
        orphan_count = 0
    except IntegrityError as error:
        # The product dimension is built from the same rows, so no row is an orphan on both keys.
        orphan_count = sum(error.orphans.values())
    orphan_rows = when(col("table_name") == gold.FACT_TABLE, orphan_count).cast(
        "bigint"
    )
    return inventory(gold_layer, gold.GOLD_TABLES).select(
        "table_name", "written", "row_count", orphan_rows.alias("orphan_rows")
    )


def config_item_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sorted, consecutive surrogate keys and row counts for all configuration items."""
    return dimensions.build_config_item_keys(read_history(spark, data_dir))


def lakehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the uploaded spreadsheet rows through every layer and summarize each table.

    A failed integrity check is reported as an unwritten daily fact. Any other error is raised.
    """
    lakehouse = Lakehouse(spark, LakehouseConfig(scratch_storage(spark)))
    report = lakehouse.run(
        {
            "sheets": repartition_if_small(
                read_table(spark, data_dir, "incident_sheet_rows")
            )
        }
    )
    if not isinstance(report.error, IntegrityError):
        report.raise_for_failure()
    return lakehouse.inventory()


def lakehouse_rerun_after_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, then load the updates in a run that stops after bronze and is restarted."""
    config = LakehouseConfig(scratch_storage(spark), quarantine=True)
    history = {"history": repartition_if_small(read_history(spark, data_dir))}
    Lakehouse(spark, config).run(history).raise_for_failure()

    config = replace(config, calendar=EXTENDED_HISTORY)
    updates = {"updates": read_updates(spark, data_dir)}
    Lakehouse(spark, config).run(
        updates, ["setup", "landing", "bronze"]
    ).raise_for_failure()
    restarted = Lakehouse(spark, config)
    restarted.run(updates).raise_for_failure()
    return restarted.inventory().drop("written")


def layer_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """In each storage mode, write the history, overwrite it with a narrow KPI table and profile it."""
    history_df = read_history(spark, data_dir)
    kpi_df = history_df.filter(col("entrou_kpi") == YES).select(
        col("numero").alias("numero_incidente"), "produto", "aberto"
    )

    def overwrite_and_profile(layer: Layer) -> DataFrame:
        layer.replace("incidentes", history_df)
        stored_df = layer.replace("incidentes", kpi_df)
        counts_df = stored_df.agg(
            count("*").alias("row_count"),
            *[count(c).alias(c) for c in stored_df.columns]
        )
        column_stats = explode_rows(
            {
                "storage_mode": layer.storage.mode,
                "column_position": position,
                "column_name": name,
                "row_count": col("row_count"),
                "filled_rows": col(name),
            }
            for position, name in enumerate(stored_df.columns, start=1)
        )
        return materialize(counts_df.select(column_stats))

    with managed_trial_layer(spark, "silver") as managed_layer:
        layers = [managed_layer, scratch_layer(spark, "silver")]
        return union_all(map_concurrently(spark, overwrite_and_profile, layers))


def silver_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into the stored history and return the current row for each incident."""
    columns = [
        "prioridade_num",
        "produto",
        "categoria",
        "grupo_designado",
        "dt_aberto",
        "dt_resolvido",
        "dt_encerrado",
        "duracao_segundos",
        "status",
        "entrou_kpi_flag_fonte",
        "kpi_violado_fonte",
        "canal",
    ]
    current_incidents = CurrentIncidents(
        scratch_layer(spark, "silver"), columns=columns
    )
    current_incidents.load(read_history(spark, data_dir))
    current_incidents.merge(read_updates(spark, data_dir))
    return current_incidents.read().drop("landed_at")


def dimension_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the member dimensions with the updates, preserving existing surrogate keys."""
    updates_df = silver.build_silver_incidents(read_updates(spark, data_dir))
    layer = scratch_layer(spark, "gold")
    initial_dims = layer.replace_all(
        dimensions.build_member_dimensions(silver_incidents(spark, data_dir))
    )
    updated_dims = layer.replace_all(
        dimensions.extend_member_dimensions(initial_dims, updates_df)
    )
    old_keys_df = (
        dimensions.union_member_dimensions(initial_dims)
        .drop("member")
        .withColumn("is_new", lit(False))
    )
    members_df = lookup_join(
        dimensions.union_member_dimensions(updated_dims),
        old_keys_df,
        ["dimension", "member_sk"],
    )
    return members_df.fillna(True, ["is_new"])


def daily_fact_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily aggregate after merging late-arriving and corrected incidents."""
    aggregate = DailyAggregate(scratch_layer(spark, "gold"))
    aggregate.load(read_history(spark, data_dir))
    aggregate.refresh(read_updates(spark, data_dir))
    return aggregate.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current-incident fact after merging the updates and adding a calendar month."""
    star_schema = IncrementalStarSchema(scratch_layer(spark, "gold"))
    star_schema.load(read_history(spark, data_dir), HISTORY)
    star_schema.refresh(read_updates(spark, data_dir), EXTENDED_HISTORY)
    return star_schema.fact()


def series_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product series rows upserted by applying updates and adding a calendar month."""
    series = IncrementalSeries(scratch_layer(spark, "silver"), ["produto"])
    series.add(silver_incidents(spark, data_dir), HISTORY, batch=1)
    updates_df = silver.build_silver_incidents(read_updates(spark, data_dir))
    return series.add(updates_df, EXTENDED_HISTORY, batch=2)


def incident_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each incident's status, team, priority and product."""
    return build_change_history(
        read_deliveries(spark, data_dir), tie_break=ARCHIVE_TIE_BREAK
    )
