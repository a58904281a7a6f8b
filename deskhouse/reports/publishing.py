"""Write the reports to the gold layer, for dashboards that can only read tables."""

from pyspark.sql import DataFrame

from deskhouse.config import LakehouseConfig
from deskhouse.plans.gold import DAILY_FACT_TABLE, read_dimensions
from deskhouse.plans.silver import with_typed_columns
from deskhouse.reports import dashboard, noise, outages, trends, workload
from deskhouse.storage.catalog import Layer


def publish_reports(
    gold: Layer, raw_df: DataFrame, silver_df: DataFrame, config: LakehouseConfig
) -> None:
    """Overwrite the ``report_*`` tables. Reports on the latest incident state need ``raw_df``."""
    calendar = config.calendar
    stable_period = config.stable_period
    deliveries_df = with_typed_columns(raw_df, config.rules)
    reports = {
        "kpi_rollup": dashboard.build_kpi_rollup(
            gold.read(DAILY_FACT_TABLE), read_dimensions(gold)
        ),
        "breach_ranking": dashboard.rank_sla_breaches(silver_df),
        "duration_percentiles": dashboard.compute_duration_percentiles(silver_df),
        "priority_trend": trends.compute_weekly_priority_trend(
            silver_df, calendar=calendar
        ),
        "spike_days": trends.detect_spike_days(silver_df, stable_period),
        "regime_changes": trends.regime_changes(silver_df, calendar),
        "daily_noise": noise.compute_daily_noise(silver_df, calendar),
        "noisiest_items": noise.rank_noisiest_items(silver_df),
        "weekly_rhythm": workload.compute_hour_of_week_load(silver_df, stable_period),
        "daily_backlog": workload.compute_daily_backlog(deliveries_df, calendar),
        "outages": outages.find_outage_clusters(deliveries_df),
    }
    gold.replace_all({f"report_{name}": df for name, df in reports.items()})
