"""Report queries over the archived history."""

from pyspark.sql import DataFrame, SparkSession

from deskhouse.plans import dimensions
from deskhouse.plans.facts import daily_fact
from deskhouse.plans.silver import with_typed_columns
from deskhouse.quality.exploration import DIMENSION_CANDIDATES
from deskhouse.reports import dashboard, estimates, noise, outages, trends, workload
from deskhouse.sources.archive import ARCHIVE_TIE_BREAK, read_deliveries, read_history


def dashboard_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up KPI volume and violations by year, quarter and month from the star schema."""
    silver_df = _read_typed_history(spark, data_dir)
    member_dims = dimensions.build_member_dimensions(
        silver_df, [dimensions.PRODUCT, dimensions.CATEGORY]
    )
    all_dims = {
        dimensions.DATE_TABLE: dimensions.build_date_dimension(spark),
        **member_dims,
    }
    return dashboard.build_kpi_rollup(daily_fact(silver_df, all_dims), all_dims)


def breach_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products, categories and teams by SLA breach count."""
    return dashboard.rank_sla_breaches(_read_typed_history(spark, data_dir))


def resolution_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles per product and priority."""
    return dashboard.compute_duration_percentiles(_read_typed_history(spark, data_dir))


def calendar_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and KPI volume for every calendar day in the history."""
    return trends.build_volume_calendar(_read_typed_history(spark, data_dir))


def critical_priority_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly priority 2 and 3 KPI volume per product with the previous four weeks."""
    return trends.compute_weekly_priority_trend(_read_typed_history(spark, data_dir))


def volume_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a product's KPI volume spiked above its recent baseline."""
    return trends.detect_spike_days(_read_typed_history(spark, data_dir))


def regime_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in daily volume, used to choose a stable training period."""
    return trends.regime_changes(_read_typed_history(spark, data_dir))


def monitoring_noise_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count self-resolving monitoring alerts per day, along with total and KPI volume."""
    return noise.compute_daily_noise(_read_typed_history(spark, data_dir))


def noisy_config_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 configuration items by self-resolving alert count."""
    return noise.rank_noisiest_items(_read_typed_history(spark, data_dir))


def weekday_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's KPI incidents by weekday and hour in the stable period."""
    return workload.compute_hour_of_week_load(_read_typed_history(spark, data_dir))


def team_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reassignments between each pair of teams, an indicator of misrouted incidents."""
    return workload.count_reassignments(
        read_deliveries(spark, data_dir), ARCHIVE_TIE_BREAK
    )


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's daily backlog of open and overdue incidents."""
    return workload.compute_daily_backlog(_read_typed_history(spark, data_dir))


def config_item_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident with counts of recent incidents on the same configuration item."""
    return outages.compute_recent_item_history(_read_typed_history(spark, data_dir))


def incident_root_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each incident's root, flagging missing parents and cycles."""
    return outages.resolve_incident_roots(_read_typed_history(spark, data_dir))


def outage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incidents into outages by parent links and time proximity."""
    return outages.find_outage_clusters(_read_typed_history(spark, data_dir))


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct counts of the incident key and the dimension columns."""
    columns = ["numero", *DIMENSION_CANDIDATES]
    return estimates.estimate_monthly_cardinalities(
        read_history(spark, data_dir), columns
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 durations per team and overall."""
    return estimates.estimate_duration_quantiles(_read_typed_history(spark, data_dir))


def approx_rolling_affected_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7- and 14-day distinct counts of items with incidents per product."""
    return estimates.estimate_rolling_affected_items(
        _read_typed_history(spark, data_dir)
    )


def approx_heavy_config_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which configuration items account for at least one percent of incidents."""
    return estimates.find_heavy_hitters(
        read_history(spark, data_dir), "item_configuracao"
    )


def _read_typed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_typed_columns(read_history(spark, data_dir))
