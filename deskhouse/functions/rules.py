"""Business rule expressions. Flags follow SQL three-valued logic for null inputs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds, when

from deskhouse.domain import OPENED_BY_MONITORING, STATUS_NO_INTERVENTION, ServiceRules
from deskhouse.functions.times import SECONDS_PER_HOUR


def sla_seconds(priority: Column, rules: ServiceRules) -> Column:
    """Return the SLA duration in seconds, or null if the priority has no SLA."""
    seconds = lit(None).cast("int")
    for level, hours in rules.sla_hours.items():
        seconds = when(priority == level, hours * SECONDS_PER_HOUR).otherwise(seconds)
    return seconds


def due_at() -> Column:
    """Return a silver row's SLA deadline, or null if its opening time or SLA is missing."""
    return timestamp_seconds(unix_seconds("dt_aberto") + col("sla_segundos"))


def is_kpi_eligible(
    priority: Column, has_parent: Column, status: Column, rules: ServiceRules
) -> Column:
    """Check KPI eligibility: a KPI priority, no parent incident, and manual intervention."""
    return (
        priority.isin(*rules.kpi_priorities)
        & ~has_parent
        & (status != STATUS_NO_INTERVENTION)
    )


def is_monitoring_alert() -> Column:
    return col("aberto_por") == OPENED_BY_MONITORING


def has_no_intervention() -> Column:
    return col("status") == STATUS_NO_INTERVENTION


def is_noise() -> Column:
    """Check whether the row is a monitoring alert that cleared without manual intervention."""
    return is_monitoring_alert() & has_no_intervention()


def counts_for_kpi() -> Column:
    """Return a silver row's source KPI flag, which takes precedence over `is_kpi_eligible`."""
    return col("entrou_kpi_flag_fonte")
