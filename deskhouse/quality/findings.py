"""Track data quality findings to report to the source system, and whether they have been fixed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    when,
)

from deskhouse.domain import STANDARD_RULES, ServiceRules
from deskhouse.functions.rules import counts_for_kpi
from deskhouse.functions.times import month_label
from deskhouse.operators.joins import lookup_join
from deskhouse.operators.latest import latest_per_key
from deskhouse.plans.silver import with_typed_columns
from deskhouse.quality.exploration import opening_month, with_duration_check
from deskhouse.storage.catalog import Layer

REGISTER_TABLE = "source_findings"


def update_findings(
    layer: Layer,
    raw_df: DataFrame,
    rules: ServiceRules = STANDARD_RULES,
    tie_break: Sequence[str] = ("source_file",),
) -> DataFrame:
    """Validate each incident's latest delivery, then update and return the findings register.

    An active finding is ``open`` if it was recorded in the initial run and ``new`` if it appeared
    later. It becomes ``cleared`` once the check no longer fails. ``raw_df`` must contain all
    deliveries to date. The update is idempotent.
    """
    flagged = counts_for_kpi()
    eligible = col("entrou_kpi_flag_calculada")
    checks = {
        "flagged_not_eligible": flagged & ~eligible,
        "eligible_not_flagged": ~flagged & eligible,
        "duration_mismatch": col("is_mismatch"),
        "suspect_duration": col("duracao_suspeita"),
    }
    active_findings = array_compact(
        array(*[when(failed, name) for name, failed in checks.items()])
    )
    order_by = ["landed_at", *tie_break]
    checked_df = with_duration_check(with_typed_columns(raw_df, rules)).select(
        "numero",
        *order_by,
        "grupo_designado",
        opening_month(),
        active_findings.alias("holding")
    )
    latest_df = latest_per_key(checked_df, ["numero"], order_by)

    if layer.has(REGISTER_TABLE):
        original_findings = collect_list(
            when(col("is_original"), col("finding"))
        ).alias("original")
        by_incident = layer.read(REGISTER_TABLE).groupBy("numero")
        existing_df = by_incident.agg(
            collect_list("finding").alias("noted"), original_findings
        )
        latest_df = lookup_join(latest_df, existing_df, "numero")
    else:
        latest_df = latest_df.withColumns(
            dict.fromkeys(["noted", "original"], col("holding"))
        )

    finding = col("finding")
    is_original = array_contains(coalesce("original", array()), finding)
    state = when(~array_contains("holding", finding), "cleared").when(
        is_original, "open"
    )
    all_findings = explode(array_union("holding", coalesce("noted", array())))
    register_df = latest_df.withColumn("finding", all_findings).select(
        "numero",
        "finding",
        state.otherwise("new").alias("finding_state"),
        "source_file",
        "grupo_designado",
        month_label(col("ano_mes")).alias("ano_mes"),
        is_original.alias("is_original"),
    )
    return layer.replace(REGISTER_TABLE, register_df)
