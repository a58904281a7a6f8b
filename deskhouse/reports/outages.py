"""Incident correlation: recurring faults, parent-child hierarchies and outage clusters.

All reports take deliveries from `with_typed_columns` and use the latest record for each incident.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from deskhouse.domain import BURST_GAP_SECONDS
from deskhouse.functions.rules import counts_for_kpi
from deskhouse.functions.times import SECONDS_PER_DAY
from deskhouse.operators.frames import union_all
from deskhouse.operators.graph import connected_components, find_roots
from deskhouse.operators.joins import lookup_join
from deskhouse.operators.sessions import with_event_session
from deskhouse.operators.trailing import TrailingCount, with_trailing_counts
from deskhouse.plans.silver import get_latest_incidents
from deskhouse.storage.scratch import materialize

_ITEM = "item_configuracao"


def compute_recent_item_history(deliveries_df: DataFrame) -> DataFrame:
    """For each incident, count incidents on the same item in the prior 24 hours and 7 days."""
    latest_df = get_latest_incidents(
        deliveries_df, [_ITEM, "dt_aberto", counts_for_kpi()]
    )
    incidents_df = materialize(latest_df.dropna(subset=[_ITEM, "dt_aberto"]))
    trailing_counts = {
        "prior_24h": TrailingCount(SECONDS_PER_DAY, lit(True)),
        "prior_7d": TrailingCount(7 * SECONDS_PER_DAY, lit(True)),
        "prior_kpi_7d": TrailingCount(7 * SECONDS_PER_DAY, counts_for_kpi()),
    }
    return with_trailing_counts(
        incidents_df, _ITEM, "dt_aberto", trailing_counts
    ).select("numero", _ITEM, "dt_aberto", "seconds_since_previous", *trailing_counts)


def resolve_incident_roots(deliveries_df: DataFrame) -> DataFrame:
    """Resolve each incident's root, depth and tree size, flagging cycles and missing parents."""
    incidents_df = materialize(get_latest_incidents(deliveries_df, ["incidente_pai"]))
    has_parent = col("incidente_pai").isNotNull()
    paths_df = find_roots(incidents_df.filter(has_parent).toDF("node", "parent"))
    paths_df = materialize(paths_df.withColumnRenamed("node", "numero"))

    descendant_counts_df = paths_df.groupBy(col("end").alias("numero")).agg(
        count("*").alias("descendants")
    )
    roots_df = lookup_join(
        incidents_df.filter(~has_parent), descendant_counts_df, "numero"
    ).select(
        "numero",
        lit("root").alias("outcome"),
        col("numero").alias("root_numero"),
        lit(0).alias("depth"),
        (1 + coalesce("descendants", lit(0))).alias("family_size"),
    )
    tree_sizes_df = materialize(
        roots_df.filter(col("family_size") > 1).select(
            col("numero").alias("end"), "family_size"
        )
    )
    has_root = col("family_size").isNotNull()
    outcome = (
        when(has_root, "child").when(col("end").isNull(), "cycle").otherwise("dangling")
    )
    non_roots_df = lookup_join(paths_df, tree_sizes_df, "end").select(
        "numero",
        outcome.alias("outcome"),
        when(has_root, col("end")).alias("root_numero"),
        when(has_root, col("depth").cast("int")).alias("depth"),
        "family_size",
    )
    return union_all([roots_df, non_roots_df])


def find_outage_clusters(
    deliveries_df: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Find clusters of two or more incidents linked by parent or by time proximity on one item.

    Sessionization handles time proximity without a self-join. Connected components then only needs
    the parent links between sessions, and cluster metrics are aggregated from session totals.
    """
    latest_df = get_latest_incidents(
        deliveries_df, ["incidente_pai", _ITEM, "dt_aberto", counts_for_kpi()]
    )
    incidents_df = materialize(
        with_event_session(
            materialize(latest_df), _ITEM, "dt_aberto", gap_seconds, label="numero"
        )
    )
    components_df = connected_components(_build_session_edges(incidents_df))
    sessions_df = incidents_df.groupBy(col("session").alias("node"), _ITEM).agg(
        F.min("numero").alias("least_number"),
        count("*").alias("incident_count"),
        count_if(counts_for_kpi()).alias("kpi_count"),
        F.min("dt_aberto").alias("first_opened"),
        F.max("dt_aberto").alias("last_opened"),
    )
    return (
        lookup_join(sessions_df, components_df, "node")
        .filter((col("incident_count") > 1) | col("component").isNotNull())
        .groupBy(coalesce("component", "node").alias("cluster"))
        .agg(
            F.min("least_number").alias("cluster_id"),
            F.sum("incident_count").alias("incident_count"),
            count_distinct(_ITEM).alias("item_count"),
            F.sum("kpi_count").alias("kpi_count"),
            F.min("first_opened").alias("first_opened"),
            F.max("last_opened").alias("last_opened"),
        )
        .drop("cluster")
    )


def _build_session_edges(incidents_df: DataFrame) -> DataFrame:
    """Build edges from each child incident's session to its parent's session."""
    children_df = (
        incidents_df.select("incidente_pai", col("session").alias("a"))
        .dropna()
        .distinct()
    )
    parents_df = incidents_df.select(
        col("numero").alias("incidente_pai"), col("session").alias("b")
    )
    return lookup_join(children_df, parents_df, "incidente_pai", "inner").select(
        "a", "b"
    )
