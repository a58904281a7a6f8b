"""Exact prefix filtering to find missing edges between known components.

With shingles sorted by ascending frequency, two sets with enough overlap must share a shingle in
their prefixes (Xiao, Wang, Lin and Yu, 2008). Boilerplate sorts last, so documents that share only
boilerplate are not paired. Nodes in the same component are never paired.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, greatest, least, row_number

from deskhouse.llm.tables import salted_join, store


def find_cross_component_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return candidates ``a``, ``b`` covering all cross-component pairs that meet the threshold.

    ``members`` is a materialized DataFrame of ``node``, ``component`` and distinct ``shingles``.
    """

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return (100 + percent) * overlap >= percent * total_size

    size, suffix_len = col("size"), col("rest")
    other_size = col("other_size")
    other_suffix_len = col("other_rest")
    is_candidate = (other_size <= size) & meets_threshold(
        least(suffix_len, other_suffix_len), size + other_size
    )

    # The larger set of a pair is the probe side. The smaller set is indexed by a shorter prefix.
    probes = store(_rank_shingles(members).filter(100 * suffix_len >= percent * size))
    index = probes.filter(meets_threshold(suffix_len, 2 * size)).select(
        "shingle",
        *[col(name).alias(f"other_{name}") for name in probes.drop("shingle").columns],
    )
    # Prune probes against each component's best-case bounds before joining individual members.
    component_bounds = store(
        index.groupBy("shingle", "other_component").agg(
            F.min(other_size).alias("other_size"),
            F.max(other_suffix_len).alias("other_rest"),
        )
    )
    filtered_probes = store(
        probes.join(component_bounds, "shingle")
        .filter((col("component") != col("other_component")) & is_candidate)
        .drop("other_size", "other_rest")
    )
    candidates = filtered_probes.join(index, ["shingle", "other_component"]).filter(
        is_candidate
    )
    node_cols = "node", "other_node"
    return candidates.select(
        least(*node_cols).alias("a"), greatest(*node_cols).alias("b")
    ).distinct()


def _rank_shingles(members: DataFrame) -> DataFrame:
    """Return each node's shared shingles with ``rest``, the length of the suffix starting at each."""
    exploded = members.select(
        "node",
        "component",
        F.size("shingles").cast("bigint").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_counts = store(exploded.groupBy("shingle").count().filter(col("count") > 1))
    frequency_window = Window.partitionBy("node").orderBy(
        desc("count"), desc("shingle")
    )
    return (
        salted_join(
            exploded, shingle_counts, "shingle", spread_by="node", counts=shingle_counts
        )
        .withColumn("rest", row_number().over(frequency_window).cast("bigint"))
        .drop("count")
    )
