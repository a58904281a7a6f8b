"""Graph operators whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized, which truncates lineage and tolerates executor loss. High-degree
nodes are pre-aggregated before each shuffle and split by the skew handling of `lookup_join`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from deskhouse.operators.frames import union_all
from deskhouse.operators.joins import lookup_join, null_safe_semi_join
from deskhouse.storage.scratch import materialize

Store = Callable[[DataFrame], DataFrame]


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow ``node -> parent`` edges, at most one per node, to find each node's root.

    Returns each ``node`` with its ``end``, the first ancestor with no outgoing edge, and its
    ``depth``. Both are null if the path leads into a cycle.
    """
    edges = materialize(edges.select("node", "parent"))
    # Paths only pass through internal (parent) nodes, usually a small fraction of the graph.
    parents = edges.select(col("parent").alias("node")).distinct()
    internal_paths = _run_pointer_jumping(
        materialize(_init_paths(null_safe_semi_join(edges, parents, ["node"])))
    )
    paths = _extend_paths(_init_paths(edges), internal_paths)
    return paths.select(
        "node",
        when(col("done"), col("reached")).alias("end"),
        when(col("done"), col("depth")).alias("depth"),
    )


def _init_paths(edges: DataFrame) -> DataFrame:
    return edges.select(
        "node",
        col("parent").alias("reached"),
        lit(1).cast("bigint").alias("depth"),
        lit(False).alias("done"),
    )


def _run_pointer_jumping(paths: DataFrame) -> DataFrame:
    """Double the length of unresolved paths until an iteration resolves none of them.

    Depths are contiguous: if no path reaches a root within the doubled length, no longer path does
    either, so all remaining paths lead into a cycle.
    """
    resolved: list[DataFrame] = []
    while True:
        extended = materialize(_extend_paths(paths, union_all([paths, *resolved])))
        newly_resolved = extended.filter("done")
        if newly_resolved.isEmpty():
            return union_all([extended, *resolved])
        resolved.append(newly_resolved)
        paths = extended.filter("NOT done")


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path by the known path from its endpoint, or mark it done if there is none."""
    extensions = known_paths.select(
        col("node").alias("reached"), struct("reached", "depth", "done").alias("onward")
    )
    return lookup_join(paths, extensions, "reached").select(
        "node",
        coalesce("onward.reached", "reached").alias("reached"),
        (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
        coalesce("onward.done", lit(True)).alias("done"),
    )


def connected_components(edges: DataFrame, store: Store = materialize) -> DataFrame:
    """Label each node of the undirected ``(a, b)`` edges with a ``component``, a member node's id.

    Each iteration contracts every node into a nearby leader, chosen by a reseeded hash order, and
    continues on the graph of leaders. That graph is expected to shrink by a constant factor, so the
    total cost is a small multiple of the first iteration. Self-loops are ignored.
    """
    leader_mappings: list[DataFrame] = []
    edges = store(_deduplicate_edges(edges))
    while not edges.isEmpty():
        leaders = _pick_leaders(edges, len(leader_mappings), store)
        leader_mappings.append(leaders)
        contracted = _relabel(_relabel(edges, "a", leaders), "b", leaders)
        edges = store(_deduplicate_edges(contracted))

    components = (
        leader_mappings.pop() if leader_mappings else edges.toDF("node", "leader")
    )
    for mapping in reversed(leader_mappings):
        components = _relabel(mapping, "leader", components)
    return store(components.select("node", col("leader").alias("component")))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _pick_leaders(edges: DataFrame, seed: int, store: Store) -> DataFrame:
    """Map each node to its lowest-hash neighbour or that neighbour's pick, whichever hashes lower.

    The second hop lets a whole star, including its hub, converge on one leader in one iteration.
    """

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    adjacency = edges.toDF("node", "neighbour").unionByName(
        edges.toDF("neighbour", "node")
    )
    first_hop = store(
        adjacency.groupBy("node").agg(
            min_by("neighbour", hash_node("neighbour")).alias("first")
        )
    )
    leader = when(hash_node("first") < hash_node("second"), col("first")).otherwise(
        col("second")
    )
    candidates = lookup_join(first_hop, first_hop.toDF("first", "second"), "first")
    return candidates.select("node", leader.alias("leader"))


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in a column with its leader, leaving unmatched nodes unchanged."""
    labelled = lookup_join(df, leaders.toDF(column, "_leader"), column)
    return labelled.withColumn(column, coalesce("_leader", column)).select(*df.columns)
