"""Cluster near-duplicate documents by shingle similarity, avoiding all-pairs joins within buckets.

1. Sketch each text and collapse texts with identical shingle sets into one node.
2. Assign nodes to LSH buckets by register band, and pair each node with its bucket's leader.
3. Filter candidate pairs by estimated similarity, then verify them on the full shingle sets.
4. Skip buckets whose members are now in one component. Run an exact prefix filter on the members
   of the remaining buckets, and filter and verify the resulting pairs in the same way.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
)

from deskhouse.llm.batches import add_columns, text_or_empty
from deskhouse.llm.near_dedup.prefix_filter import find_cross_component_pairs
from deskhouse.llm.near_dedup.setsketch import REGISTER_TYPE, JointEstimate, SetSketch
from deskhouse.llm.tables import (
    document_key,
    join_by_document,
    pack_documents,
    salted_join,
    store,
)
from deskhouse.llm.words import build_shingle_sets
from deskhouse.operators.graph import connected_components

_MAX_MISS_PROBABILITY = 1e-4
# Sketching uses about a dozen arrays with one entry per word. At this size they fit in CPU cache.
_BLOCK_BYTES = 256 * 1024


@dataclass(frozen=True)
class NearDuplicates:
    """Match documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle
    width forms a single shingle. Null texts and texts without words never match. Texts are never
    truncated, and shingles are compared by 64-bit hash. Empty input produces empty output.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch: SetSketch = SetSketch()

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be a percentage"
            )
        if self.sketch.miss_probability(self.percent / 100) > _MAX_MISS_PROBABILITY:
            raise ValueError(
                "the sketch would miss links: give it more or shorter bands"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's lowest id).

        Rows with null or duplicate ids are preserved. ``component_id`` is null only if every id in
        the group is null, and rows are not grouped just for sharing an id. Other columns are ignored.
        """
        return self._first_of_group(docs).select(
            "doc.doc_id", "n_shingles", col("first.doc_id").alias("component_id")
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate, keeping the row with the lowest id in each group, with all its columns.

        Ties are broken by the lowest text hash. If both id and text match, an arbitrary row is kept.
        """
        canonical_counts = (
            self._first_of_group(docs).filter("doc = first").groupBy("doc").count()
        )
        canonical_keys = store(canonical_counts)
        result = join_by_document(
            pack_documents(docs), canonical_keys.filter("count = 1"), "left_semi"
        )
        duplicate_keys = canonical_keys.filter("count > 1")
        if not duplicate_keys.isEmpty():
            deduplicated = (
                pack_documents(docs)
                .dropDuplicates(["doc"])
                .join(duplicate_keys, "doc", "left_semi")
            )
            result = result.unionByName(deduplicated)
        return result.select("row.*")

    def _first_of_group(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc``, ``n_shingles`` and ``first`` (its group's canonical document)."""
        sketches = store(self._sketched(docs, document_key()))
        nodes = store(
            sketches.filter("n_shingles > 0")
            .groupBy("set_digest")
            .agg(
                F.min(struct("doc", "n_shingles", "registers")).alias("one"), count("*")
            )
            .toDF("set_digest", "one", "count")
            .select(
                monotonically_increasing_id().alias("node"),
                "set_digest",
                "count",
                "one.*",
            )
        )
        components = store(
            nodes.drop("registers").join(self._components(docs, nodes), "node", "left")
        )
        grouped = components.filter("component IS NOT NULL")
        isolated = components.filter("component IS NULL")
        min_doc = F.min("doc").alias("first")
        canonical = store(
            grouped.groupBy("component").agg(min_doc, count("*").alias("count"))
        )
        with_canonical = salted_join(
            grouped, canonical.drop("count"), "component", "node", counts=canonical
        )
        exact_duplicates = isolated.filter("count > 1").withColumn("first", col("doc"))
        lookup = store(
            with_canonical.unionByName(exact_duplicates).select(
                "set_digest", "count", "first"
            )
        )
        labelled = salted_join(
            sketches, lookup, "set_digest", "doc", "left", counts=lookup
        )
        return labelled.select(
            "doc", "n_shingles", coalesce("first", "doc").alias("first")
        )

    def _components(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that shares an LSH bucket."""
        memberships, buckets = self._shared_buckets(nodes)
        candidate_nodes = nodes.select("node", "doc").join(
            memberships.select("node").distinct(), "node"
        )
        shingle_sets = store(self._full_sets(docs, candidate_nodes))

        non_leaders = salted_join(
            memberships, buckets, "bucket", "node", counts=buckets
        ).filter("node != leader")
        leader_pairs = store(
            non_leaders.select(
                col("node").alias("a"), col("leader").alias("b")
            ).distinct()
        )
        initial_labels = shingle_sets.select("node", col("node").alias("component"))
        labels = _merge_components(
            initial_labels, self._links(leader_pairs, shingle_sets)
        )

        unresolved = store(
            shingle_sets.join(
                _find_unresolved_members(memberships, buckets, labels), "node"
            )
        )
        cross_pairs = store(find_cross_component_pairs(unresolved, self.percent))
        return _merge_components(
            labels, _to_component_edges(self._links(cross_pairs, unresolved), labels)
        )

    def _sketched(
        self, texts: DataFrame, key: Column, keep_shingles: bool = False
    ) -> DataFrame:
        """Return the key, ``n_shingles``, ``registers`` and either ``shingles`` or ``set_digest``."""
        sketch, width = self.sketch, self.shingle_words

        def encode_shingles(shingles: np.ndarray) -> np.ndarray | bytes:
            return (
                shingles.view(np.int64)
                if keep_shingles
                else xxhash.xxh3_128_digest(shingles)
            )

        def sketch_block(block: pa.Array) -> list[list]:
            shingle_sets = build_shingle_sets(block, width)
            registers = [row.tobytes() for row in sketch.registers(shingle_sets)]
            return [
                list(map(len, shingle_sets)),
                registers,
                list(map(encode_shingles, shingle_sets)),
            ]

        set_field = "shingles array<bigint>" if keep_shingles else "set_digest binary"
        schema = f"n_shingles bigint, registers binary, {set_field}"
        return add_columns(
            texts, text_or_empty(), schema, lambda: sketch_block, [key], _BLOCK_BYTES
        )

    def _full_sets(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Recompute ``shingles`` for the given nodes, as they are too large to store for all nodes."""
        texts = join_by_document(docs.select(document_key(), "text"), nodes).drop("doc")
        return self._sketched(
            texts.dropDuplicates(["node"]), col("node"), keep_shingles=True
        )

    def _shared_buckets(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the memberships of multi-node buckets, and each bucket's ``count`` and ``leader``.

        The leader is the member with the largest total bucket size. Among many variants of one text,
        this is the least edited one, which matches most of the others and leads most of their buckets.
        """
        band = explode(sequence(lit(0), lit(self.sketch.bands - 1))).alias("band")
        bucket = self.sketch.bucket(col("registers"), col("band")).alias("bucket")
        node_buckets = nodes.select("node", "registers", band).select("node", bucket)
        bucket_sizes = store(node_buckets.groupBy("bucket").count().filter("count > 1"))
        memberships = store(
            salted_join(
                node_buckets, bucket_sizes, "bucket", "node", counts=bucket_sizes
            ).select(
                "bucket",
                "node",
                col("count").alias("bucket_size"),
                F.sum("count").over(Window.partitionBy("node")).alias("mates"),
            )
        )
        leader = F.max(struct("mates", "node"))["node"].alias("leader")
        return memberships, store(
            memberships.groupBy("bucket").agg(leader, count("*").alias("count"))
        )

    def _links(self, pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Filter materialized candidate pairs by estimated and then exact Jaccard similarity."""
        threshold = self.percent / 100

        def screen_pairs(batch: pa.StructArray) -> list[np.ndarray]:
            sides = batch.flatten()
            registers = [
                b"".join(side.field("registers").to_pylist()) for side in sides
            ]
            matrices = [
                np.frombuffer(r, REGISTER_TYPE).reshape(len(batch), -1)
                for r in registers
            ]
            sizes = [side.field("n_shingles").to_numpy() for side in sides]
            return [JointEstimate(*matrices, *sizes).may_reach(threshold)]

        sketches = _join_pair_values(
            pairs, shingle_sets.select("node", struct("n_shingles", "registers"))
        )
        sketch_pair = struct("of_a", "of_b")
        screened = add_columns(
            sketches,
            sketch_pair,
            "is_plausible boolean",
            lambda: screen_pairs,
            ["a", "b"],
        )
        candidates = store(screened.filter("is_plausible").select("a", "b"))

        overlap = size(array_intersect("of_a", "of_b")).cast("bigint")
        total_size = size("of_a").cast("bigint") + size("of_b")
        is_match = (100 + self.percent) * overlap >= self.percent * total_size
        with_shingles = _join_pair_values(
            candidates, shingle_sets.select("node", "shingles")
        )
        return store(with_shingles.filter(is_match).select("a", "b"))


def _join_pair_values(pairs: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join node values onto pairs as ``of_a`` and ``of_b``. Both inputs should be materialized."""
    joined = pairs
    for join_key, salt_col in ("a", "b"), ("b", "a"):
        counts = pairs.groupBy(join_key).count()
        joined = salted_join(
            joined,
            node_values.toDF(join_key, f"of_{join_key}"),
            join_key,
            salt_col,
            counts=counts,
        )
    return joined


def _to_component_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return _join_pair_values(edges, labels).select("of_a", "of_b").toDF("a", "b")


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components ``a`` and ``b`` of each edge and return each node's new ``component``."""
    mapping = connected_components(edges, store).toDF("component", "union")
    relabelled = salted_join(labels, mapping, "component", "node", "left")
    return store(
        relabelled.select("node", coalesce("union", "component").alias("component"))
    )


def _find_unresolved_members(
    memberships: DataFrame, buckets: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the labelled members of buckets that span multiple components.

    Two-node buckets are skipped because their only pair has already been checked.
    """
    labelled = store(
        memberships.filter("bucket_size > 2")
        .select("bucket", "node")
        .join(labels, "node")
    )
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed_buckets = store(
        labelled.groupBy("bucket").agg(is_mixed).filter("is_mixed").select("bucket")
    )
    members = salted_join(labelled, mixed_buckets, "bucket", "node", counts=buckets)
    return members.select("node", "component").distinct()
