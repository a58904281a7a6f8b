"""Shuffle a corpus of any size into training shards, in two passes over memory-sized buckets.

The first pass partitions the records into buckets by a seeded hash. The second applies a
Fisher-Yates shuffle to each bucket and writes it. Concatenated, the buckets form a uniformly random
permutation of the whole corpus, which is split into shards of equal row counts.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    first,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from deskhouse.llm.tables import store
from deskhouse.operators.ordering import with_running_totals

# Duplicates of a record are exploded in chunks, so that no single task generates them all.
_COPIES_PER_CHUNK = 1000
# Records are identified by their JSON, which by default would round timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class ExternalShuffle:
    """A deterministic shuffle whose order depends only on the records, seed and bucket size.

    A task retried after an executor loss therefore writes the same rows. A record is a whole row of
    any schema: null and empty values get no special handling, and a record larger than a bucket
    only makes its bucket larger. Duplicate rows are all kept and are bucketed independently.
    """

    shards: int = 16
    seed: int = 0
    bucket_bytes: int = 8 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.shards < 1 or self.bucket_bytes < 1 or self.seed < 0:
            raise ValueError(
                "shards and bucket_bytes must be positive, and the seed not negative"
            )

    def write(self, records: DataFrame, output_dir: str) -> DataFrame:
        """Write ``shard=N`` Parquet partitions to a new directory, and read them back.

        Adds ``shard`` and ``slot``, the row's consecutive 0-based index in its shard, replacing any
        columns of these names. Shard sizes differ by at most one row. Empty input writes no shards.
        """
        sharded = self.arrange(records)
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(output_dir)
        return records.sparkSession.read.schema(sharded.schema).parquet(output_dir)

    def arrange(self, records: DataFrame) -> DataFrame:
        """Assign each record its ``shard`` and ``slot`` without writing the shards."""
        hashed = _with_content_digest(records)
        digest_counts = store(hashed.groupBy("digest", "bytes").count())
        total_rows, total_bytes = digest_counts.agg(
            F.sum("count"), expr("sum(count * bytes)")
        ).first()
        n_buckets = max(1, math.ceil((total_bytes or 0) / self.bucket_bytes))
        bucket = pmod(xxhash64(lit(self.seed), "digest", "copy"), n_buckets).alias(
            "bucket"
        )

        bucket_sizes = store(_explode_copies(digest_counts).groupBy(bucket).count())
        running_totals = with_running_totals(
            bucket_sizes, {"rows": col("count")}, ["bucket"]
        )
        offsets = running_totals.select(
            "bucket", (col("running_rows") - col("count")).alias("start")
        )
        bucketed = _number_duplicates(hashed, digest_counts).select(
            bucket, "digest", "copy", "row"
        )
        shuffled = self._shuffle_buckets(bucketed, offsets)

        # Shard s begins at position ceil(s * n_rows / shards).
        n_rows = total_rows or 1
        shard = expr(f"position * {self.shards} div {n_rows}")
        shard_start = call_function(
            "div", shard * n_rows + self.shards - 1, lit(self.shards)
        )
        row_with_slot = col("row").withField("slot", col("position") - shard_start)
        return shuffled.select(
            row_with_slot.withField("shard", shard.cast("int")).alias("row")
        ).select("row.*")

    def _shuffle_buckets(self, bucketed: DataFrame, offsets: DataFrame) -> DataFrame:
        """Shuffle within each bucket and return each ``row`` with its global ``position``."""
        seed = self.seed

        def shuffle_bucket(bucket: pa.Table, offset: pa.Table) -> pa.Table:
            # Input order is nondeterministic, so sort first. NumPy's shuffle is Fisher-Yates.
            sort_keys = [("digest", "ascending"), ("copy", "ascending")]
            order = np.array(pc.sort_indices(bucket, sort_keys))
            np.random.default_rng([seed, offset["bucket"][0].as_py()]).shuffle(order)
            positions = offset["start"][0].as_py() + np.arange(len(order))
            return (
                bucket.select(["row"])
                .take(order)
                .append_column("position", [positions])
            )

        schema = StructType([bucketed.schema["row"]]).add("position", LongType())
        buckets = bucketed.groupBy("bucket").cogroup(offsets.groupBy("bucket"))
        return buckets.applyInArrow(shuffle_bucket, schema)


def _with_content_digest(records: DataFrame) -> DataFrame:
    """Pack each record into ``row``, and add its content ``digest`` and size in ``bytes``."""
    content = to_json("row", _LOSSLESS_JSON_OPTIONS)
    return records.select(struct("*").alias("row")).select(
        "row",
        unhex(sha2(content, 256)).alias("digest"),
        octet_length(content).alias("bytes"),
    )


def _number_duplicates(hashed: DataFrame, digest_counts: DataFrame) -> DataFrame:
    """Add a ``copy`` index so that duplicate records don't all hash to the same bucket."""
    if digest_counts.filter("count > 1").isEmpty():
        return hashed.withColumn("copy", lit(0).cast("bigint"))
    deduplicated = hashed.groupBy("digest").agg(first("row"), count("*"))
    return _explode_copies(deduplicated.toDF("digest", "row", "count"))


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``count`` times, with a 0-based ``copy`` index."""
    last_index = col("count") - 1
    chunks = df.withColumn(
        "lot", explode(sequence(lit(0), last_index, lit(_COPIES_PER_CHUNK)))
    )
    copy_indices = sequence(
        "lot", least(col("lot") + _COPIES_PER_CHUNK - 1, last_index)
    )
    extra_chunks = chunks.filter((col("count") > _COPIES_PER_CHUNK) & (col("lot") > 0))
    rebalanced = chunks.filter("lot = 0").unionByName(
        extra_chunks.repartition("digest", "lot")
    )
    return rebalanced.withColumn("copy", explode(copy_indices)).drop("lot", "count")
