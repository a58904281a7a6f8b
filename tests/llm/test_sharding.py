"""Shards contain every record exactly once, in a uniformly random but reproducible order."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from deskhouse.llm import queries
from deskhouse.llm.sharding import ExternalShuffle
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    create_docs_df,
    make_edge_case_docs,
    read_corpus_table,
    add_internal_name_columns,
)


def assert_shards_balanced_and_contiguous(sharded_df, n_shards: int) -> None:
    rows = collect_rows(sharded_df.select("shard", "slot"))
    sizes = [
        sum(shard == shard_id for shard, _ in rows) for shard_id in range(n_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(rows) == [
        (shard_id, slot) for shard_id, size in enumerate(sizes) for slot in range(size)
    ]


def test_sample_corpus_shards_are_balanced_and_complete(spark, archives):
    sharded_df = queries.shuffled_shards(spark, archives["sf0.01"])
    assert_shards_balanced_and_contiguous(sharded_df, 16)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in read_corpus_table(archives["sf0.01"], "documents")
    ]
    assert_rows(sharded_df.drop("shard", "slot"), expected)


def test_edge_case_rows_are_written_intact_in_slot_order(spark, tmp_path):
    docs_df = add_internal_name_columns(
        create_docs_df(spark, make_edge_case_docs())
    ).selectExpr("*", "'old' AS shard")
    output_dir = tmp_path / "shards"
    written_df = ExternalShuffle(shards=3, bucket_bytes=50_000).write(
        docs_df, str(output_dir)
    )
    assert_shards_balanced_and_contiguous(written_df, 3)
    assert_rows(
        written_df.drop("shard", "slot"),
        [(*doc, *INTERNAL_COLUMN_NAMES) for doc in make_edge_case_docs()],
    )
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in output_dir.glob("*/*.parquet")
    ]
    assert slots_per_file and all(slots == sorted(slots) for slots in slots_per_file)
    with pytest.raises(AnalysisException, match="already exists"):
        ExternalShuffle().write(docs_df, str(output_dir))


def test_fewer_records_than_shards(spark):
    assert_shards_balanced_and_contiguous(
        ExternalShuffle(shards=16).arrange(spark.range(5)), 16
    )


def test_shuffle_is_random_reproducible_and_spreads_duplicates(spark, as_if_large):
    records_df = spark.range(9000).selectExpr(
        "if(id < 6000, id, -1) AS id", "map(1, 2) AS extra"
    )

    def collect_shuffled_ids(df, seed: int) -> np.ndarray:
        sharded_df = ExternalShuffle(4, seed, bucket_bytes=10_000).arrange(df)
        return np.array(sorted(collect_rows(sharded_df.select("shard", "slot", "id"))))[
            :, 2
        ]

    ids = collect_shuffled_ids(records_df, seed=1)
    assert Counter(ids) == {-1: 3000} | dict.fromkeys(range(6000), 1)
    assert np.array_equal(ids, collect_shuffled_ids(records_df.repartition(3), seed=1))
    assert np.mean(ids == collect_shuffled_ids(records_df, seed=2)) < 0.13
    assert all(0.23 < np.mean(chunk == -1) < 0.43 for chunk in np.split(ids, 30))
    distinct_ids = ids[ids >= 0]
    assert abs(np.corrcoef(distinct_ids, np.arange(6000))[0, 1]) < 0.05
    assert 0.48 < np.mean(np.diff(distinct_ids) > 0) < 0.52
