"""Test array and regex expressions against plain Python, including across block boundaries."""

import operator
import random
import re
from itertools import accumulate

from pyspark.sql.functions import col, least, lit, nullif, spark_partition_id, when

from deskhouse.llm.arrays import exclusive_scan, reduce_sliding_windows, merge_spans
from deskhouse.llm.matches import find_all
from deskhouse.llm.tables import salted_join, screened, store
from tests.builders import table
from tests.comparison import collect_rows


def test_prefix_sums_and_sliding_window_minima(spark):
    rng = random.Random(1)
    arrays = [
        rng.choices(range(100), k=size) for size in (0, 1, 4, 5, 127, 128, 129, 1000)
    ]
    df = table(spark, "numbers array<int>", [(values,) for values in arrays])
    result = df.select(
        exclusive_scan(col("numbers"), operator.add),
        reduce_sliding_windows(col("numbers"), 5, least),
    )
    assert collect_rows(result) == [
        (
            [0, *accumulate(values)][:-1],
            [min(values[i : i + 5]) for i in range(len(values) - 4)],
        )
        for values in arrays
    ]


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    spans = [(20, 21), (0, 10), (2, 3), (10, 12), (13, 15), (13, 14), (0, 10)]
    df = table(spark, "spans array<struct<start int, end int>>", [(spans,), ([],)])
    merged_row, empty_row = df.select(merge_spans(col("spans"))).collect()
    assert merged_row[0] == [(0, 12), (13, 15), (20, 21)] and empty_row[0] == []


def test_match_offsets_use_code_points(spark):
    text = "7 😀é 12\n" * 300 + "9"
    df = table(spark, "text string", [(text,), ("none",), (None,)])
    matches, *others = [
        row[0] for row in df.select(find_all(col("text"), "[0-9]+")).collect()
    ]
    assert [match[:3] for match in matches] == [
        (m[0], *m.span()) for m in re.finditer("[0-9]+", text)
    ]
    assert (matches[1].before, matches[1].after) == (" 😀é ", "\n") and others == [
        [],
        [],
    ]


def test_salted_join_distributes_hot_key_across_all_partitions(spark, as_if_large):
    skewed_df = spark.range(9000).select(
        "id", when(col("id") < 3000, col("id")).otherwise(0)
    )
    squares_df = store(spark.range(2000).selectExpr("id AS key", "id * id AS square"))
    joined_df = salted_join(
        skewed_df.toDF("id", "key"), squares_df, "key", spread_by="id", how="left"
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(9000))
    assert all(row.square == (row.key**2 if row.key < 2000 else None) for row in rows)
    assert len({row.task for row in rows if row.key == 0}) == 4


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, as_if_large
):
    build_df = spark.range(0, 100_000, 10).toDF("key")
    probe_df = spark.range(-1, 100_000).select("id", nullif("id", lit(-1)).alias("key"))
    rows = collect_rows(screened(probe_df, build_df, "key", words=1024))
    candidate_keys = {key for _, key in rows if key is not None}
    assert len(rows) == 100_001 and all(key in (row_id, None) for row_id, key in rows)
    assert (
        candidate_keys >= set(range(0, 100_000, 10))
        and len(candidate_keys) - 10_000 < 0.07 * 90_000
    )
