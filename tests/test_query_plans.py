"""Test the physical plan properties that determine whether a job scales to large datasets."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when, xxhash64

from deskhouse.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    null_safe_semi_join,
    not_matching,
)
from deskhouse.operators.trailing import (
    TrailingCount,
    with_time_since,
    with_trailing_counts,
)
from deskhouse.queries import QUERIES
from deskhouse.storage.scratch import materialize
from tests.builders import LARGE_DATA_SETTINGS, settings

# Joins between a skewed DataFrame with a hot key and a lookup table with one row per key.
JOINS = {
    "lookup": lambda df, lookup_df: lookup_join(df, lookup_df.drop("time"), "key"),
    "matching": lambda df, lookup_df: null_safe_semi_join(df, lookup_df, ["key"]),
    "not_matching": lambda df, lookup_df: not_matching(df, lookup_df, ["key"]),
    "as_of": lambda df, lookup_df: with_time_since(
        df, lookup_df, "key", "time", 60, "age"
    ),
    "trailing": lambda df, _: with_trailing_counts(
        df, "key", "time", {"recent": TrailingCount(60, lit(True))}
    ),
}


def get_explain_output(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture
def plan_of(spark, archives):
    return lambda name: get_explain_output(QUERIES[name](spark, archives["sf0.001"]))


def parse_plan_operators(plan: str) -> list[str]:
    """Return the physical operator names in order, from the first scan to the plan root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("silver_incidents", 0),
        ("duration_consistency", 0),
        ("incident_preview", 0),
        ("profile_null_share", 1),
        ("kpi_rule_two_way", 1),
        ("monthly_volume_regimes", 1),
        ("approx_cardinality_profile", 1),
        ("profile_cardinality", 2),
        ("silver_series_product", 2),
        ("forecast_feature_matrix", 2),
        ("monitoring_noise_daily", 2),
        ("noisy_config_items", 2),
        ("open_backlog_daily", 3),
        ("regime_change_points", 3),
    ],
)
def test_query_scans_once_and_aggregates_before_shuffle(plan_of, name, shuffles):
    operators = parse_plan_operators(plan_of(name))
    assert operators.count("Scan") == 1 and operators.count("Exchange") == shuffles
    assert not [op for op in operators if re.search("Join|Cartesian|Python|Arrow", op)]
    if shuffles:
        assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_series_prunes_columns_and_computes_features_in_one_window(plan_of):
    plan = plan_of("silver_series_product")
    assert "ReadSchema: struct<produto:string,aberto:string,entrou_kpi:string>" in plan
    assert "EqualTo(entrou_kpi,SIM)" in plan
    operators = parse_plan_operators(plan)
    assert operators[operators.index("Generate") :].count("Window") == 1


@pytest.mark.parametrize("name", ["monitoring_noise_daily", "silver_series_product"])
def test_period_filter_evaluates_timestamp_regex_once(plan_of, name):
    assert plan_of(name).count("RLIKE") == 1


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "WindowGroupLimit Exchange" in " ".join(
        parse_plan_operators(plan_of("noisy_config_items"))
    )


def test_dimensions_are_broadcast_only_within_the_limit(spark, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        within_limit_ops = parse_plan_operators(plan_of("gold_fact_incidents"))
        with settings(spark, {BROADCAST_LIMIT_SETTING: 100}):
            over_limit_ops = parse_plan_operators(plan_of("gold_fact_incidents"))
    assert (
        within_limit_ops.count("BroadcastHashJoin") == 3
        and "Exchange" not in within_limit_ops
    )
    assert (
        over_limit_ops.count("SortMergeJoin") == 3
        and "BroadcastExchange" not in over_limit_ops
    )


@pytest.mark.parametrize("name", JOINS)
def test_shuffle_join_splits_skewed_partition(spark, name):
    skew_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.files.minPartitionNum": 8,
        "spark.sql.shuffle.partitions": 32,
    }
    row_id = col("id")
    time = timestamp_seconds(lit(0)).alias("time")
    key = when(row_id % 3 == 0, 0).otherwise(row_id % 100).alias("key")
    payload = xxhash64(row_id).alias("payload")
    with settings(spark, LARGE_DATA_SETTINGS | skew_settings):
        skewed_df = spark.range(0, 90_000, numPartitions=8).select(key, time, payload)
        lookup_df = spark.range(100).select(row_id.alias("key"), time, row_id)
        joined_df = JOINS[name](materialize(skewed_df), materialize(lookup_df))
        joined_df.toArrow()
    assert "skew=true" in get_explain_output(joined_df)
