"""Test the generic operators against brute-force results, forcing their large-data code paths."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import accumulate, combinations
from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit

from deskhouse.domain import Period
from deskhouse.operators import profiling
from deskhouse.operators.change_points import detect_change_points
from deskhouse.operators.graph import connected_components, find_roots
from deskhouse.operators.integrity import (
    IntegrityError,
    check_foreign_keys,
    require_integrity,
)
from deskhouse.operators.joins import (
    lookup_join,
    mark_candidates,
    null_safe_semi_join,
    not_matching,
)
from deskhouse.operators.ordering import with_row_number, with_running_totals
from deskhouse.operators.quantiles import exact_percentiles
from deskhouse.operators.series import DailySeries
from deskhouse.operators.sessions import with_event_session
from deskhouse.operators.trailing import (
    TrailingCount,
    with_time_since,
    with_trailing_counts,
)
from deskhouse.storage.scratch import materialize
from tests import brute_force
from tests.builders import table
from tests.comparison import assert_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

JANUARY_DATES = [date(2025, 1, day) for day in range(1, 32)]


def generate_skewed_events(seed: int, count: int) -> list[tuple[int, str, int]]:
    """Generate (id, key, epoch second) rows, about half on one hot key, with many timestamp ties."""
    rng = Random(seed)
    timestamps = [*range(-40, 200, 5), *range(300, 330), 1000, 1010, 1021, 5000, 90_000]
    return [
        (
            event_id,
            rng.choice(["hot", f"key-{rng.randrange(30)}"]),
            rng.choice(timestamps),
        )
        for event_id in range(count)
    ]


def materialize_events(spark, rows):
    events = [
        (event_id, key, datetime.fromtimestamp(ts, UTC)) for event_id, key, ts in rows
    ]
    return materialize(table(spark, "id bigint, key string, time timestamp", events))


def test_running_totals_carry_across_partitions(spark):
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 7}"]), n, n % 5) for n in range(600)
    ]
    expected = []
    for group in brute_force.group_by(rows, lambda row: row[0]).values():
        totals = list(accumulate(amount for *_, amount in reversed(group)))
        expected += [
            (*row, running_total, totals[-1])
            for row, running_total in zip(reversed(group), totals)
        ]
    amounts_df = table(spark, "key string, n int, amount int", rows)
    totals_df = with_running_totals(
        amounts_df, {"sum": col("amount")}, [desc("n")], ["key"]
    )
    assert len(totals_df.inputFiles()) > 1
    assert_rows(totals_df, expected)


def test_row_numbers_follow_code_point_order_with_nulls_first(spark):
    names = sorted(["", "Z", "a", "é", "\uff21", "\U0001f600", *map(str, range(200))])
    unsorted_df = table(spark, "name string", zip([*reversed(names), None]))
    expected = [
        (name, position) for position, name in enumerate([None, *names], start=1)
    ]
    assert_rows(with_row_number(unsorted_df, "position", ["name"]), expected)


def test_percentiles_use_nearest_rank(spark):
    rng = Random(2)
    rows = [
        (rng.choice(["hot", "hot", None]), rng.randrange(90) ** 3) for _ in range(700)
    ]
    rows += [("one", 5), ("two", 1), ("two", 2)]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = []
    for key, group in brute_force.group_by(rows, lambda row: row[0]).items():
        values = sorted(value for _, value in group)
        percentile_values = [
            values[ceil(percent * len(values) / 100) - 1]
            for percent in percentiles.values()
        ]
        expected.append(
            (key, len(values), *percentile_values, sum(values) / len(values))
        )
    durations_df = table(spark, "key string, value bigint", rows)
    assert_rows(
        exact_percentiles(durations_df, ["key"], "value", percentiles), expected
    )


def test_trailing_counts_include_only_strictly_earlier_rows(spark):
    rows = generate_skewed_events(3, 300)
    expected = []
    for event_id, key, ts in rows:
        ages = {
            other_id: ts - other_ts
            for other_id, other_key, other_ts in rows
            if other_key == key and other_ts < ts
        }
        recent_count = sum(age <= 10 for age in ages.values())
        even_count = sum(
            age <= 50 and other_id % 2 == 0 for other_id, age in ages.items()
        )
        expected.append(
            (event_id, min(ages.values(), default=None), recent_count, even_count)
        )
    count_specs = {
        "recent": TrailingCount(10, lit(True)),
        "even": TrailingCount(50, col("id") % 2 == 0),
    }
    counts_df = with_trailing_counts(
        materialize_events(spark, rows), "key", "time", count_specs
    )
    assert_rows(
        counts_df.select("id", "seconds_since_previous", *count_specs), expected
    )


def test_as_of_join_matches_latest_event_within_tolerance(spark):
    left_rows = generate_skewed_events(4, 300)
    right_rows = generate_skewed_events(5, 60)
    expected = []
    for event_id, key, ts in left_rows:
        ages = [
            ts - other_ts for _, other_key, other_ts in right_rows if other_key == key
        ]
        if within_tolerance := [age for age in ages if 0 <= age <= 20]:
            expected.append((event_id, min(within_tolerance)))
    left_df = materialize_events(spark, left_rows)
    right_df = materialize_events(spark, right_rows)
    joined_df = with_time_since(left_df, right_df, "key", "time", 20, "age")
    assert_rows(joined_df.select("id", "age"), expected)


def test_sessionization_groups_events_within_max_gap(spark):
    rows = [*generate_skewed_events(6, 200), (200, None, 0), (201, None, 0)]
    pairs_within_gap = [
        (a, b)
        for (a, key, ts), (b, other_key, other_ts) in combinations(rows, 2)
        if key and key == other_key and abs(ts - other_ts) <= 10
    ]
    sessions_df = with_event_session(
        materialize_events(spark, rows), "key", "time", 10, label="id"
    )
    sessions = collect_rows(sessions_df.select("id", "session"))
    assert len(sessions) == len(rows)
    assert brute_force.find_connected_components(
        sessions
    ) == brute_force.find_connected_components(pairs_within_gap)


def test_find_roots_returns_root_and_depth_or_null_for_cycles(spark):
    chain = {node: node - 1 for node in range(1, 41)}
    star = dict.fromkeys(range(100, 160), 20)
    cycles = {200: 200, 201: 202, 202: 203, 203: 201, 204: 201, 205: 204}
    parents = chain | star | cycles

    def walk_to_root(node: int) -> tuple:
        current, depth = node, 0
        while current in parents and depth <= len(parents):
            current, depth = parents[current], depth + 1
        return (node, None, None) if current in parents else (node, current, depth)

    edges_df = table(spark, "node int, parent int", parents.items())
    assert_rows(find_roots(edges_df), map(walk_to_root, parents))


def test_connected_components_handles_chains_stars_and_cycles(spark):
    rng = Random(8)
    edges = [(node, node + 1) for node in range(60)] + [
        (100, leaf) for leaf in range(101, 200)
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    edges += [(500, 500), (501, 502), (502, 501)]
    labels = collect_rows(connected_components(table(spark, "a int, b int", edges)))
    groups = brute_force.group_by(labels, lambda row: row[1]).values()
    assert max(Counter(node for node, _ in labels).values()) == 1
    assert {
        frozenset(node for node, _ in group) for group in groups
    } == brute_force.find_connected_components(edges)


def test_change_points_break_ties_by_earliest_day_and_require_gain(spark):
    rng = Random(10)
    series = {
        "flat": [4] * 31,
        "bump": [0] * 10 + [9] * 11 + [0] * 10,
        "huge": [rng.randrange(10**10) for _ in JANUARY_DATES],
        "short": [1, 2, 90, 91, 92],
    }
    rows = [
        (key, day, n)
        for key, counts in series.items()
        for day, n in zip(JANUARY_DATES, counts)
    ]
    expected = [
        (key, split_number, JANUARY_DATES[split_index], *stats)
        for key, counts in series.items()
        for split_number, split_index, *stats in brute_force.find_change_points(
            counts, max_cuts=3, min_days=3
        )
    ]
    daily_df = table(spark, "key string, day date, n bigint", rows)
    assert_rows(
        detect_change_points(daily_df, "key", "day", "n", max_cuts=3, min_days=3),
        expected,
    )


def test_daily_series_fills_gaps_within_period_bounds(spark):
    first, second, third = JANUARY_DATES[:3]
    rows = [
        (None, first),
        (None, third),
        (None, third),
        ("late", third + timedelta(days=1)),
    ]
    definition = DailySeries(["shop"], "day", "n", lags=[1], averages=[3], horizons=[2])
    series_df = definition.build(
        table(spark, "shop string, day date", rows), Period(first, third)
    )
    assert series_df.columns == [
        "day",
        "shop",
        "n",
        "lag_1d",
        "media_movel_3d",
        "target_d2",
    ]
    expected = [
        (first, None, 1, None, 1.0, 2),
        (second, None, 0, 1, 0.5, None),
        (third, None, 2, 0, 1.0, None),
        (first, "late", 0, None, 0.0, 0),
        (second, "late", 0, 0, 0.0, None),
        (third, "late", 0, 0, 0.0, None),
    ]
    assert_rows(series_df, expected)


def test_null_keys_match_in_semi_and_anti_joins_but_not_in_lookups(spark):
    df = table(spark, "key string", [("a",), ("b",), (None,)])
    lookup_df = materialize(
        table(spark, "key string, value int", [("a", 1), (None, 2)])
    )
    assert_rows(
        lookup_join(df, lookup_df, "key"), [("a", 1), ("b", None), (None, None)]
    )
    assert_rows(null_safe_semi_join(df, lookup_df, ["key"]), [("a",), (None,)])
    assert_rows(not_matching(df, lookup_df, ["key"]), [("b",)])


def test_integrity_check_raises_only_for_orphans_on_blocking_keys(spark):
    fact_df = table(spark, "day int, team int", [(1, 1), (1, None), (2, 9)])
    dimensions = {
        "day": table(spark, "day int", [(1,), (1,), (2,), (3,)]),
        "team": table(spark, "team int", [(1,), (None,)]),
    }
    checks_df = check_foreign_keys(fact_df, dimensions, blocking=["day"])
    assert_rows(
        checks_df, [("day", 3, 0, 0, True, True), ("team", 3, 2, 1, False, False)]
    )
    require_integrity(checks_df)
    with pytest.raises(IntegrityError, match="2 on team"):
        require_integrity(
            check_foreign_keys(fact_df, dimensions, blocking=["day", "team"])
        )


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    variants = ["CAFÉ BAR", "Cafe\u0301 Bar", "Cafe Bar", " Café  Bar"]
    values = [*["Café Bar"] * 3, *variants, "Café Bars", "Web", "web", None]
    variants_df = profiling.find_spelling_variants(
        table(spark, "name string", zip(values)), ["name"]
    )
    expected = [("name", variant, 1, "Café Bar", 3) for variant in variants]
    assert_rows(variants_df, [*expected, ("name", "web", 1, "Web", 1)])


def test_mark_candidates_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).select("id", col("id").cast("string").alias("key"))
    marked_df = mark_candidates(df, df.filter("id % 10 = 0"), "key", "is_candidate")
    assert marked_df.count() == 50_000
    assert marked_df.filter("is_candidate AND id % 10 = 0").count() == 5000
    assert marked_df.filter("NOT is_candidate").count() > 44_900
