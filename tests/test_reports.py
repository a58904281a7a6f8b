"""Check reports with no SQL equivalent against brute-force results or their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from deskhouse.domain import HISTORY, UNCLASSIFIED
from deskhouse.reports import queries
from tests import brute_force
from tests.builders import read_archive_table
from tests.comparison import assert_rows, collect_rows

HISTORY_DATES = [
    HISTORY.first + timedelta(days=offset) for offset in range(HISTORY.days)
]
ITEM_COLUMN = "item_configuracao"

parametrize_small_archives = pytest.mark.parametrize(
    "archive", ["sf0.001", "odd", "empty"], indirect=True
)
# Only the largest archive has enough values for the sketches to return approximate results.
parametrize_sketch_archives = pytest.mark.parametrize(
    "archive", ["sf0.1", "odd", "empty"], indirect=True
)


def load_dated_history(archive: str) -> list[dict]:
    rows = read_archive_table(archive, "incidents")
    for row in rows:
        opened_at = brute_force.read_time(row["aberto"])
        row["day"] = opened_at and opened_at.date()
        row["month"] = opened_at and opened_at.isoformat()[:7]
    return rows


def assert_approx_distinct_count(estimate: int, values) -> None:
    exact_count = len(set(values))
    assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2) and bool(
        estimate
    ) == bool(exact_count)


@parametrize_small_archives
def test_outage_clusters_match_brute_force(spark, archive):
    expected = brute_force.find_outages(read_archive_table(archive, "incidents"))
    assert_rows(queries.outage_clusters(spark, archive), expected)


@parametrize_small_archives
def test_regime_change_points_match_brute_force(spark, archive):
    rows = load_dated_history(archive)
    volumes = {
        "total": Counter(row["day"] for row in rows),
        "monitoring": Counter(
            row["day"] for row in rows if row["aberto_por"] == "Monitoramento"
        ),
        "kpi": Counter(row["day"] for row in rows if row["entrou_kpi"] == "SIM"),
    }
    expected = []
    for name, daily_counts in volumes.items():
        change_points = brute_force.find_change_points(
            [daily_counts[day] for day in HISTORY_DATES], 4, 28
        )
        expected += [
            (name, number, HISTORY_DATES[index], *metrics)
            for number, index, *metrics in change_points
        ]
    assert_rows(queries.regime_change_points(spark, archive), expected)


@parametrize_sketch_archives
def test_monthly_cardinalities_are_within_tolerance(spark, archive):
    rows_by_month = brute_force.group_by(
        load_dated_history(archive), lambda row: row["month"]
    )
    estimates = collect_rows(queries.approx_cardinality_profile(spark, archive))
    assert (
        len({row[:2] for row in estimates}) == len(estimates) == 7 * len(rows_by_month)
    )
    for month, column, non_null_count, estimate in estimates:
        values = [
            row[column] for row in rows_by_month[month] if row[column] is not None
        ]
        assert non_null_count == len(values)
        assert_approx_distinct_count(estimate, values)


@parametrize_sketch_archives
def test_duration_quantiles_are_within_rank_error(spark, archive):
    durations = [
        (group, seconds)
        for row in read_archive_table(archive, "incidents")
        if (seconds := brute_force.read_integer(row["duracao"])) is not None
        and seconds >= 0
        for group in [("team", row["grupo_designado"]), ("all", None)]
    ]
    groups = brute_force.group_by(durations, lambda pair: pair[0])
    estimates = collect_rows(queries.approx_duration_quantiles(spark, archive))
    assert Counter(row[:2] for row in estimates) == Counter(groups.keys())
    for scope, team, row_count, *quantiles in estimates:
        values = sorted(seconds for _, seconds in groups[scope, team])
        assert row_count == len(values) and set(quantiles) <= set(values)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                bisect_left(values, quantile) <= (probability + 0.002) * row_count + 1
            )
            assert (
                bisect_right(values, quantile) >= (probability - 0.002) * row_count - 1
            )


@parametrize_sketch_archives
def test_rolling_affected_item_counts_are_within_tolerance(spark, archive):
    def get_group_key(row: dict) -> tuple:
        return row["day"], UNCLASSIFIED if row["produto"] is None else row["produto"]

    def get_window_items(day, product: str, window_days: int) -> list[str]:
        window_keys = [
            (day - timedelta(days=offset), product) for offset in range(window_days)
        ]
        return [
            row[ITEM_COLUMN] for key in window_keys for row in daily_groups.get(key, [])
        ]

    calendar = set(HISTORY_DATES)
    rows = [row for row in load_dated_history(archive) if row["day"] in calendar]
    daily_groups = brute_force.group_by(
        [row for row in rows if row[ITEM_COLUMN] is not None], get_group_key
    )
    estimates = collect_rows(queries.approx_rolling_affected_items(spark, archive))
    assert len(estimates) == len(calendar) * len(
        {product for _, product in daily_groups}
    )
    for day, product, rows_14d, items_7d, items_14d in estimates:
        assert rows_14d == len(get_window_items(day, product, 14))
        assert_approx_distinct_count(items_7d, get_window_items(day, product, 7))
        assert_approx_distinct_count(items_14d, get_window_items(day, product, 14))


@parametrize_sketch_archives
def test_heavy_hitters_include_all_frequent_items_and_exclude_rare_items(
    spark, archive
):
    counts = Counter(
        row[ITEM_COLUMN]
        for row in read_archive_table(archive, "incidents")
        if row[ITEM_COLUMN] is not None
    )
    total = counts.total()
    heavy_hitters = collect_rows(queries.approx_heavy_config_items(spark, archive))
    assert {item for item in counts if counts[item] >= 0.01 * total} <= {
        row[0] for row in heavy_hitters
    }
    for item, estimate, total_rows in heavy_hitters:
        assert total_rows == total and counts[item] >= 0.005 * total >= abs(
            estimate - counts[item]
        )
