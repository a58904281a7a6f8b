"""Check reports on small incident datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from deskhouse.queries import QUERIES
from tests.builders import make_incident, write_archive
from tests.comparison import assert_rows


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, history: list, updates: list = ()):
        tables = {"incidents": history, "incident_updates": updates}
        return QUERIES[name](spark, write_archive(tmp_path, tables))

    return run_report


def make_incidents_opened_on(month_day: str, count: int = 1, **overrides) -> list:
    return [make_incident(aberto=f"2025-{month_day} 10:00:00", **overrides)] * count


def test_trend_computes_four_week_baseline_and_counts_rising_weeks(report):
    history = (
        make_incidents_opened_on("03-03", 2)
        + make_incidents_opened_on("03-16", 6)
        + make_incidents_opened_on("03-17", 1)
    )
    history += make_incidents_opened_on(
        "03-17", prioridade="4-Baixa"
    ) + make_incidents_opened_on("03-17", entrou_kpi="NAO")
    trend_df = report("critical_priority_trend", history)
    assert trend_df.count() == 156
    assert_rows(
        trend_df.filter("qtd_incidentes > 0"),
        [
            (date(2025, 3, 3), "Mail", 3, 2, 0.0, None, 1),
            (date(2025, 3, 10), "Mail", 3, 6, 0.5, 12.0, 2),
            (date(2025, 3, 17), "Mail", 3, 1, 2.0, 0.5, 0),
        ],
    )


def test_spike_must_exceed_three_standard_deviations(report):
    history = make_incidents_opened_on(
        "06-01", 3, produto="Quiet"
    ) + make_incidents_opened_on("06-01", 2, produto="Quieter")
    # Two incidents on every other day of February give a mean of 1 and a standard deviation of 1.
    for product, count in ("Mail", 5), ("Web", 4):
        history += make_incidents_opened_on("03-01", count, produto=product)
        for day in range(1, 29, 2):
            history += make_incidents_opened_on(f"02-{day:02d}", 2, produto=product)
    assert_rows(
        report("volume_spike_days", history),
        [
            (date(2025, 3, 1), "Mail", 5, 1.0, 1.0, 4.0),
            (date(2025, 6, 1), "Quiet", 3, 0.0, 0.0, None),
        ],
    )


def test_drift_is_total_variation_distance(report):
    history = [
        make_incident(produto=product) for product in ("Mail", "Mail", "Web", None)
    ]
    updates = [make_incident(produto=product) for product in ("Mail", "nan")]
    drift_df = report("extract_drift_report", history, updates)
    assert_rows(drift_df.filter("distance > 0"), [("produto", 25.0, 50.0, 1, 1, 0.5)])


def test_rollup_aggregates_across_products_and_periods(report):
    march = make_incidents_opened_on("03-03", 2) + make_incidents_opened_on(
        "03-04", kpi_violado="SIM"
    )
    april = make_incidents_opened_on("04-01", produto=None) + make_incidents_opened_on(
        "04-01", entrou_kpi="NAO"
    )
    rollup_df = report("dashboard_kpi_rollup", march + april)
    mail_kpis = (3, 1, 1 / 3)
    unclassified_kpis = (1, 0, 0.0)
    q1_rows = [("Mail", *mail_kpis, 1.0), (None, *mail_kpis, 1.0)]
    q2_rows = [
        ("NAO_CLASSIFICADO", *unclassified_kpis, 1.0),
        (None, *unclassified_kpis, 1.0),
    ]
    overall_rows = [
        ("Mail", *mail_kpis, 0.75),
        ("NAO_CLASSIFICADO", *unclassified_kpis, 0.25),
        (None, 4, 1, 0.25, 1.0),
    ]
    expected_by_period = {
        ("month", 2025, 1, 3): q1_rows,
        ("month", 2025, 2, 4): q2_rows,
        ("quarter", 2025, 1, None): q1_rows,
        ("quarter", 2025, 2, None): q2_rows,
        ("year", 2025, None, None): overall_rows,
        ("all", None, None, None): overall_rows,
    }
    assert_rows(
        rollup_df,
        [
            (*period, *row)
            for period, rows in expected_by_period.items()
            for row in rows
        ],
    )


def test_team_handovers_follow_ingestion_order(report):
    def make_assignment_history(incident_number: str, teams: str) -> list:
        return [
            make_incident(incident_number, grupo_designado=team, source_file=str(month))
            | {"landed_at": datetime(2025, month, 1)}
            for month, team in enumerate(teams, start=4)
        ]

    history = (
        make_assignment_history("INC1", "ABBAB")[::-1]
        + make_assignment_history("INC2", "AB") * 2
    )
    assert_rows(report("team_handovers", history), [("A", "B", 3, 2), ("B", "A", 1, 1)])
