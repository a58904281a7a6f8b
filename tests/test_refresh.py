"""Incremental refreshes match a full rebuild, including repeated and interrupted refreshes."""

from datetime import date, datetime

import pytest

from deskhouse.domain import Period
from deskhouse.plans.current_star import IncrementalStarSchema
from deskhouse.plans.refresh import CurrentIncidents, DailyAggregate, IncrementalSeries
from deskhouse.plans.silver import build_kpi_series, build_silver_incidents
from deskhouse.storage.incremental import IncrementalTable
from tests.builders import ReadCounter, deliveries, make_incident, table
from tests.comparison import assert_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

EARLIER_LINEAGE = {"source_file": "february", "landed_at": datetime(2025, 3, 1)}
LATER_LINEAGE = {"source_file": "april", "landed_at": datetime(2025, 5, 1)}
MARCH = Period(date(2025, 3, 1), date(2025, 3, 31))


def test_merge_ignores_stale_updates_and_is_idempotent(spark, layer):
    current = CurrentIncidents(layer)
    current.load(
        deliveries(
            spark, [make_incident(number) for number in ("INC1", "INC2", "INC3")]
        )
    )
    updates = [
        make_incident("INC1", produto="Web", **EARLIER_LINEAGE),
        make_incident("INC2", produto="Web", **LATER_LINEAGE),
        make_incident("INC3", produto="Web"),
        make_incident("INC4", produto="Web", **EARLIER_LINEAGE),
    ]
    expected = [
        ("INC1", "Mail", "kept"),
        ("INC2", "Web", "updated"),
        ("INC3", "Web", "updated"),
        ("INC4", "Web", "inserted"),
    ]
    for expected_count in (3, 0):
        assert (
            current.merge(deliveries(spark, updates * 2)).added.count()
            == expected_count
        )
        assert_rows(
            current.read().select("numero_incidente", "produto", "merge_action"),
            expected,
        )


def test_daily_aggregate_applies_corrections_and_recovers_from_failure(
    spark, layer, monkeypatch
):
    def read_groups():
        return aggregate.read().select(
            "produto", "qtd_incidentes", "duracao_media_segundos"
        )

    aggregate = DailyAggregate(layer)
    aggregate.load(
        deliveries(spark, [make_incident("INC1"), make_incident("INC2", produto="Web")])
    )
    aggregate.refresh(
        deliveries(
            spark, [make_incident("INC1", produto="Web", duracao="1", **LATER_LINEAGE)]
        )
    )
    assert_rows(read_groups(), [("Web", 2, 1800.5)])

    def merge_then_fail(self, updates):
        original_merge(self, updates)
        raise ConnectionError("lost the cluster")

    original_merge = CurrentIncidents.merge
    non_kpi_update_df = deliveries(
        spark, [make_incident("INC2", entrou_kpi="NAO", **LATER_LINEAGE)]
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CurrentIncidents, "merge", merge_then_fail)
        aggregate.refresh(non_kpi_update_df)
    aggregate.refresh(non_kpi_update_df)
    assert_rows(read_groups(), [("Web", 1, 1.0)])


def test_incremental_series_matches_full_rebuild(spark, layer):
    def build_silver_df(rows):
        return build_silver_incidents(deliveries(spark, rows))

    start_date = date(2025, 3, 1)
    short_period = Period(start_date, date(2025, 3, 20))
    long_period = Period(start_date, date(2025, 4, 10))
    history = [make_incident(), make_incident(aberto="2025-03-25 08:00:00")]
    late_rows = [
        make_incident(aberto="2025-03-19 08:00:00"),
        make_incident(produto="Web"),
    ]
    series = IncrementalSeries(layer, ["produto"])
    series.add(build_silver_df(history), short_period, batch=1)
    series.add(build_silver_df(late_rows), long_period, batch=2)
    assert series.add(build_silver_df(late_rows), long_period, batch=2).isEmpty()
    assert_rows(
        series.read(),
        collect_rows(
            build_kpi_series(
                build_silver_df(history + late_rows), ["produto"], long_period
            )
        ),
    )


def test_star_refresh_retry_updates_quarantine_and_daily_fact(
    spark, layer, monkeypatch
):
    initial_period, extended_period = (
        Period(date(2025, 3, 1), date(2025, month, 30)) for month in (3, 4)
    )
    history = [
        make_incident("INC1"),
        make_incident("INC2"),
        make_incident("INC3", aberto="2025-04-01 09:00:00"),
    ]
    updates = [
        make_incident(
            "INC1", produto="App", aberto="2025-03-04 10:00:00", **LATER_LINEAGE
        ),
        make_incident(
            "INC2", grupo_designado=None, aberto="2025-03-05 10:00:00", **LATER_LINEAGE
        ),
    ]
    star = IncrementalStarSchema(layer)
    star.load(deliveries(spark, history), initial_period)
    assert_rows(star.daily_fact(), [(20250303, 1, 1, 3, 2, 0, 3600.0)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(IncrementalStarSchema, "_recount", lambda *args: 1 / 0)
        star.refresh(deliveries(spark, updates), extended_period)
    star.refresh(deliveries(spark, updates), extended_period)

    fact_df = star.fact().select("numero_incidente", "data_sk", "produto_sk")
    assert_rows(fact_df, [("INC1", 20250304, 2), ("INC3", 20250401, 1)])
    assert_rows(
        star.withheld().select("numero_incidente", "reasons"), [("INC2", "no_team")]
    )
    expected_daily_rows = [
        (20250304, 2, 1, 3, 1, 0, 3600.0),
        (20250401, 1, 1, 3, 1, 0, 3600.0),
    ]
    assert_rows(star.daily_fact(), expected_daily_rows)


def test_refresh_scans_incidents_once_and_fact_twice(spark, layer, monkeypatch):
    def read_with_counter(incremental_table):
        df = original_read(incremental_table)
        if "merge_action" in df.columns:
            return incident_counter.watch(df)
        return fact_counter.watch(df) if "equipe_sk" in df.columns else df

    star = IncrementalStarSchema(layer)
    original_read = IncrementalTable.read
    incident_counter = ReadCounter(spark)
    fact_counter = ReadCounter(spark)
    star.load(deliveries(spark, [make_incident()]), MARCH)
    monkeypatch.setattr(IncrementalTable, "read", read_with_counter)
    star.refresh(
        deliveries(
            spark, [make_incident(aberto="2025-03-04 10:00:00", **LATER_LINEAGE)]
        ),
        MARCH,
    )
    assert (incident_counter.rows, fact_counter.rows) == (1, 2)
    assert_rows(star.daily_fact(), [(20250304, 1, 1, 3, 1, 0, 3600.0)])


def test_duplicate_stale_and_null_key_updates_add_no_fact_rows(spark, layer):
    undated_incident = make_incident("INC2", aberto=None)
    date_override = {"aberto": "2025-03-04 10:00:00"}
    updates = [
        make_incident("INC1", **date_override, **EARLIER_LINEAGE),
        make_incident("INC2", **date_override, **EARLIER_LINEAGE),
        make_incident("INC3", **date_override, **LATER_LINEAGE),
        make_incident(None, **date_override, **LATER_LINEAGE),
    ]
    history = [
        make_incident("INC1"),
        undated_incident,
        make_incident("INC3", prioridade=None),
        make_incident(None),
    ]
    star = IncrementalStarSchema(layer)
    star.load(deliveries(spark, history * 2), MARCH)
    star.refresh(deliveries(spark, updates * 2), MARCH)
    fact_df = star.fact().select("numero_incidente", "data_sk")
    assert_rows(fact_df, [("INC1", 20250303), ("INC3", 20250304), (None, 20250303)])
    assert_rows(
        star.withheld().select("numero_incidente", "reasons"), [("INC2", "no_date")]
    )


def test_interrupted_refresh_is_recovered_by_a_different_batch(
    spark, layer, monkeypatch
):
    star = IncrementalStarSchema(layer)
    star.load(deliveries(spark, [make_incident("INC1")]), MARCH)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(IncrementalStarSchema, "withheld", lambda self: 1 / 0)
        star.refresh(
            deliveries(
                spark, [make_incident(aberto="2025-03-04 10:00:00", **LATER_LINEAGE)]
            ),
            MARCH,
        )
    star.refresh(
        deliveries(spark, [make_incident("INC2", aberto="2025-03-05 10:00:00")]), MARCH
    )
    fact_df = star.fact().select("numero_incidente", "data_sk")
    assert_rows(fact_df, [("INC1", 20250304), ("INC2", 20250305)])
    assert_rows(
        star.daily_fact()["data_sk", "qtd_incidentes"], [(20250304, 1), (20250305, 1)]
    )


def test_recent_keys_returns_all_keys_when_a_requested_merge_was_compacted(
    spark, layer
):
    incremental_table = IncrementalTable(layer, "keys", ["key"], compact_after=2)
    for key in range(4):
        incremental_table.merge(table(spark, "key int", [(key,)]))
    assert_rows(incremental_table.recent_keys(1), [(3,)])
    assert_rows(incremental_table.recent_keys(2), [(0,), (1,), (2,), (3,)])
