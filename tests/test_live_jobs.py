"""Test that streaming results are independent of batching, arrival order, crashes and restarts."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from deskhouse.expected_sql import load_expected_sql
from deskhouse.plans.dimensions import build_member_dimensions
from deskhouse.plans.silver import build_silver_incidents
from deskhouse.sources.archive import delivery_schema
from deskhouse.storage.scratch import materialize
from deskhouse.streaming import queries, redeliveries
from deskhouse.streaming.facts import FactAppender, StreamingDailyFact
from deskhouse.streaming.families import ParentChildMatcher
from deskhouse.streaming.history import AppendOnlyTable
from deskhouse.streaming.overdue import OverdueIncidents
from deskhouse.streaming.redeliveries import StreamingDeduplicator
from deskhouse.streaming.runner import create_file_stream_reader
from deskhouse.streaming.spikes import SpikeAlerts
from deskhouse.streaming.storms import AlertStorms
from tests import brute_force
from tests.builders import (
    read_archive_table,
    deliveries,
    make_incident,
    settings,
    source_values,
    write_archive,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.odd_rows import generate_edge_case_deliveries


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a file source, runs a job and returns its result."""
    source_dir = str(tmp_path / "inbox")

    def run(job, rows):
        if rows:
            deliveries(spark, rows).coalesce(1).write.mode("append").parquet(source_dir)
        job.run(
            create_file_stream_reader(spark)
            .schema(delivery_schema())
            .parquet(source_dir)
        )
        return job.result()

    return run


def run_out_of_order_with_replay(deliver, job_class, layer, rows):
    """Return the result of three out-of-order batches, replaying the second after a crash."""

    class CrashingBeforeCommit(job_class):
        def store(self, df, batch):
            super().store(df, batch)
            raise ConnectionError("lost the cluster")

    deliver(job_class(layer), rows[0::3])
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        deliver(CrashingBeforeCommit(layer), rows[1::3])
    return deliver(job_class(layer), rows[2::3])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (StreamingDailyFact, "stream_daily_fact"),
        (StreamingDeduplicator, "stream_drop_redeliveries"),
        (OverdueIncidents, "stream_overdue_incidents"),
        (SpikeAlerts, "stream_spike_alerts"),
        (AlertStorms, "stream_alert_storms"),
    ],
)
def test_streaming_result_matches_batch_query(deliver, layer, tmp_path, kind, sql):
    rows = generate_edge_case_deliveries(Random(21), 700)
    result_df = run_out_of_order_with_replay(deliver, kind, layer, rows)
    assert not result_df.isEmpty()
    assert_matches_sql(
        result_df, load_expected_sql(sql), write_archive(tmp_path, {"incidents": rows})
    )


@pytest.mark.usefixtures("as_if_large")
def test_parent_child_matching_is_independent_of_arrival_order(deliver, layer):
    rows = generate_edge_case_deliveries(Random(22), 1200)
    expected = brute_force.find_parent_matches(rows)
    assert len(expected) > 10
    assert_rows(
        run_out_of_order_with_replay(deliver, ParentChildMatcher, layer, rows), expected
    )


@pytest.mark.parametrize("archive", ["sf0.001", "empty"], indirect=True)
def test_archived_child_incidents_are_matched_to_parents(spark, archive):
    expected = brute_force.find_parent_matches(read_archive_table(archive, "incidents"))
    assert_rows(queries.stream_parent_child_match(spark, archive), expected)


@pytest.mark.parametrize(("adaptive", "copies"), [("true", 0), ("false", 1)])
def test_deduplicator_materializes_first_batch_only_without_aqe(
    spark, deliver, layer, monkeypatch, adaptive, copies
):
    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    # The invalid values are synthetic test data.
    first_batch = [
        make_incident(),
        make_incident(None),
        make_incident(aberto=None),
        make_incident(aberto="NaT", solucao=""),
    ]
    new_rows = [
        make_incident(solucao=""),
        make_incident(produto="mail"),
        make_incident(None, aberto=None),
    ]
    job = StreamingDeduplicator(layer)
    materialized_dfs = []
    monkeypatch.setattr(redeliveries, "materialize", materialize_spy)
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        assert_rows(
            deliver(job, first_batch * 2),
            [tuple(source_values(row)) for row in first_batch],
        )
        assert len(materialized_dfs) == copies
        deduplicated_df = deliver(job, first_batch + new_rows * 2)
    assert_rows(
        deduplicated_df, [tuple(source_values(row)) for row in first_batch + new_rows]
    )


def test_late_alert_merges_two_storms(deliver, layer):
    def make_alerts(*clock_times: str) -> list:
        alert = make_incident(aberto_por="Monitoramento")
        return [
            alert | {"aberto": f"2025-03-03 {clock_time}"} for clock_time in clock_times
        ]

    job = AlertStorms(layer)
    separate_df = deliver(job, make_alerts("10:00:00", "11:00:00") * 3)
    assert_rows(separate_df.select("alert_rows"), [(3,), (3,)])
    merged_df = deliver(job, make_alerts("10:30:00"))
    assert_rows(
        merged_df,
        [("host-1", datetime(2025, 3, 3, 10), datetime(2025, 3, 3, 11), 7, 0)],
    )


def test_multi_day_storm_is_extended_from_either_end(deliver, layer):
    start = datetime(2025, 3, 3)
    alert = make_incident(aberto_por="Monitoramento")
    alerts = [
        alert | {"aberto": str(start + timedelta(minutes=30 * i))} for i in range(200)
    ]
    job = AlertStorms(layer, period_days=1)
    for batch in (alerts[1:-1], alerts[-1:], alerts[:1]):
        storms_df = deliver(job, batch)
    assert_rows(
        storms_df, [("host-1", start, start + timedelta(minutes=30 * 199), 200, 0)]
    )


@pytest.mark.parametrize(
    ("kind", "days_read"),
    [(StreamingDeduplicator, 1), (AlertStorms, 1), (ParentChildMatcher, 3)],
)
def test_small_batch_prunes_history_partitions(
    deliver, layer, monkeypatch, kind, days_read
):
    alert = make_incident(aberto_por="Monitoramento")
    daily_alerts = [
        alert | {"aberto": f"2025-03-{day:02d} 10:00:00"} for day in range(1, 31)
    ]
    job = kind(layer, period_days=1)
    original_read = AppendOnlyTable.read
    file_counts = []

    def read_spy(history, periods=None):
        df = original_read(history, periods)
        file_counts.append(len(df.inputFiles()))
        return df

    deliver(job, daily_alerts)
    monkeypatch.setattr(AppendOnlyTable, "read", read_spy)
    monkeypatch.setattr(kind, "result", lambda job: None)
    deliver(job, [daily_alerts[9] | {"numero": "INC2", "incidente_pai": "INC1"}])
    assert file_counts == [days_read]


def test_replaying_uncommitted_fact_batch_does_not_duplicate_rows(
    spark, deliver, layer
):
    dimensions = build_member_dimensions(
        build_silver_incidents(deliveries(spark, [make_incident()]))
    )
    job = FactAppender(layer, dimensions=dimensions)
    deliver(job, [make_incident("INC1")])
    checkpoint_dir = Path(urlparse(layer.folder(job.name, job.feed, "progress")).path)
    deliver(job, [make_incident("INC2", produto="New")])
    # Simulate a crash between writing the batch and committing it to the checkpoint.
    for commit in [
        *checkpoint_dir.glob("commits/1*"),
        *checkpoint_dir.glob("commits/.1*"),
    ]:
        commit.unlink()
    fact_df = deliver(job, [make_incident("INC3")]).select(
        "numero_incidente", "needs_keys"
    )
    assert_rows(fact_df, [("INC1", False), ("INC2", True), ("INC3", False)])


def test_incident_becomes_overdue_and_is_cleared_when_resolved(deliver, layer):
    def make_batch(hour: int, **overrides) -> list:
        return [
            make_incident(
                landed_at=datetime(2025, 3, 3, hour),
                source_file=f"at {hour}",
                **overrides,
            )
        ]

    job = OverdueIncidents(layer)
    unresolved = {"resolvido": None, "encerrado": None}
    assert_rows(deliver(job, make_batch(22, **unresolved)), [])
    overdue_df = deliver(job, make_batch(23, numero="INC2"))
    assert_rows(overdue_df.select("numero", "overdue_seconds"), [("INC1", 3600)])
    assert_rows(deliver(job, make_batch(23)), [])
    assert_rows(deliver(job, make_batch(12, **unresolved)), [])
