"""Test the pipeline end to end as an operator runs it, from a config file and uploaded extracts."""

import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from deskhouse.cli import main
from deskhouse.config import LakehouseConfig
from deskhouse.domain import HISTORY, Period
from deskhouse.operators.integrity import IntegrityError
from deskhouse.plans.gold import DAILY_FACT_TABLE
from deskhouse.plans.lakehouse import Lakehouse
from deskhouse.plans.refresh import CurrentIncidents
from deskhouse.plans.silver import INCIDENTS_TABLE, SERIES_TABLES
from deskhouse.queries import QUERIES
from deskhouse.sources.landing import MissingColumnsError
from deskhouse.storage.catalog import Layer, Storage, scratch_storage
from tests.builders import (
    HEADERS,
    ReadCounter,
    make_csv_text,
    deliveries,
    make_incident,
    source_values,
    make_workbook,
)
from tests.comparison import assert_rows, collect_rows

LAYER_TASKS = ["setup", "landing", "bronze", "silver", "gold"]


def make_unique_prefix() -> str:
    return f"test_{uuid.uuid4().hex}_"


def test_uploads_populate_gold_reports_forecasts_and_alerts(spark, tmp_path):
    prefix = make_unique_prefix()
    config_path = tmp_path / "lake.toml"
    config_path.write_text(f"""
        quarantine = true
        storage = {{ mode = "external", root = "{tmp_path}/my lake", schema_prefix = "{prefix}" }}
        layers = {{ gold = "mart" }}
        calendar = {{ first = 2025-02-01, last = 2025-03-31 }}
        """)
    main(["run", "--config", str(config_path), "--tasks", "setup"])
    upload_dir = tmp_path / "my lake" / "landing" / "uploads"
    alert_rows = [
        make_incident(f"INC{number}", aberto_por="Monitoramento")
        for number in range(10)
    ]
    manual_rows = [
        make_incident("INC10", resolvido=None, encerrado=None),
        make_incident("INC11", aberto="NaT"),
    ]
    (upload_dir / "flood.xlsx").write_bytes(
        make_workbook([HEADERS, *map(source_values, alert_rows)])
    )
    (upload_dir / "others.csv").write_bytes(
        make_csv_text([HEADERS, *map(source_values, manual_rows)]).encode()
    )
    main(["run", "--config", str(config_path), "--all-tasks"])

    def read_table(name: str):
        return spark.table(prefix + name)

    assert read_table("bronze.incidentes").count() == 12
    assert_rows(
        read_table("silver.incidentes_quarentena")["numero", "reasons"],
        [("INC11", "no_date")],
    )
    assert_rows(
        read_table("mart.fato_incidentes_diario"), [(20250303, 1, 1, 3, 11, 0, 3600.0)]
    )
    assert_rows(
        read_table("silver.audit_reconciliation"),
        [("2025-03", 11, 11, 11, 11, 11, True)],
    )
    assert_rows(
        read_table("mart.report_outages")["cluster_id", "incident_count"],
        [("INC0", 11)],
    )
    forecast_days = [(1, date(2025, 4, 1)), (7, date(2025, 4, 7))]
    for segment in ("produto", "categoria"):
        forecasts_df = read_table(f"mart.fato_previsoes_{segment}")
        assert_rows(forecasts_df["horizon_days", "target_day"], forecast_days)
    assert_rows(
        read_table("mart.live_daily_fact").select("qtd_incidentes"), [(11,), (1,)]
    )
    assert_rows(read_table("mart.live_spike_alerts").select("row_count"), [(11,)] * 4)
    assert_rows(read_table("mart.live_alert_storms").select("alert_rows"), [(10,)])
    assert_rows(
        read_table("mart.live_overdue_incidents").select("numero"), [("INC10",)]
    )

    (upload_dir / "closing.xlsx").write_bytes(
        make_workbook([HEADERS, source_values(make_incident("INC10"))])
    )
    for options in ([], ["--reset-bronze"]):
        main(
            [
                "run",
                "--config",
                str(config_path),
                *options,
                "--tasks",
                "landing",
                "bronze",
                "live",
            ]
        )
        assert_rows(
            read_table("mart.live_daily_fact").select("qtd_incidentes"), [(12,), (1,)]
        )
        assert read_table("mart.live_overdue_incidents").isEmpty()


def test_managed_storage_recovers_from_failed_integrity_check(spark):
    config = LakehouseConfig(
        Storage(schema_prefix=make_unique_prefix(), partition_by_day=True)
    )
    extract_df = deliveries(
        spark,
        [make_incident("INC1"), make_incident("INC2", aberto="2026-01-05 08:00:00")],
    )
    tasks = ["setup", "landing", "bronze", "silver", "gold"]
    report = Lakehouse(spark, config).run({"march": extract_df}, tasks)
    assert report.failed == "gold" and isinstance(report.error, IntegrityError)

    extended_lakehouse = Lakehouse(
        spark, replace(config, calendar=Period(HISTORY.first, date(2026, 1, 5)))
    )
    extended_lakehouse.run(tasks=["bronze", "gold"]).raise_for_failure()
    inventory_df = extended_lakehouse.inventory().filter(
        "table_name LIKE 'fato%' OR layer = 'bronze'"
    )
    assert_rows(
        inventory_df["row_count", "incident_count"], [(2, None), (2, None), (2, 2)]
    )

    current_incidents = CurrentIncidents(extended_lakehouse.silver)
    current_incidents.load(extended_lakehouse.deliveries())
    assert_rows(
        current_incidents.read().select("numero_incidente"), [("INC1",), ("INC2",)]
    )


def test_dimensions_fact_and_daily_tables_each_scan_silver_once(spark, monkeypatch):
    def read_with_counter(layer, table):
        df = original_read(layer, table)
        return read_counter.watch(df) if table == INCIDENTS_TABLE else df

    original_read = Layer.read
    read_counter = ReadCounter(spark)
    monkeypatch.setattr(Layer, "read", read_with_counter)
    lakehouse = Lakehouse(spark, LakehouseConfig(scratch_storage(spark)))
    lakehouse.run(
        {"march": deliveries(spark, [make_incident()])}, LAYER_TASKS
    ).raise_for_failure()
    assert read_counter.rows == 3


def test_silver_and_gold_outputs_match_across_combined_and_separate_runs(spark):
    # The invalid values are synthetic test data.
    rows = [make_incident(duracao=str(2**63 - 1))] * 2 + [
        make_incident(None, produto=None, categoria=None, duracao=None),
        make_incident("INC2", prioridade=None, grupo_designado=None, kpi_violado="SIM"),
        make_incident("INC3", produto="", aberto="2025-03-05 10:00:00"),
        make_incident("INC4", produto="Web", entrou_kpi=None),
    ]
    week = Period(date(2025, 3, 1), date(2025, 3, 7))
    lakehouse = Lakehouse(spark, LakehouseConfig(scratch_storage(spark), calendar=week))
    layer_by_table = dict.fromkeys(SERIES_TABLES, lakehouse.silver) | {
        DAILY_FACT_TABLE: lakehouse.gold
    }
    lakehouse.run({"march": deliveries(spark, rows)}, LAYER_TASKS).raise_for_failure()
    combined_run_rows = {
        table: collect_rows(layer.read(table))
        for table, layer in layer_by_table.items()
    }
    assert [len(table_rows) for table_rows in combined_run_rows.values()] == [21, 14, 4]

    for task in ("silver", "gold"):
        lakehouse.run(tasks=[task]).raise_for_failure()
    for table, layer in layer_by_table.items():
        assert_rows(layer.read(table), combined_run_rows[table])


def test_task_failure_skips_downstream_tasks(spark):
    lakehouse = Lakehouse(spark, LakehouseConfig(scratch_storage(spark)))
    report = lakehouse.run(
        {"march": deliveries(spark, [make_incident()]).drop("status")}
    )
    assert (report.completed, report.failed) == (("setup",), "landing")
    assert lakehouse.inventory().filter("written").isEmpty()
    with pytest.raises(MissingColumnsError):
        report.raise_for_failure()


def test_rejects_unknown_task(spark):
    with pytest.raises(ValueError, match="platinum"):
        Lakehouse(spark, LakehouseConfig()).run(tasks=["platinum"])


def test_example_config_matches_defaults():
    example_config = LakehouseConfig.from_file(
        Path(__file__).parents[1] / "config" / "example.toml"
    )
    assert replace(example_config, storage=Storage()) == LakehouseConfig()


@pytest.mark.parametrize(
    "text",
    [
        "quarantined = true",
        "[storage]\nmode = 'external'",
        "[calendar]\nlast = 2020-01-01",
    ],
)
def test_rejects_invalid_config(tmp_path, text):
    (tmp_path / "lake.toml").write_text(text)
    with pytest.raises(ValueError):
        LakehouseConfig.from_file(tmp_path / "lake.toml")


def test_cli_lists_and_runs_queries(spark, archives, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    output_path = str(tmp_path / "cardinalities")
    main(["query", "profile_cardinality", archives["sf0.001"], "--output", output_path])
    assert spark.read.parquet(output_path).count() == 6
