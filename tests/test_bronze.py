"""Bronze ingests every landed row exactly once, despite failures or changes between and during runs."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from deskhouse.streaming.bronze import BRONZE_TABLE, BronzeTable, as_deliveries
from tests.builders import HEADERS
from tests.comparison import assert_rows, collect_records


def drop(zone, number: str, **overrides) -> Path:
    """Write a single-incident Parquet file to the landing zone, as an upstream system would."""
    file = Path(zone.incidents_folder, f"{number}.parquet")
    pq.write_table(
        pa.Table.from_pylist([dict.fromkeys(HEADERS, number) | overrides]), file
    )
    return file


def assert_ingest_runs(bronze: BronzeTable, expected_runs: dict[str, int]) -> None:
    assert_rows(bronze.read().select("Número", "_ingest_run"), expected_runs.items())


@pytest.fixture
def bronze(layer, zone) -> BronzeTable:
    return BronzeTable(layer, zone)


def test_ingest_preserves_headers_and_adds_lineage(bronze, zone):
    bronze.ingest()
    assert_ingest_runs(bronze, {})
    drop(zone, "INC1")
    bronze.ingest()
    assert bronze.read().columns[: len(HEADERS)] == HEADERS
    [row] = collect_records(as_deliveries(bronze.read()))
    assert row["source_file"] == row["_source_file"] and row["source_file"].endswith(
        "INC1.parquet"
    )
    assert row["landed_at"] == row["_ingested_at"] is not None


def test_schema_evolution_persists_new_column(bronze, zone):
    for number, extra_columns in [
        ("INC1", {}),
        ("INC2", {"Nova coluna (v1.2)": "x"}),
        ("INC3", {}),
    ]:
        drop(zone, number, **extra_columns)
        bronze.ingest()
    bronze_df = bronze.read().select("Número", "`Nova coluna (v1.2)`")
    assert_rows(bronze_df, [("INC1", None), ("INC2", "x"), ("INC3", None)])


def test_file_arriving_during_ingest_keeps_new_column(bronze, zone, monkeypatch):
    def get_columns_then_land_file(deliveries, get_columns=zone.columns):
        columns = get_columns(deliveries)
        drop(zone, "INC2 {a,b} [1]*", Impacto="Alto")
        return columns

    drop(zone, "INC1")
    with monkeypatch.context() as patch:
        patch.setattr(zone, "columns", get_columns_then_land_file)
        bronze.ingest()
    bronze.ingest()
    bronze_df = bronze.read().select("Número", "Impacto", "_ingest_run")
    assert_rows(bronze_df, [("INC1", None, 1), ("INC2 {a,b} [1]*", "Alto", 2)])


def test_ingests_file_with_old_modification_time(bronze, zone):
    drop(zone, "INC1")
    bronze.ingest()
    os.utime(drop(zone, "INC2"), (1e9, 1e9))
    bronze.ingest()
    assert_ingest_runs(bronze, {"INC1": 1, "INC2": 2})


def test_resumes_stopped_run(bronze, zone):
    for mtime_offset, number in enumerate(["INC1", "INC2", "INC3"]):
        os.utime(drop(zone, number), (1e9 + mtime_offset, 1e9 + mtime_offset))
    bronze.ingest(files_per_batch=1, one_batch=True)
    assert_ingest_runs(bronze, {"INC1": 1})
    bronze.ingest(files_per_batch=1)
    assert_ingest_runs(bronze, {"INC1": 1, "INC2": 2, "INC3": 2})


def test_failed_batch_is_not_committed_and_is_retried(bronze, zone):
    os.utime(drop(zone, "INC1"), (1e9, 1e9))
    drop(zone, "INC2")
    corrupt_file = drop(zone, "INC3")
    bronze.ingest(files_per_batch=1, one_batch=True)

    original_bytes = corrupt_file.read_bytes()
    corrupt_file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(StreamingQueryException):
        bronze.ingest()
    committed_file = Path(urlparse(bronze.read().inputFiles()[0]).path)
    committed_file.with_name("part-of-a-lost-task.parquet").write_bytes(
        committed_file.read_bytes()
    )
    assert_ingest_runs(bronze, {"INC1": 1})

    corrupt_file.write_bytes(original_bytes)
    bronze.ingest()
    assert_ingest_runs(bronze, {"INC1": 1, "INC2": 3, "INC3": 3})


def test_reset_reingests_landing_files_without_modifying_them(bronze, layer, zone):
    landing_file = drop(zone, "INC1")
    original_bytes = landing_file.read_bytes()
    bronze.ingest()
    generation = bronze.generation()
    bronze.ingest(reset=True)
    assert_ingest_runs(bronze, {"INC1": 2})
    assert (
        bronze.generation() != generation
        and landing_file.read_bytes() == original_bytes
    )
    assert layer.superseded_folders() == [layer.folder(BRONZE_TABLE, generation)]


def test_non_string_column_raises_error_with_column_name(bronze, zone):
    drop(zone, "INC1", Duração=3600)
    with pytest.raises(ValueError, match="Duração"):
        bronze.ingest()
