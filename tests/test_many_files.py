"""Test that per-file overhead stays low for many small uploads. All extracts are synthetic."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql.functions import substring_index

from deskhouse.operators.frames import core_count
from deskhouse.sources import csv_files
from deskhouse.sources.archive import restore_files, restored_file_id
from deskhouse.sources.uploads import land_uploads
from deskhouse.sources.workbooks import screen_workbook_files
from deskhouse.storage import files
from deskhouse.storage.listing import list_files, read_files
from tests.builders import (
    HEADERS,
    make_csv_text,
    make_incident,
    settings,
    source_values,
    table,
    make_workbook,
)
from tests.comparison import assert_rows

ARCHIVED_FILE_SCHEMA = "file_id bigint, content binary"


def count_jvm_calls(spark, action: Callable[[], object]) -> int:
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send_command = client.send_command

    def send_command_spy(command: str, *args, **kwargs):
        commands.append(command)
        return original_send_command(command, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(client, "send_command", send_command_spy)
        action()
    return sum(command.startswith("c") for command in commands)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_restore_preserves_bytes_on_mounted_and_unmounted_storage(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(files, "mounted_path", lambda *args: None)
    rows = [(1, b"\xff\0\r"), (-2, b"twice"), (-2, b"twice"), (3, None)]
    folder = f"file://{tmp_path}/my uploads"
    restore_files(table(spark, ARCHIVED_FILE_SCHEMA, rows), folder, "xlsx")
    uris = list_files(spark, folder)
    assert all(uri.endswith(".xlsx") for uri in uris)
    restored_df = read_files(spark, uris, "binaryFile").select(
        restored_file_id("path"), "content"
    )
    assert_rows(
        restored_df, [("1", b"\xff\0\r\n"), ("-2", b"twice\ntwice\n"), ("3", b"\n")]
    )


def test_restoring_and_listing_avoid_per_file_jvm_calls(spark, tmp_path):
    archived_df = table(
        spark, ARCHIVED_FILE_SCHEMA, [(file_id, b"x") for file_id in range(1000)]
    )
    folder = str(tmp_path / "uploads")
    assert (
        count_jvm_calls(spark, lambda: restore_files(archived_df, folder, "csv")) < 1000
    )
    assert count_jvm_calls(spark, lambda: list_files(spark, folder)) < 100
    assert sum(path.is_file() for path in Path(folder).rglob("*")) == 1000


def test_small_uploads_are_compacted_into_few_landing_files(spark, zone):
    num_uploads = 8 * core_count(spark)
    for index in range(num_uploads):
        Path(zone.uploads_folder, f"{index}.json").write_text('{"Status": "Encerrado"}')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
        land_uploads(zone)
    assert zone.read().count() == num_uploads
    assert files.count_input_files(zone.read()) <= 2 * core_count(spark)


def test_only_large_csv_files_are_split_into_chunks(spark, tmp_path, monkeypatch):
    row_counts = {"small.csv": 2, "large.csv": 3000}
    chunked_files = set()
    original_split = csv_files._pieces

    def split_spy(lines_df, lines_per_piece):
        chunked_files.update(Path(uri).name for uri in lines_df.inputFiles())
        return original_split(lines_df, lines_per_piece)

    monkeypatch.setattr(csv_files, "_pieces", split_spy)
    for name, num_rows in row_counts.items():
        content = make_csv_text([HEADERS, *[source_values(make_incident())] * num_rows])
        (tmp_path / name).write_bytes(content.encode())
    screened_df = csv_files.screen_csv_files(spark, list_files(spark, str(tmp_path)))
    per_file = screened_df.filter("reason IS NULL").groupBy(
        substring_index("source_file", "/", -1)
    )
    assert_rows(per_file.count(), row_counts.items())
    assert chunked_files == {"large.csv"}


def test_workbook_screening_avoids_per_file_size_lookups(spark, tmp_path):
    content = make_workbook([HEADERS, source_values(make_incident())])
    for index in range(201):
        (tmp_path / f"{index}.xlsx").write_bytes(content)
    uris = list_files(spark, str(tmp_path))
    single_file_calls = count_jvm_calls(
        spark, lambda: screen_workbook_files(spark, uris[:1])
    )
    assert count_jvm_calls(
        spark, lambda: screen_workbook_files(spark, uris)
    ) < single_file_calls + 2 * len(uris)
