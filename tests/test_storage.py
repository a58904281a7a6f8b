"""Table writes are atomic, and scratch files are written to the shared directory."""

from contextlib import suppress
from dataclasses import replace
from itertools import count
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, timestamp_seconds

from deskhouse.storage.catalog import EXTERNAL, Layer, Storage, managed_trial_layer
from deskhouse.storage.incremental import IncrementalTable
from deskhouse.storage.journal import Journal
from deskhouse.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
)
from tests.builders import settings, table
from tests.comparison import assert_rows, collect_rows

KEY_VALUE_SCHEMA = "key int, value string"


def inject_write_failure(df):
    """Return a DataFrame that raises an error partway through any write."""
    return df.withColumn("value", raise_error(col("value")).cast("string"))


def get_input_paths(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.fixture(params=["external", "managed"])
def any_layer(request, spark, layer):
    if request.param == "external":
        yield layer
    else:
        with managed_trial_layer(spark, "silver") as managed_layer:
            yield managed_layer


@pytest.mark.parametrize(
    ("mode", "root"), [(EXTERNAL, None), (EXTERNAL, " "), ("cloud", "/lake")]
)
def test_rejects_invalid_storage_config(mode, root):
    with pytest.raises(ValueError):
        Storage(mode, root)


def test_table_can_be_replaced_from_itself_with_new_schema(spark, any_layer):
    stored_df = any_layer.create().replace(
        "things", table(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")])
    )
    any_layer.replace(
        "things", stored_df.filter("key = 2").select("value").toDF("KPI Violado?")
    )
    assert any_layer.read("things").columns == ["KPI Violado?"]
    assert_rows(any_layer.read("things"), [("b",)])


def test_failed_replace_leaves_table_unchanged(spark, any_layer):
    stored_df = any_layer.replace("things", table(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    with pytest.raises(PySparkException):
        any_layer.replace("things", inject_write_failure(stored_df))
    assert_rows(any_layer.read("things"), [(1, "a")])
    assert [
        entry.name for entry in spark.catalog.listTables(any_layer.schema_name)
    ] == ["things"]


@pytest.mark.parametrize("by_day", [False, True])
def test_replace_is_atomic_when_any_sql_statement_fails(
    spark, any_layer, monkeypatch, by_day
):
    layer = replace(
        any_layer, storage=replace(any_layer.storage, partition_by_day=by_day)
    )
    original_sql, statements = spark.sql, []

    def fail_once(statement, *args):
        statements.append(statement)
        if len(statements) == fail_at:
            raise ConnectionError(statement)
        return original_sql(statement, *args)

    layer.replace("things", table(spark, "v0 int, day int", [(0, 1)]), day="day")
    monkeypatch.setattr(spark, "sql", fail_once)
    for fail_at in count(1):
        statements.clear()
        previous_rows = collect_rows(layer.read("things"))
        with suppress(ConnectionError):
            layer.replace(
                "things",
                table(spark, f"v{fail_at} int, day int", [(fail_at, 1)]),
                "day",
            )
        assert collect_rows(layer.read("things")) in (previous_rows, [(fail_at, 1)])
        if len(statements) < fail_at:
            break
    assert fail_at > 4 and collect_rows(layer.read("things")) == [(fail_at, 1)]


@pytest.mark.parametrize("by_day", [False, True])
def test_next_run_recovers_table_after_crash_during_replace(
    spark, any_layer, monkeypatch, by_day
):
    layer = replace(
        any_layer, storage=replace(any_layer.storage, partition_by_day=by_day)
    )
    original_sql = spark.sql

    def replace_and_crash(value: str, after_renames: int) -> None:
        statements = []

        def run_sql_until_crash(statement, *args):
            if sum("RENAME" in executed for executed in statements) == after_renames:
                raise ConnectionError(statement)
            statements.append(statement)
            return original_sql(statement, *args)

        df = table(spark, f"{value}_value string, day int", [(value, 1)])
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(spark, "sql", run_sql_until_crash)
            layer.replace("things", df, day="day")

    layer.replace(
        "things", table(spark, "value string, day int", [("first", 1)]), day="day"
    )
    replace_and_crash("second", after_renames=1)
    assert not layer.has("things")
    assert_rows(layer.create().read("things"), [("first", 1)])

    replace_and_crash("third", after_renames=2)
    layer.withdraw("things")
    assert not layer.create().has("things")


def test_partitioning_by_day_can_be_toggled(spark, any_layer):
    partitioned_layer = replace(
        any_layer, storage=replace(any_layer.storage, partition_by_day=True)
    )
    for version, target_layer in enumerate(
        [any_layer, partitioned_layer, partitioned_layer, any_layer]
    ):
        rows = [(f"v{version}", day) for day in (None, 20250303 + version)]
        stored_df = target_layer.replace(
            "things", table(spark, "value string, day int", rows), day="day"
        )
        assert_rows(stored_df, rows)
        [(file_path,)] = collect_rows(
            stored_df.filter("day > 0").select("_metadata.file_path")
        )
        assert (f"/day={20250303 + version}/" in file_path) == (
            target_layer is partitioned_layer
        )


def test_external_tables_are_stored_in_layer_directory_under_root(spark, layer):
    stored_df = layer.replace("things", table(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    layer_dir = Path(urlparse(layer.storage.root).path, layer.name)
    assert all(path.is_relative_to(layer_dir) for path in get_input_paths(stored_df))


def test_replace_with_same_schema_does_not_drop_table(spark, layer, monkeypatch):
    layer.replace("things", table(spark, "`KPI Violado?` string", [("NAO",)]))
    monkeypatch.delattr(Layer, "withdraw")
    stored_df = layer.replace(
        "things", table(spark, "`KPI Violado?` string", [("SIM",)])
    )
    assert_rows(stored_df, [("SIM",)])


def test_previous_version_is_retained_and_listed_as_superseded(spark, layer):
    df = table(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    previous_file = get_input_paths(layer.replace("things", df))[0]
    assert layer.superseded_folders() == []
    layer.replace("things", df)
    assert [Path(urlparse(uri).path) for uri in layer.superseded_folders()] == [
        previous_file.parent
    ]
    assert previous_file.exists()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("buckets", "keys"), [(None, [None, *range(12)]), (3, list(range(12)))]
)
def test_merge_upserts_and_deletes_by_key(spark, layer, buckets, keys):
    rng = Random(4)
    expected = {}
    for batch_id in range(5):
        changes = [
            (key, f"v{batch_id}", rng.random() < 0.3) for key in rng.sample(keys, 8)
        ]
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        incremental_table = IncrementalTable(
            layer, "things", ["key"], buckets, compact_after=2
        )
        incremental_table.merge(
            table(spark, f"{KEY_VALUE_SCHEMA}, gone boolean", changes),
            batch_id,
            delete="gone",
        )
        assert_rows(
            incremental_table.read(), [pair for pair in expected.items() if pair[1]]
        )


def test_append_is_idempotent_per_batch_id(spark, layer):
    incremental_table = IncrementalTable(layer, "things")
    for batch_id in (0, 1, 1, 0):
        incremental_table.append(
            table(spark, KEY_VALUE_SCHEMA, [(batch_id, "a")]), batch_id
        )
    assert_rows(incremental_table.read(), [(0, "a"), (1, "a")])


def test_appends_are_compacted(spark, layer):
    incremental_table = IncrementalTable(layer, "things", compact_after=1)
    for batch_id in (0, 1, 2, 2, 3):
        incremental_table.append(
            table(spark, KEY_VALUE_SCHEMA, [(batch_id, "a")]), batch_id
        )
    assert_rows(incremental_table.read(), [(batch_id, "a") for batch_id in range(4)])
    assert len({path.parent for path in get_input_paths(incremental_table.read())}) == 2


def test_failed_merge_leaves_table_readable(spark, layer):
    incremental_table = IncrementalTable(layer, "things", ["key"])
    incremental_table.replace(table(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    snapshot_df = incremental_table.read()
    update_df = table(spark, KEY_VALUE_SCHEMA, [(1, "b")])
    with pytest.raises(PySparkException):
        incremental_table.merge(inject_write_failure(materialize(update_df)), batch=1)
    assert_rows(incremental_table.read(), [(1, "a")])
    incremental_table.merge(update_df, batch=1)
    assert_rows(incremental_table.read(), [(1, "b")])
    assert_rows(snapshot_df, [(1, "a")])


def test_append_rejects_mismatched_columns(spark, layer):
    incremental_table = IncrementalTable(layer, "things")
    incremental_table.append(table(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    with pytest.raises(ValueError, match="has the columns"):
        incremental_table.append(table(spark, "key int", [(2,)]))


def test_journal_rejects_duplicate_sequence_number(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.add(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        journal.add(1, {"writer": "second"})
    assert journal.latest() == (1, {"writer": "first"})


def test_scratch_scope_uses_checkpoint_directory_and_removes_only_its_own_files(spark):
    unscoped_paths = get_input_paths(materialize(spark.range(3)))
    checkpoint_uri = spark.conf.get(
        CHECKPOINT_SETTING, spark.sparkContext.getCheckpointDir()
    )
    checkpoint_dir = Path(urlparse(checkpoint_uri).path)
    with scratch_scope(spark):
        scoped_paths = get_input_paths(materialize(spark.range(3)))
        assert scoped_paths and all(
            path.is_relative_to(checkpoint_dir) and path.exists()
            for path in scoped_paths
        )
    assert not any(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in unscoped_paths)


def test_cluster_requires_shared_checkpoint_directory():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=stub_context), "anything")


def test_timestamps_are_stored_as_int64_unless_overridden_by_session_config(
    spark, layer
):
    def write_and_get_physical_type() -> str:
        stored_df = layer.replace(
            "times", spark.range(1).select(timestamp_seconds("id").alias("t"))
        )
        return (
            pq.read_metadata(urlparse(stored_df.inputFiles()[0]).path)
            .schema[0]
            .physical_type
        )

    config_key = "spark.sql.parquet.outputTimestampType"
    with settings(spark, {config_key: "INT96"}):
        assert write_and_get_physical_type() == "INT96"
        spark.conf.unset(config_key)
        assert write_and_get_physical_type() == "INT64"
