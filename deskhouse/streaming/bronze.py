"""Ingest landed rows into bronze exactly once, as strings with source headers and lineage."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit

from deskhouse.functions.parsing import parse_timestamp
from deskhouse.session import defaults
from deskhouse.sources.landing import (
    LANDED_COLUMNS,
    LandingZone,
    text_schema,
    with_short_names,
)
from deskhouse.storage import files
from deskhouse.storage.catalog import GENERATION, Layer
from deskhouse.storage.journal import Journal
from deskhouse.streaming.runner import (
    create_file_stream_reader,
    run_available,
    run_one_batch,
)

BRONZE_TABLE = "incidentes"

# With the default open cost of 4 MB per file, every task would get the same number of landing
# files, and the largest would all go to the first task, causing skew.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}


@dataclass(frozen=True)
class _GenerationState:
    """State persisted between runs: known columns and the deliveries last scanned for new ones."""

    name: str
    columns: Sequence[str] = LANDED_COLUMNS
    inspected: Sequence[str] = ()


class BronzeTable:
    """An append-only catalog table loaded from a landing zone.

    Spark's file sink records each batch in a commit log, so readers never see a partial batch and
    restarts write no duplicates. The data, checkpoint and tracked schema belong to one
    *generation*. A reset starts a new generation, which discards all three in a single step.
    """

    def __init__(
        self, layer: Layer, landing: LandingZone, table: str = BRONZE_TABLE
    ) -> None:
        self._layer = layer
        self._landing = landing
        self._table = table
        self._runs = Journal(layer.spark, layer.folder(table, "_runs"))

    def read(self) -> DataFrame:
        return self._layer.read(self._table)

    def generation(self) -> str:
        """Return the current generation name, which changes on every reset."""
        last_run, record = self._runs.latest()
        if not last_run:
            raise FileNotFoundError(f"nothing has been ingested into {self._table}")
        return _GenerationState(**record).name

    def follow(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the committed rows of the current generation as a stream."""
        data_path = self._layer.folder(self._table, self.generation(), "data")
        reader = create_file_stream_reader(self._layer.spark, files_per_batch)
        return reader.schema(self.read().schema).parquet(data_path)

    def ingest(
        self,
        reset: bool = False,
        files_per_batch: int | None = None,
        one_batch: bool = False,
    ) -> None:
        """Append the files that have landed since the last run, then stop.

        New columns are added to the table schema and are null for existing rows. A delivery that
        lands mid-run is deferred to the next run, which inspects its schema first.

        Args:
            reset: start from an empty table and re-ingest every landed file.
            files_per_batch: maximum files per micro-batch, to limit the work lost on interruption.
            one_batch: stop after the first micro-batch. The next run resumes from the checkpoint.
        """
        last_run, record = self._runs.latest()
        if reset or not last_run:
            record = {"name": files.unique_name(GENERATION)}
        spark = self._layer.spark
        folder = self._layer.folder(self._table, record["name"])
        markers_path = files.join(folder, "ingested")
        pending = sorted(
            set(self._landing.deliveries()) - set(files.list_names(spark, markers_path))
        )
        generation = self._widened(_GenerationState(**record), pending)
        self._runs.add(last_run + 1, asdict(generation))

        reader = create_file_stream_reader(spark, files_per_batch).schema(
            text_schema(generation.columns)
        )
        landed_df = reader.parquet(
            files.join(self._landing.incidents_folder, files.glob_for_names(pending))
        )
        bronze_df = landed_df.withColumns(
            {
                "_ingested_at": current_timestamp(),
                "_source_file": col("_metadata.file_path"),
                "_ingest_run": lit(last_run + 1),
            }
        )
        data_path = files.join(folder, "data")
        run_query = run_one_batch if one_batch else run_available
        writer = bronze_df.writeStream.format("parquet").option("path", data_path)
        with defaults(spark, _SMALL_FILE_SETTINGS):
            run_query(writer, files.join(folder, "progress"))
        self._layer.attach(self._table, data_path, bronze_df.schema)
        if not one_batch:
            # The streaming checkpoint already prevents duplicates. These markers only save later
            # runs from listing and opening the full history.
            for delivery in pending:
                files.make_folder(spark, files.join(markers_path, delivery))

    def _widened(
        self, generation: _GenerationState, deliveries: Sequence[str]
    ) -> _GenerationState:
        """Merge new columns into the schema, skipping deliveries an interrupted run inspected."""
        uninspected = sorted(set(deliveries) - set(generation.inspected))
        known_columns = {name.lower() for name in generation.columns}
        incoming_columns = self._landing.columns(uninspected) if uninspected else []
        new_columns = [
            name for name in incoming_columns if name.lower() not in known_columns
        ]
        return _GenerationState(
            generation.name, [*generation.columns, *new_columns], deliveries
        )


def as_deliveries(bronze_df: DataFrame) -> DataFrame:
    """Convert bronze rows to job input, with short column names and a ``landed_at`` timestamp."""
    return with_short_names(bronze_df).withColumns(
        {
            "landed_at": coalesce(parse_timestamp(col("landed_at")), "_ingested_at"),
            "source_file": coalesce("source_file", "_source_file"),
        }
    )
