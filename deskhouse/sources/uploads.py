"""Ingest each file in the uploads folder into the landing zone exactly once.

All formats share one write-ahead log, the *intake* log. A batch is logged before any of its files
is opened, and its output names are derived from the batch name, so an interrupted run resumes with
the same files. Every file is either landed or rejected, except those whose name starts with a dot
or an underscore, which are treated as incomplete uploads.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from deskhouse.concurrency import map_concurrently
from deskhouse.sources.csv_files import screen_csv_files
from deskhouse.sources.json_extracts import screen_json_files
from deskhouse.sources.landing import LandingZone, refused_files
from deskhouse.sources.parquet_files import screen_parquet_files
from deskhouse.sources.workbooks import screen_workbook_files
from deskhouse.storage import files
from deskhouse.storage.listing import (
    limit_listing_parallelism,
    build_file_table,
    list_files,
    tune_for_small_files,
)
from deskhouse.storage.scratch import scratch_scope

READERS = {
    "csv": screen_csv_files,
    "json": screen_json_files,
    "jsonl": screen_json_files,
    "parquet": screen_parquet_files,
    "xlsx": screen_workbook_files,
}
_UNSUPPORTED_FORMAT = "other"
_reject_unsupported = partial(
    refused_files, reason=f"unsupported format: use {', '.join(READERS)}"
)


def land_uploads(zone: LandingZone, files_per_batch: int = 10_000) -> None:
    """Ingest the files uploaded since the last call, leaving the source files unchanged."""
    spark = zone.spark
    batches = files.list_names(zone.spark, zone.intake_folder)
    for batch in batches[-1:]:
        logged_df = spark.read.parquet(files.join(zone.intake_folder, batch))
        _land_batch(zone, batch, [uri for [uri] in logged_df.collect()])

    uploads_df = build_file_table(spark, list_files(spark, zone.uploads_folder))
    new_uris = sorted(
        uri for [uri] in uploads_df.subtract(read_processed_uploads(zone)).collect()
    )
    for batch_id, start in enumerate(
        range(0, len(new_uris), files_per_batch), start=len(batches)
    ):
        batch = f"uploads-{batch_id:08d}"
        uris = new_uris[start : start + files_per_batch]
        with files.drafted(
            spark, zone.folder, files.join(zone.intake_folder, batch)
        ) as staging_path:
            build_file_table(spark, uris).coalesce(1).write.parquet(staging_path)
        _land_batch(zone, batch, uris)


def read_processed_uploads(zone: LandingZone) -> DataFrame:
    """Return the ``source_file`` of every upload recorded in the intake log."""
    folders = (
        [zone.intake_folder] if files.exists(zone.spark, zone.intake_folder) else []
    )
    return zone.spark.read.schema("source_file string").parquet(
        *folders, recursiveFileLookup=True
    )


def _land_batch(zone: LandingZone, batch: str, uris: Sequence[str]) -> None:
    uris_by_format = defaultdict(list)
    for uri in uris:
        extension = PurePosixPath(uri).suffix[1:].lower()
        uris_by_format[
            extension if extension in READERS else _UNSUPPORTED_FORMAT
        ].append(uri)

    def land_format(fmt: str) -> None:
        if not zone.holds(delivery := f"{batch}-{fmt}"):
            with scratch_scope(zone.spark):
                validated_df = READERS.get(fmt, _reject_unsupported)(
                    zone.spark, uris_by_format[fmt]
                )
                zone.receive(
                    validated_df.withColumn("landed_at", current_timestamp()), delivery
                )

    # Apply the settings outside the threads, or the first reader to finish would reset them for all.
    with tune_for_small_files(zone.spark), limit_listing_parallelism(zone.spark):
        map_concurrently(zone.spark, land_format, uris_by_format)
