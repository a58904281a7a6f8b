"""Read a folder as a file stream and run streaming queries over the available data."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

_DAYS_PER_CENTURY = 36525
_POLL_SECONDS = 0.05


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively.

    By default Spark ignores files over a week older than the newest one it has seen, which would
    skip extracts moved in with their original timestamp. That limit is effectively disabled here.
    """
    options = {"recursiveFileLookup": True, "maxFileAge": f"{_DAYS_PER_CENTURY}d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return spark.readStream.options(**options)


def run_available(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_one_batch(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume from the checkpoint and stop after one micro-batch, even if more data is pending.

    The "once" trigger would ignore the batch size limit. A processing-time trigger starts its
    first batch immediately, and this interval is long enough that a second never starts.
    """
    timed_writer = writer.trigger(processingTime=f"{_DAYS_PER_CENTURY} days")
    query = timed_writer.start(checkpointLocation=checkpoint_dir)
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if query.status["message"].startswith("Waiting"):
                break
    finally:
        query.stop()
