"""An append-only log of small, versioned JSON files. The latest record is the current state."""

from typing import Any

from pyspark.sql import SparkSession

from deskhouse.storage import files


class Journal:
    """Job state persisted across runs. Records are immutable and written atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its record, or ``(0, {})`` if the journal is empty."""
        names = files.list_names(self._spark, self._folder)
        if not names:
            return 0, {}
        record = files.read_json(self._spark, files.join(self._folder, names[-1]))
        return int(names[-1].removesuffix(".json")), record

    def add(self, version: int, record: dict[str, Any]) -> None:
        """Append a record. Raises `FileExistsError` if another writer committed this version."""
        files.create_json(self._spark, self._folder, f"{version:010d}.json", record)
