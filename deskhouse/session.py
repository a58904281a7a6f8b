"""Build a Spark session with the configuration the jobs expect."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Per-incident streaming state does not fit in executor heap memory. A stream records its state
# store provider in its checkpoint, so it can be resumed from any session.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}
# Spark defaults to 12-byte INT96 timestamps, which are slower to write and read.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **PARQUET_TIMESTAMP_SETTINGS,
    **ROCKSDB_STATE_SETTINGS,
}
# These only take effect at session creation. A run builds thousands of expressions and starts
# several streams, so disable call site capture and let the streams share the codegen cache.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Cluster settings take precedence over `SESSION_DEFAULTS`."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("deskhouse").config(map=merged_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_missing_settings(spark, SESSION_DEFAULTS)
    return spark


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of the settings that are not already set on the session.

    The settings are visible to other threads, so they must be safe for any concurrent job.
    """
    applied_keys = _apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
