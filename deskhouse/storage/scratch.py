"""Store intermediate results in the cluster's shared checkpoint directory.

Nothing is kept on executor disks or in executor memory, so results survive executor loss.
"""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from deskhouse.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[tuple[SparkSession, str] | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that is deleted when the application ends."""
    return files.create_application_folder(
        spark, _shared_folder(spark), f"deskhouse-{purpose}"
    )


def temporary_scratch_folder(
    spark: SparkSession, purpose: str
) -> AbstractContextManager[str]:
    """Create a shared folder that is deleted when the ``with`` block exits."""
    return files.temporary_folder(spark, _shared_folder(spark), f"deskhouse-{purpose}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this scope on exit, so repeated runs don't accumulate files.

    Within the scope, materialized data is read back through ``spark``. This detaches a micro-batch
    from its streaming session, where adaptive query execution may be disabled.
    """
    with temporary_scratch_folder(spark, "scope") as folder:
        token = _scope.set((spark, folder))
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, the result has size
    statistics and supports column pruning.
    """
    spark, parent = _scope.get() or (
        rows.sparkSession,
        scratch_folder(rows.sparkSession, "rows"),
    )
    folder = files.join(parent, files.unique_name("rows"))
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_beyond_scope(rows: DataFrame) -> DataFrame:
    """`materialize` a small result outside the scope, keeping it until the application ends."""
    token = _scope.set(None)
    try:
        return materialize(rows)
    finally:
        _scope.reset(token)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deskhouse-"))
    return sc.getCheckpointDir()
