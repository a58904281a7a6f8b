"""Report row and incident counts for a layer's tables, computed from the stored data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from deskhouse.functions.numbers import sum_or_zero
from deskhouse.functions.rows import alias_columns
from deskhouse.operators.frames import constant_rows, union_all
from deskhouse.storage.catalog import Layer

_COUNT_COLUMN = "qtd_incidentes"


def inventory(layer: Layer, tables: Iterable[str]) -> DataFrame:
    """Return ``written`` and ``row_count`` per table, plus ``incident_count`` for aggregates."""
    return union_all(_summarize_table(layer, table) for table in tables)


def _summarize_table(layer: Layer, table: str) -> DataFrame:
    null_metrics = dict.fromkeys(
        ["row_count", "incident_count"], lit(None).cast("bigint")
    )
    summary = {"table_name": table, "written": False, **null_metrics}
    if not layer.has(table):
        return constant_rows(layer.spark, [summary])
    df = layer.read(table)
    summary |= {"written": True, "row_count": count("*")}
    if _COUNT_COLUMN in df.columns:
        summary["incident_count"] = sum_or_zero(_COUNT_COLUMN)
    return df.agg(*alias_columns(summary))
