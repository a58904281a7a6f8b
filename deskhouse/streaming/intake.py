"""Ingest uploads into bronze in one call and report per-file reconciliation metrics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, count_if, length, lit

from deskhouse.domain import REQUIRED_HEADERS
from deskhouse.functions.numbers import sum_or_zero
from deskhouse.functions.rows import explode_rows, alias_columns, quoted
from deskhouse.operators.frames import union_all
from deskhouse.sources.landing import IS_WHOLE_FILE, METADATA_COLUMNS, LandingZone
from deskhouse.sources.uploads import land_uploads, read_processed_uploads
from deskhouse.storage.catalog import Layer
from deskhouse.streaming.bronze import BronzeTable


@dataclass(frozen=True)
class IngestionPipeline:
    """Loads uploads through a landing zone into a layer's bronze table."""

    layer: Layer
    zone: LandingZone

    def run(self, files_per_batch: int = 10_000) -> None:
        """Ingest new uploads into bronze. Safe to retry after any failure."""
        land_uploads(self.zone, files_per_batch)
        BronzeTable(self.layer, self.zone).ingest(files_per_batch=files_per_batch)

    def accounts(self) -> DataFrame:
        """Return rejection and bronze ingestion metrics for each uploaded ``source_file``."""
        required_columns = [
            F.col(quoted(header)) for header in REQUIRED_HEADERS.values()
        ]
        row_metrics = {
            "cells": sum(col.isNotNull().cast("int") for col in required_columns),
            "chars": sum(
                coalesce(length(col), lit(0)).cast("bigint") for col in required_columns
            ),
        }
        input_dfs = [
            read_processed_uploads(self.zone).withColumn("is_upload", lit(True)),
            self.zone.read_refused().select("source_file", IS_WHOLE_FILE),
            self._bronze().select("source_file", *alias_columns(row_metrics)),
        ]
        metrics_df = (
            union_all(input_dfs)
            .groupBy("source_file")
            .agg(
                bool_or("is_upload").alias("is_upload"),
                (count_if(IS_WHOLE_FILE) > 0).alias("refused"),
                count_if(~F.col(IS_WHOLE_FILE)).alias("refused_records"),
                count("cells").alias("row_count"),
                sum_or_zero("cells").alias("filled_cells"),
                sum_or_zero("chars").alias("total_chars"),
            )
        )
        return metrics_df.filter("is_upload").drop("is_upload")

    def further_cells(self) -> DataFrame:
        """Unpivot non-null values in bronze's extra columns, with ingest run and incident number."""
        bronze_df = self._bronze()
        standard_columns = {*REQUIRED_HEADERS.values(), *METADATA_COLUMNS}
        extra_columns = {
            name: F.col(quoted(name))
            for name in bronze_df.columns
            if name not in standard_columns
        }
        unpivoted_cells = explode_rows(
            {"column_name": name, "cell_value": value}
            for name, value in (extra_columns or {"": lit(None).cast("string")}).items()
        )
        id_columns = alias_columns(
            {"ingest_run": F.col("_ingest_run"), "numero": F.col("Número")}
        )
        return bronze_df.select(*id_columns, unpivoted_cells).dropna(
            subset=["cell_value"]
        )

    def _bronze(self) -> DataFrame:
        return BronzeTable(self.layer, self.zone).read()
