"""End-to-end pipeline from uploaded files to the star schema and its downstream tables."""

import logging
import time
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deskhouse.concurrency import map_concurrently
from deskhouse.config import LakehouseConfig
from deskhouse.forecasting.features import build_forecast_examples
from deskhouse.forecasting.publishing import publish_forecasts, train_and_save
from deskhouse.operators.frames import core_count, union_all
from deskhouse.plans.dimensions import CATEGORY, PRODUCT
from deskhouse.plans.gold import GOLD_TABLES, build_gold, read_dimensions
from deskhouse.plans.inventory import inventory
from deskhouse.plans.silver import (
    CATEGORY_SERIES_TABLE,
    INCIDENTS_TABLE,
    PRODUCT_SERIES_TABLE,
    QUARANTINE_TABLE,
    SILVER_TABLES,
    SilverLayer,
)
from deskhouse.quality.audits import publish_audits
from deskhouse.quality.findings import update_findings
from deskhouse.quality.report import publish_exploration
from deskhouse.reports.publishing import publish_reports
from deskhouse.session import defaults
from deskhouse.sources.landing import LandingZone
from deskhouse.sources.uploads import land_uploads
from deskhouse.storage.catalog import Layer
from deskhouse.storage.scratch import materialize, scratch_scope
from deskhouse.streaming.bronze import BRONZE_TABLE, BronzeTable, as_deliveries
from deskhouse.streaming.facts import StreamingDailyFact
from deskhouse.streaming.intake import IngestionPipeline
from deskhouse.streaming.job import StreamingJob
from deskhouse.streaming.overdue import OverdueIncidents
from deskhouse.streaming.spikes import SpikeAlerts
from deskhouse.streaming.storms import AlertStorms

log = logging.getLogger(__name__)

CORE_TASKS = ("setup", "landing", "bronze", "exploration", "silver", "gold")
ALL_TASKS = (*CORE_TASKS, "audits", "reports", "forecast", "live")

FORECAST_SERIES = {PRODUCT_SERIES_TABLE: PRODUCT, CATEGORY_SERIES_TABLE: CATEGORY}
STREAMING_JOBS = (StreamingDailyFact, SpikeAlerts, AlertStorms, OverdueIncidents)

# Spark targets one scan task per core but often creates one extra, which becomes a straggler.
_SCAN_TASKS_PER_CORE = 3


@dataclass(frozen=True)
class RunReport:
    """Outcome of a pipeline run. Tasks after the failed one were not started."""

    completed: tuple[str, ...]
    failed: str | None = None
    error: Exception | None = None

    def raise_for_failure(self) -> None:
        if self.error:
            raise self.error


class Lakehouse:
    """The four layers of one environment. All state is persisted, so reruns are safe."""

    def __init__(self, spark: SparkSession, config: LakehouseConfig) -> None:
        self.spark = spark
        self.config = config
        layer_names = config.layers
        self.landing, self.bronze, self.silver, self.gold = (
            Layer(spark, config.storage, name)
            for name in (
                layer_names.landing,
                layer_names.bronze,
                layer_names.silver,
                layer_names.gold,
            )
        )

    @property
    def landing_zone(self) -> LandingZone:
        return LandingZone(self.spark, self.landing.folder())

    @property
    def bronze_table(self) -> BronzeTable:
        return BronzeTable(self.bronze, self.landing_zone)

    def run(
        self,
        extracts: Mapping[str, DataFrame] | None = None,
        tasks: Collection[str] = CORE_TASKS,
        reset_bronze: bool = False,
    ) -> RunReport:
        """Run the tasks in `ALL_TASKS` order, stopping at the first failure.

        Args:
            extracts: named DataFrames to land along with new uploads. Each name lands only once.
            reset_bronze: rebuild bronze from all landed files instead of ingesting incrementally.
        """
        if unknown := sorted(set(tasks) - set(ALL_TASKS)):
            raise ValueError(f"unknown tasks {unknown}: choose from {ALL_TASKS}")
        results = {}
        task_handlers = {
            "setup": self.set_up,
            "landing": lambda: self.land(extracts),
            "bronze": lambda: self.bronze_table.ingest(
                reset_bronze, self.config.files_per_batch
            ),
            "exploration": self.explore,
            "silver": lambda: self.build_silver(share_totals="gold" in tasks),
            "gold": lambda: self.build_gold(totals=results.get("silver")),
            "audits": self.publish_audits,
            "reports": self.publish_reports,
            "forecast": self.publish_forecast,
            "live": self.update_live_tables,
        }
        selected_tasks = tuple(task for task in ALL_TASKS if task in tasks)
        min_partitions = _SCAN_TASKS_PER_CORE * core_count(self.spark)
        scan_conf = {"spark.sql.files.minPartitionNum": str(min_partitions)}
        for index, task in enumerate(selected_tasks):
            log.info("starting task %s", task)
            start_time = time.monotonic()
            try:
                with scratch_scope(self.spark), defaults(self.spark, scan_conf):
                    results[task] = task_handlers[task]()
            except Exception as error:
                log.error("task %s failed: %s", task, error)
                return RunReport(selected_tasks[:index], task, error)
            log.info("task %s took %.1f s", task, time.monotonic() - start_time)
        return RunReport(selected_tasks)

    def set_up(self) -> None:
        """Create any missing schemas and folders."""
        for layer in (self.landing, self.bronze, self.silver, self.gold):
            layer.create()
        self.landing_zone.create()

    def land(self, extracts: Mapping[str, DataFrame] | None = None) -> None:
        zone = self.landing_zone
        land_uploads(zone, self.config.files_per_batch)
        for name, extract_df in (extracts or {}).items():
            zone.land(extract_df, name)

    def deliveries(self) -> DataFrame:
        """Read bronze as raw rows, the input to the quality, silver and report functions."""
        return as_deliveries(self.bronze.read(BRONZE_TABLE))

    def explore(self) -> None:
        config = self.config
        publish_exploration(
            self.bronze, self.deliveries(), config.rules, config.stable_from
        )

    def build_silver(self, share_totals: bool = False) -> DataFrame | None:
        """Rebuild silver. With ``share_totals``, return daily totals for `build_gold` to reuse."""
        silver = SilverLayer(self.silver, self.config.calendar, self.config.rules)
        return silver.build(self.deliveries(), self.config.quarantine, share_totals)

    def build_gold(self, totals: DataFrame | None = None) -> None:
        incidents_df = self.silver.read(INCIDENTS_TABLE)
        build_gold(
            self.gold,
            incidents_df,
            self.config.calendar,
            self.config.stable_keys,
            totals,
        )

    def publish_audits(self) -> None:
        publish_audits(self.deliveries(), self.silver, self.gold)
        update_findings(self.bronze, self.deliveries(), self.config.rules)
        self.bronze.replace(
            "upload_accounts",
            IngestionPipeline(self.bronze, self.landing_zone).accounts(),
        )

    def publish_reports(self) -> None:
        incidents_df = self.silver.read(INCIDENTS_TABLE)
        publish_reports(self.gold, self.deliveries(), incidents_df, self.config)

    def publish_forecast(self) -> None:
        """Retrain on the stable period and forecast from the last day of the calendar."""
        stable_period = self.config.stable_period
        dimensions = read_dimensions(self.gold)
        for table, segment in FORECAST_SERIES.items():
            series_df = self.silver.read(table)
            examples_df = materialize(
                build_forecast_examples(series_df, segment.column, stable_period.first)
            )
            models = train_and_save(self.gold, examples_df, segment)
            publish_forecasts(
                self.gold, models, examples_df, dimensions, stable_period.last, segment
            )

    def update_live_tables(self) -> None:
        """Run the streaming jobs on new bronze rows and publish their results."""
        bronze = self.bronze_table

        def run_job(job_class: type[StreamingJob]) -> None:
            job = job_class(self.gold, self.config.rules, feed=bronze.generation())
            job.run(as_deliveries(bronze.follow(self.config.files_per_batch)))
            self.gold.replace(f"live_{job.name}", job.result())

        map_concurrently(self.spark, run_job, STREAMING_JOBS)

    def inventory(self) -> DataFrame:
        """Summarize the current contents of each bronze, silver and star schema table."""
        quarantine_tables = [QUARANTINE_TABLE] if self.config.quarantine else []
        layer_tables = [
            (self.bronze, [BRONZE_TABLE]),
            (self.silver, [*SILVER_TABLES, *quarantine_tables]),
            (self.gold, GOLD_TABLES),
        ]
        return union_all(
            inventory(layer, tables).select(lit(layer.name).alias("layer"), "*")
            for layer, tables in layer_tables
        )

    def superseded_folders(self) -> list[str]:
        """List the stale folders left by rebuilds and resets, without deleting them."""
        layers = (self.bronze, self.silver, self.gold)
        return [folder for layer in layers for folder in layer.superseded_folders()]
