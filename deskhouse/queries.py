"""Registry of built-in queries by name. Each takes a SparkSession and an archive directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deskhouse.forecasting import queries as forecasting
from deskhouse.plans import queries as plans
from deskhouse.quality import queries as quality
from deskhouse.reports import queries as reports
from deskhouse.sources import queries as sources
from deskhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sources, streaming, quality, plans, reports, forecasting)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
