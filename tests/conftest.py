import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from deskhouse.session import build_session
from deskhouse.sources.landing import LandingZone
from deskhouse.storage.catalog import Layer, scratch_layer
from tests import odd_rows
from tests.builders import LARGE_DATA_SETTINGS, settings, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def archives(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return archive directories by name: three scale factors, edge cases and an empty archive."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{scale: str(data_root / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "odd": write_archive(
            tmp_path_factory.mktemp("odd"), odd_rows.generate_edge_case_tables()
        ),
        "empty": write_archive(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def archive(request: pytest.FixtureRequest, archives: dict[str, str]) -> str:
    """Return the archive directory selected by indirect parametrization."""
    return archives[request.param]


@pytest.fixture
def layer(spark: SparkSession) -> Layer:
    return scratch_layer(spark, "silver")


@pytest.fixture
def zone(spark: SparkSession, tmp_path: Path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing")).create()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
