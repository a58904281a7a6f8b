"""Every query with a SQL equivalent matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from deskhouse.expected_sql import load_expected_sql, has_expected_sql
from deskhouse.queries import QUERIES
from tests.builders import LARGE_DATA_SETTINGS
from tests.comparison import assert_matches_sql

# Simulate an externally configured session: no broadcast joins, ANSI mode off, non-UTC time zone.
NON_DEFAULT_SETTINGS = {
    **LARGE_DATA_SETTINGS,
    "spark.sql.ansi.enabled": False,
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, archives):
    """Run the selected test cases concurrently, since a single case leaves most cores idle."""
    sessions = {"own": spark, "foreign": spark.newSession()}
    for key, value in NON_DEFAULT_SETTINGS.items():
        sessions["foreign"].conf.set(key, value)

    def compare(name: str, archive: str, session: str) -> None:
        data_dir = archives[archive]
        assert_matches_sql(
            QUERIES[name](sessions[session], data_dir),
            load_expected_sql(name),
            data_dir,
        )

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            item.name: pool.submit(compare, **item.callspec.params)
            for item in selected_items
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("archive", "session"),
    [("sf0.001", "own"), ("odd", "own"), ("odd", "foreign"), ("empty", "own")],
)
@pytest.mark.parametrize("name", [name for name in QUERIES if has_expected_sql(name)])
def test_query_matches_expected_sql(request, comparisons, name, archive, session):
    comparisons[request.node.name].result()
