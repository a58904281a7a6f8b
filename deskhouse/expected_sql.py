"""Load the DuckDB reference SQL used to independently verify query results.

Each SQL file is named after its query and stored in the ``sql`` folder of the query's package. It
reads the archive tables as views. ``${name}`` expands to the SQL file of that name, as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    """Return a self-contained SELECT statement with all placeholders expanded."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_expected_sql(match.group(1))})", sql
    )
