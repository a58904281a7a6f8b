"""Row-level expressions over multiple columns."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)


def quoted(name: str) -> str:
    """Quote a name as a single identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Build aliased columns from a mapping of names to columns or literals."""
    return [lit(value).alias(name) for name, value in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into the given rows, which must share a schema."""
    return inline(array(*[struct(*alias_columns(row)) for row in rows]))


def text_digest(columns: Iterable[str]) -> Column:
    """Compute a SHA-256 digest of string columns for row comparison.

    Values are length-prefixed to distinguish nulls from empty strings and keep column boundaries
    unambiguous.
    """
    parts = []
    for name in map(quoted, columns):
        parts += [coalesce(octet_length(name), lit(-1)).cast("string"), col(name)]
    return unhex(sha2(concat_ws(":", *parts), 256))
