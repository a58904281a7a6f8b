"""Resolve the columns of a CSV file or worksheet from its header, given as an array of strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat,
    format_string,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from deskhouse.domain import KNOWN_HEADERS, REQUIRED_HEADERS
from deskhouse.sources.landing import EXTRA_CELLS


def missing_headers(header: Column) -> Column:
    """Return the required headers that have no exact match in ``header``."""
    return array_except(_required_headers(), header)


def header_error(header: Column) -> Column:
    """Return the rejection reason, or null if each required header appears exactly once."""
    missing = missing_headers(header)
    duplicates = F.filter(
        _required_headers(),
        lambda name: size(header) - size(array_remove(header, name)) > 1,
    )
    return coalesce(
        _format_name_list("missing headers", missing),
        _format_name_list("repeated headers", duplicates),
    )


def header_positions(header: Column) -> Column:
    """Return zero-based positions of ``known`` (-1 if absent) and named extra (``further``) columns."""
    known_headers = lit(list(KNOWN_HEADERS.values()))

    def resolve_extra_column(name: Column, position: Column) -> Column:
        prior_count = size(
            F.filter(F.slice(header, 1, position), lambda other: other == name)
        )
        suffixed_name = when(
            prior_count > 0, format_string("%s (%d)", name, prior_count + 1)
        )
        is_extra = (name != "") & (
            (prior_count > 0) | ~array_contains(known_headers, name)
        )
        column = struct(
            coalesce(suffixed_name, name).alias("header"), position.alias("position")
        )
        return when(is_extra, column)

    positions = transform(
        known_headers, lambda name: (array_position(header, name) - 1).cast("int")
    )
    extra_columns = array_compact(transform(header, resolve_extra_column))
    return struct(positions.alias("known"), extra_columns.alias("further"))


def extract_columns(fields: Column, positions: Column) -> list[Column]:
    """Extract known columns under their short names, plus extra cells. Empty values become null."""

    def get_value(position: Column) -> Column:
        return when(get(fields, position) != "", get(fields, position))

    def build_cell(column: Column) -> Column:
        return struct(
            column["header"].alias("header"),
            get_value(column["position"]).alias("value"),
        )

    return [
        *[
            get_value(positions["known"][index]).alias(name)
            for index, name in enumerate(KNOWN_HEADERS)
        ],
        transform(positions["further"], build_cell).alias(EXTRA_CELLS),
    ]


def _required_headers() -> Column:
    return lit(list(REQUIRED_HEADERS.values()))


def _format_name_list(label: str, names: Column) -> Column:
    return when(size(names) > 0, concat(lit(f"{label}: "), array_join(names, ", ")))
