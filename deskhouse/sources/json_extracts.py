"""Read JSON Lines extracts: one object per line, keyed by source headers."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    col,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    struct,
    transform,
    when,
)

from deskhouse.domain import KNOWN_HEADERS
from deskhouse.sources.landing import EXTRA_CELLS, IS_WHOLE_FILE, REASON, REJECTED_TEXT
from deskhouse.storage.listing import read_files, source_file

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized to avoid collisions with extract data.
_SENTINEL = f"mark{uuid.uuid4().hex}"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_FRACTION = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,\]}])"
# Captures the text before the next number with a fraction or exponent, at any depth, and the number.
_NEXT_FRACTION = rf'\G((?:{_STRING}|[^"\d-]++|-?\d++(?![.eE]))*+)({_FRACTION})'


def screen_json_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Apply `screen_json` to files, adding ``source_file``. Large files are split across tasks."""
    lines = read_files(spark, uris, "text", lineSep="\n")
    return screen_json(lines.select(source_file(lines), col("value").alias("payload")))


def screen_json(lines: DataFrame) -> DataFrame:
    """Parse and validate JSON for the landing zone, returning one row per line.

    Strings are decoded and other values are returned as compact JSON. Duplicate keys resolve to
    the last value. Columns other than ``payload`` are kept as lineage.
    """
    lineage = [name for name in lines.columns if name != "payload"]
    # from_json would turn 31536000.0 into 3.1536E7, so quote such numbers with a sentinel prefix.
    line = regexp_replace("payload", _NEXT_FRACTION, f'$1"{_SENTINEL}$2"')
    # from_json also ignores anything after the first value. Wrap the line in an array, followed by
    # a sentinel element that the parser only reaches if the line is complete.
    wrapped = concat(lit("["), line, lit(f',{{"{_SENTINEL}":1}}]'))
    parsed, record, keys, values = map(col, ["parsed", "record", "keys", "values"])
    is_complete = (array_size(parsed) == 2) & map_contains_key(
        get(parsed, 1), _SENTINEL
    )

    def get_value(header: Column | str) -> Column:
        return get(values, array_position(keys, header).cast("int") - 1)

    def build_cell(header: Column) -> Column:
        return struct(header.alias("header"), get_value(header).alias("value"))

    extra_keys = array_except(keys, lit(list(KNOWN_HEADERS.values())))
    string_values = transform(map_values(record), _strip_sentinel)
    return (
        lines.withColumn(
            "parsed", from_json(wrapped, "array<map<string, string>>", _STRICT_JSON)
        )
        .withColumn("record", when(is_complete, get(parsed, 0)))
        .withColumns(
            {"keys": reverse(map_keys(record)), "values": reverse(string_values)}
        )
        .select(
            *lineage,
            *[get_value(header).alias(name) for name, header in KNOWN_HEADERS.items()],
            transform(extra_keys, build_cell).alias(EXTRA_CELLS),
            when(keys.isNull(), "not one complete JSON object").alias(REASON),
            when(keys.isNull(), col("payload")).alias(REJECTED_TEXT),
            lit(False).alias(IS_WHOLE_FILE),
        )
    )


def _strip_sentinel(value: Column) -> Column:
    stripped = regexp_replace(value, f'^{_SENTINEL}|"{_SENTINEL}([^"]*)"', "$1")
    return when(value.contains(_SENTINEL), stripped).otherwise(value)
