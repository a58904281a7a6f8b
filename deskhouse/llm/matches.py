"""Find regex matches and their offsets, using only Spark built-ins."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    concat_ws,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from deskhouse.llm.arrays import exclusive_scan, let

CONTEXT_CHARS = 40


def find_all(text: Column, pattern: str) -> Column:
    """Find all leftmost non-overlapping matches. ``pattern`` must never match an empty string.

    Each match has a ``value``, ``start`` and ``end`` offsets in code points, and ``before`` and
    ``after`` context, up to `CONTEXT_CHARS` or the adjacent match. Null text has no matches.

    Spark only exposes the position of the first match, so offsets are derived from the lengths of
    the matches and the gaps between them.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(gap_offset: Column, i: Column) -> Column:
            start = gap_offset + length(gaps[i])
            return struct(
                values[i].alias("value"),
                start.alias("start"),
                (start + length(values[i])).alias("end"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(exclusive_scan(strides, operator.add), build_match)

    def locate_or_empty(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_or_empty)


def drop_nested_spans(spans: Column, in_base_only: bool = False) -> Column:
    """Sort spans by position and drop those contained in another, unless flagged ``is_base``."""

    def get_enclosing_end(span: Column) -> Column:
        return (
            when(span["is_base"], span["end"]).otherwise(0)
            if in_base_only
            else span["end"]
        )

    def drop_nested(sorted_spans: Column) -> Column:
        return let(
            exclusive_scan(transform(sorted_spans, get_enclosing_end), greatest),
            lambda prefix_max_ends: F.filter(
                sorted_spans,
                lambda span, i: span["is_base"] | (span["end"] > prefix_max_ends[i]),
            ),
        )

    def add_sort_key(span: Column) -> Column:
        return struct(span["start"], -span["end"], ~span["is_base"], span.alias("span"))

    return let(sort_array(transform(spans, add_sort_key))["span"], drop_nested)


def format_spans(spans: Column, kinds: Sequence[str], kind_first: bool) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by position and ``kinds`` order."""

    def add_sort_key(span: Column) -> Column:
        sort_keys = [array_position(lit(list(kinds)), span["kind"]), span["start"]]
        label = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            *(sort_keys if kind_first else reversed(sort_keys)), label.alias("label")
        )

    return array_join(sort_array(transform(spans, add_sort_key))["label"], ",")
