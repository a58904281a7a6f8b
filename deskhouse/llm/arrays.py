"""Array expressions that scale near-linearly with document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    ceil,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

Combine = Callable[[Column, Column], Column]

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once for ``body``, avoiding per-element re-evaluation inside Spark lambdas."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def indices(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(array())


def between(values: Column, start: Column, end: Column) -> Column:
    """Slice an array to the zero-based, half-open range ``[start, end)``."""
    return F.slice(values, start + 1, greatest(end - start, lit(0)))


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def reduce_sliding_windows(
    values: Column, window_size: int, combine: Combine
) -> Column:
    """Reduce each sliding window of ``window_size`` elements, doubling the window on each pass.

    The two halves of a window may overlap, which is valid for minima and hashes but not sums.
    """

    def expand_windows(windows: Column, step: int) -> Column:
        def combine_halves(partials: Column) -> Column:
            count = greatest(size(partials) - step, lit(0))
            halves = F.slice(partials, 1, count), F.slice(partials, 1 + step, count)
            return zip_with(*halves, lambda left, right: combine(left, right))

        return let(windows, combine_halves)

    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = expand_windows(values, step)
        current_size = current_size + step
    return values


def exclusive_scan(numbers: Column, combine: Combine) -> Column:
    """Compute the exclusive prefix sum or maximum of an integer array, starting from 0.

    Appending to an array copies it, so each block is scanned separately, seeded with the
    aggregate of the preceding blocks.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        def accumulate(acc: Column, x: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), x)))

        totals = aggregate(block, array(initial).cast("array<int>"), accumulate)
        return F.slice(totals, 1, size(block))

    def split_blocks(values: Column) -> Column:
        block_indices = indices(ceil(size(values) / _SCAN_BLOCK_SIZE))
        return transform(
            block_indices,
            lambda i: F.slice(values, i * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE),
        )

    def reduce_block(block: Column) -> Column:
        return aggregate(block, lit(0), lambda acc, x: combine(acc, x))

    def scan_blocks(blocks: Column) -> Column:
        initial_values = let(
            transform(blocks, reduce_block), lambda totals: scan_block(totals, lit(0))
        )
        return flatten(zip_with(blocks, initial_values, scan_block))

    return let(let(numbers, split_blocks), scan_blocks)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by position."""

    def merge(sorted_spans: Column) -> Column:
        prefix_max_ends = exclusive_scan(sorted_spans["end"], greatest)
        gaps = zip_with(prefix_max_ends, sorted_spans["start"], span)
        return let(
            F.filter(gaps, lambda gap, i: (i == 0) | (gap["start"] < gap["end"])),
            lambda boundary_gaps: transform(
                boundary_gaps,
                lambda gap, i: span(
                    gap["end"],
                    coalesce(
                        get(boundary_gaps, i + 1)["start"],
                        array_max(sorted_spans["end"]),
                    ),
                ),
            ),
        )

    return let(sort_array(spans), merge)


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    zero = lit(0).cast("bigint")
    return aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])


def exclude_spans(values: Column, spans: Column) -> Column:
    """Remove elements covered by already merged spans. Both arguments are evaluated repeatedly."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(size(values)))
    return flatten(
        zip_with(starts, ends, lambda start, end: between(values, start, end))
    )
