"""Extract the main text of pages by removing each site's template.

Markup identifies only part of a page's boilerplate. The rest is detected by frequency: a subtree
that appears on most pages of a host is part of its template, regardless of tag or class names.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    length,
    lower,
    regexp_extract,
    size,
    transform,
    when,
    xxhash64,
)

from deskhouse.llm.arrays import let, merge_spans, exclude_spans, span
from deskhouse.llm.batches import add_columns, text_or_empty
from deskhouse.llm.tables import salted_join, store
from deskhouse.llm.web.blocks import read_page

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?(?:www\.)?(\[[^\]]*+\]|[^/?#:\s]*+)"
_PARSED_SCHEMA = """blocks array<string>, subtrees array<struct<hash bigint, start int, end int>>,
    is_marked boolean"""
_BLOCK_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class TemplateRemoval:
    """Remove subtrees that appear on at least ``min_pages`` and ``min_share`` of a host's pages.

    Pages are deduplicated by text before counting, so a repeatedly crawled page is not mistaken for
    a template. Pages that mark their main content use stricter rules to preserve quoted passages
    and near-duplicates: a subtree must also meet ``min_marked_pages`` and ``min_marked_share``, and
    nothing is removed unless at least half of the text remains.
    """

    min_pages: int = 3
    min_share: float = 0.5
    min_marked_pages: int = 5
    min_marked_share: float = 0.8

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

        Character references are decoded, whitespace is collapsed, and blocks are joined by a space.
        Null, empty and boilerplate-only pages yield empty text. There is no limit on page length or
        nesting depth. A page whose URL has no host has no template. Each input row yields one
        output row, even with null or duplicate ids, and empty input yields empty output. Other
        columns are ignored.
        """
        parsed = store(_parse_pages(pages))
        host_templates = store(self._templates(parsed))
        # Pages without a host share an empty join key, which is salted like any other hot key.
        joined = salted_join(
            parsed, host_templates, "host", spread_by="page_id", how="left"
        )

        full_text = _joined(col("blocks"))
        template = when(col("is_marked"), col("firm")).otherwise(col("template"))

        def restore_if_too_short(text: Column) -> Column:
            is_too_short = col("is_marked") & (2 * length(text) < length(full_text))
            return when(is_too_short, full_text).otherwise(text)

        remaining = let(
            _find_template_spans(template),
            lambda spans: exclude_spans(col("blocks"), spans),
        )
        cleaned = let(_joined(remaining), restore_if_too_short)
        text = when(size(template) > 0, cleaned).otherwise(full_text)
        return joined.select("page_id", "url", text.alias("text"))

    def _templates(self, parsed: DataFrame) -> DataFrame:
        """Return the ``template`` hashes per ``host``, and the ``firm`` subset for marked content.

        Each hash must appear on a minimum share of the pages, which bounds the arrays to a small
        multiple of the number of hashes per page.
        """
        distinct_pages = store(
            parsed.filter((col("host") != "") & (size("subtrees") > 0))
            .groupBy("host", xxhash64("blocks"))
            .agg(F.min(array_distinct("subtrees.hash")).alias("hashes"))
            .select("host", "hashes")
        )
        page_counts = store(distinct_pages.groupBy("host").count())
        frequent_subtrees = store(
            distinct_pages.select("host", explode("hashes").alias("hash"))
            .groupBy("host", "hash")
            .agg(count("*").alias("pages"))
            .filter(col("pages") >= self.min_pages)
        )
        share = col("pages") / col("count")
        is_strict_match = (col("pages") >= self.min_marked_pages) & (
            share >= self.min_marked_share
        )
        return (
            salted_join(frequent_subtrees, page_counts, "host", spread_by="hash")
            .filter(share >= self.min_share)
            .groupBy("host")
            .agg(
                collect_list("hash").alias("template"),
                collect_list(when(is_strict_match, col("hash"))).alias("firm"),
            )
        )


def _parse_pages(pages: DataFrame) -> DataFrame:
    def parse(html_batch: pa.Array) -> list[list]:
        return [list(column) for column in zip(*map(read_page, html_batch.to_pylist()))]

    host = regexp_extract(lower(text_or_empty("url")), _HOST_PATTERN, 1).alias("host")
    passthrough_cols = ["page_id", "url", host]
    return add_columns(
        pages,
        text_or_empty("html"),
        _PARSED_SCHEMA,
        lambda: parse,
        passthrough_cols,
        _BLOCK_BYTES,
    )


def _find_template_spans(template: Column) -> Column:
    """Return the merged block spans of the page's subtrees whose hash is in ``template``."""

    def get_spans(hashes: Column) -> Column:
        matches = F.filter(
            "subtrees", lambda subtree: array_contains(hashes, subtree["hash"])
        )
        return transform(
            matches, lambda subtree: span(subtree["start"], subtree["end"])
        )

    return merge_spans(let(array_intersect(template, col("subtrees.hash")), get_spans))


def _joined(blocks: Column) -> Column:
    return concat_ws(" ", array_remove(blocks, ""))
