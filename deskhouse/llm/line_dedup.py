"""Deduplicate line sequences across a corpus, using only Spark built-ins.

Single lines repeat by chance, but three consecutive lines rarely do. Each sliding window (three
lines by default) is hashed. Its first occurrence in the corpus is kept, and the lines covered by
later occurrences are removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    inline,
    lit,
    md5,
    size,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from deskhouse.llm.arrays import (
    covered_length,
    indices,
    let,
    merge_spans,
    exclude_spans,
)
from deskhouse.llm.tables import (
    document_key,
    join_by_document,
    pack_documents,
    salted_join,
    store,
)

_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Return each row with deduplicated ``text``, ``n_lines_removed`` and ``removed_lines`` spans.

    Lines are split on line feeds and trimmed for comparison. Blank lines don't count towards a
    window and are removed only inside a duplicate one. Occurrences are ordered by ``doc_id``, then
    by line number, so duplicates within a document are removed too.

    A null ``doc_id`` sorts last, and different texts with the same ID are ordered by hash. Rows
    with the same ID and text count as one document and each get the same result. Null texts and
    texts shorter than a window are unchanged; a text with all lines removed becomes empty. There is
    no limit on text length. Other columns pass through unless their names conflict with an added
    column. Empty input yields empty output.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    removed_spans = coalesce("removed", array())
    deduplicated_row = (
        col("row")
        .withField("text", _remove_lines(col("row.text"), col("removed")))
        .withField("n_lines_removed", covered_length(removed_spans))
        .withField("removed_lines", removed_spans)
    )
    docs_with_spans = join_by_document(
        pack_documents(docs), _find_duplicate_spans(docs, window_size), "left"
    )
    return docs_with_spans.select(deduplicated_row.alias("row")).select("row.*")


def _find_duplicate_spans(docs: DataFrame, window_size: int) -> DataFrame:
    """Return merged duplicate line spans as ``removed`` for each ``doc`` that has duplicates."""
    windows = store(
        docs.select(
            document_key(), inline(_hash_line_windows(col("text"), window_size))
        )
    )
    position = struct("doc", "start")
    duplicate_digests = store(
        windows.groupBy("digest")
        .agg(F.min(position).alias("first"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    duplicate_windows = salted_join(
        windows, duplicate_digests, "digest", spread_by="doc", counts=duplicate_digests
    ).filter(position != col("first"))
    spans_by_doc = duplicate_windows.groupBy("doc").agg(
        collect_set(struct("start", "end")).alias("covered")
    )
    return store(
        spans_by_doc.select("doc", merge_spans(col("covered")).alias("removed"))
    )


def _hash_line_windows(text: Column, window_size: int) -> Column:
    """Return the ``digest`` and ``[start, end)`` line range of each window of non-blank lines."""

    def trim_and_index(line: Column, line_number: Column) -> Column:
        return struct(
            trim(line, lit(_WHITESPACE_CHARS)).alias("line"),
            line_number.alias("number"),
        )

    def hash_window(lines: Column, start: Column) -> Column:
        window_lines = [lines[start + offset] for offset in range(window_size)]
        content = concat_ws("\n", *[entry["line"] for entry in window_lines])
        return struct(
            unhex(md5(content)).alias("digest"),
            window_lines[0]["number"].alias("start"),
            (window_lines[-1]["number"] + 1).alias("end"),
        )

    non_blank_lines = F.filter(
        transform(split(text, "\n"), trim_and_index), lambda entry: entry["line"] != ""
    )
    return let(
        non_blank_lines,
        lambda lines: transform(
            indices(size(lines) - window_size + 1), lambda i: hash_window(lines, i)
        ),
    )


def _remove_lines(text: Column, spans: Column) -> Column:
    remaining_text = concat_ws(
        "\n", let(split(text, "\n"), lambda lines: exclude_spans(lines, spans))
    )
    return when(spans.isNull(), text).otherwise(remaining_text)
