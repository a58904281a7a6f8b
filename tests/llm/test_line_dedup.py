"""Test that line deduplication removes only later occurrences of three-line windows."""

import random

from deskhouse.llm import queries
from deskhouse.llm.line_dedup import remove_repeated_lines
from tests.comparison import assert_rows, collect_records
from tests.llm import brute_force
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    create_docs_df,
    make_edge_case_docs,
    read_corpus_table,
    add_internal_name_columns,
)

RESULT_COLUMNS = "doc_id", "text", "n_lines_removed"


def test_removes_overlapping_windows_as_single_span(spark):
    docs = [
        (2, "new\n a \nb\r\n\nc\nd\nlast\n"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nother\nc\nd"),
        (4, "x\ny\nz\nbetween\nx\ny\nz"),
        (5, "b\nc\nd"),
    ]
    result = remove_repeated_lines(
        add_internal_name_columns(create_docs_df(spark, docs))
    )
    rows_by_id = {row["doc_id"]: row for row in collect_records(result)}
    assert {doc_id: row["text"] for doc_id, row in rows_by_id.items()} == {
        1: "a\nb\nc\nd",
        2: "new\nlast\n",
        3: "a\nb\nother\nc\nd",
        4: "x\ny\nz\nbetween",
        5: "",
    }
    assert rows_by_id[2]["removed_lines"] == [{"start": 1, "end": 6}]
    assert all(rows_by_id[2][name] == name for name in INTERNAL_COLUMN_NAMES)


def test_handles_edge_cases_and_skew(spark, as_if_large):
    rng = random.Random(3)
    lines = ["", " ", *"abcdef"]
    docs = [(i, "\n".join(rng.choices(lines, k=i % 15))) for i in range(100)]
    docs += [
        (i, f"own {i}\nall\nrights\nreserved") for i in range(100, 700)
    ] + make_edge_case_docs()
    result = remove_repeated_lines(create_docs_df(spark, docs))
    assert_rows(result.select(*RESULT_COLUMNS), brute_force.deduplicate_lines(docs))


def test_matches_brute_force_on_sample_corpus(spark, archives):
    result = queries.deduplicated_lines(spark, archives["sf0.01"])
    expected = brute_force.deduplicate_lines(
        read_corpus_table(archives["sf0.01"], "documents")
    )
    assert_rows(result.select(*RESULT_COLUMNS), expected)
