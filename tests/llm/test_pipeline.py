"""Each pipeline stage applies its filters, and every query handles an empty corpus."""

import inspect

import pytest

import corpus_pipeline
from deskhouse.concurrency import map_concurrently
from deskhouse.llm import queries
from deskhouse.llm.tables import store
from deskhouse.sources.archive import read_table
from tests.comparison import assert_rows, collect_records
from tests.llm.corpus import (
    replace_random_words,
    make_edge_case_docs,
    generate_text,
    add_internal_name_columns,
    generate_words,
    write_corpus,
)

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    footer = generate_text(36, "footer")
    benchmark_item = generate_text(15, "item")
    article = generate_text(300, "article", 300)
    texts_by_id = {
        1: f"{generate_text(80, 1)}\n{footer}",
        2: f"{generate_text(80, 2)}\n{footer}",
        3: f"{generate_text(80, 1)}\n{footer}",
        4: " | ".join(generate_words(200, "list")),
        5: article,
        6: replace_random_words(article, 3, "edit"),
        7: f"{generate_text(80, 7)} {benchmark_item}",
    }
    rows = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in texts_by_id.items()
    ] + make_edge_case_docs()
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(0, benchmark_item)])
    docs_df = add_internal_name_columns(read_table(spark, data_dir, "documents"))
    input_dtypes, rows_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, data_dir))
        rows_by_stage[name] = {
            row["doc_id"]: row
            for row in collect_records(docs_df)
            if row["doc_id"] in texts_by_id
        }

    assert {name: sorted(rows_by_id) for name, rows_by_id in rows_by_stage.items()} == {
        "quality_rules": [1, 2, 3, 5, 6, 7],
        "line_dedup": [1, 2, 5, 6, 7],
        "near_dedup": [1, 2, 5, 7],
        "decontamination": [1, 2, 5],
        "sentencepiece": [1, 2, 5],
    }
    deduped_row = rows_by_stage["line_dedup"][2]
    assert (deduped_row["text"], deduped_row["n_chars"]) == (
        generate_text(80, 2),
        len(generate_text(80, 2)),
    )
    assert all(
        row["has_parity"] and row["round_trips"]
        for row in rows_by_stage["sentencepiece"].values()
    )
    assert docs_df.count() == 3 + 5


def test_line_dedup_preserves_non_duplicate_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=make_edge_case_docs())
    deduped_df = corpus_pipeline.dedup_lines(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    duplicate_doc = None, generate_text(60, "twice")
    assert_rows(
        deduped_df,
        [
            (*doc, None, None, None)
            for doc in make_edge_case_docs()
            if doc != duplicate_doc
        ],
    )


def test_empty_corpus_returns_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    jobs = [corpus_pipeline.run, *QUERIES]
    assert (
        map_concurrently(spark, lambda job: job(spark, data_dir).collect(), jobs)
        == [[]] * 11
    )


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.piece_encoding])
def test_row_wise_operators_do_not_shuffle(spark, tmp_path, query):
    plan = (
        query(spark, write_corpus(tmp_path))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan
