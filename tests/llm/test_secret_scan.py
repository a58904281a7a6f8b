"""Base secret spans match exactly, and ownership distinguishes examples from live credentials.

All credentials here are fake.
"""

from deskhouse.llm import queries
from deskhouse.llm.secret_scan import scan_secrets
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    make_edge_case_docs,
    read_corpus_table,
    add_internal_name_columns,
    write_corpus,
)

BASE_COLUMNS = "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"


def make_fake_secret(seed: str) -> str:
    return brute_force.sha256(seed)[:30].upper()


def compute_expected_base_rows(docs):
    for doc_id, text in docs:
        spans = brute_force.find_secret_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        yield doc_id, *counts, brute_force.sha256(brute_force.listed(spans))


def test_base_spans_match_reference_on_sample_corpus(spark, archives):
    report_df = queries.secret_report(spark, archives["sf0.01"])
    assert_rows(
        report_df.select(*BASE_COLUMNS),
        compute_expected_base_rows(read_corpus_table(archives["sf0.01"], "documents")),
    )


def test_base_spans_match_reference_on_edge_cases(spark, tmp_path, as_if_large):
    texts = [
        '😀 "API_KEY" : "abc123" apikey=abc12 PassWd=\'x.y-z/0+\'',
        "token=token=abcdef secret=token password:\nabcdefgh ſecret=abcdefg toKen=abcdefg",
        f"AKIA{'A' * 15} AKIA{'B' * 16}x AKIAAKIA{'1' * 12} {'f' * 23} g{'0' * 24}",
        f"token = {'ab12' * 10}",
        "a" * 300_000 + " token" + " " * 100_000,
        "secret=abcdef1 " * 5000,
    ]
    docs = [*enumerate(texts), *make_edge_case_docs()]
    report_df = queries.secret_report(spark, write_corpus(tmp_path, documents=docs))
    assert_rows(report_df.select(*BASE_COLUMNS), compute_expected_base_rows(docs))


def test_ownership_separates_examples_from_live_secrets(spark):
    example_secret = make_fake_secret("copied")
    single_owner_secret = make_fake_secret("own")
    leaked_secret = make_fake_secret("leaked")
    rows = [
        (i, f"token={example_secret} ghp_{example_secret}", f"user{i}", "app")
        for i in range(5)
    ]
    rows += [
        (10, f"token={single_owner_secret} ghp_{single_owner_secret}", "ann", "app")
    ] * 4
    rows += [
        (20 + i, f"secret: {leaked_secret}", "firm", f"service{i}") for i in range(12)
    ]
    rows += [
        (40, f"secret: {leaked_secret}", "fork", None),
        (41, f"secret: {leaked_secret}", None, None),
    ]
    rows += [(50, "password=changeme123 ghp_" + "x" * 20, "ann", "app")]
    rows += [
        (
            51,
            f"db://ann:{make_fake_secret('db')}@host token=ghp_{make_fake_secret('inner')}",
            "ann",
            "app",
        )
    ]
    docs_df = table(spark, "doc_id int, text string, org string, repo string", rows)
    results = scan_secrets(
        add_internal_name_columns(docs_df), repository="repo", owner="org"
    ).collect()
    spans = {
        row.doc_id: [
            (span.kind, span.verdict, span.n_owners, span.n_repositories)
            for span in row.spans
        ]
        for row in results
    }
    assert len(results) == len(rows)
    assert spans[0] == [("assign", "example", 5, 5)]
    assert spans[10] == [("assign", "live", 1, 1), ("vendor_token", "live", 1, 1)]
    assert spans[41] == [("assign", "live", 3, 14)]
    assert spans[50] == [("assign", "weak", 1, 1)]
    assert spans[51] == [("url_password", "live", 1, 1), ("assign", "live", 1, 1)]
