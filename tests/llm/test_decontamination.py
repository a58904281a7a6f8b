"""Test that winnowing finds every shared n-gram that a brute-force comparison finds."""

import random
from functools import partial

from pyspark.sql.functions import array_compact, lit, sequence, transform, xxhash64

from deskhouse.llm import decontamination, queries
from deskhouse.llm.decontamination import (
    Winnowing,
    drop_contaminated,
    find_contamination,
)
from deskhouse.llm.tables import screened
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    read_corpus_table,
    add_internal_name_columns,
    generate_words,
    write_corpus,
)


def test_matches_brute_force_on_sample_corpus(spark, archives):
    data_dir = archives["sf0.01"]
    expected = brute_force.compute_contamination(
        read_corpus_table(data_dir, "documents"),
        read_corpus_table(data_dir, "benchmark"),
    )
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_contamination(spark, data_dir), expected)


def test_handles_edge_cases_short_items_and_hash_ties(spark, tmp_path, as_if_large):
    rng = random.Random(5)

    def make_repetitive_text(count: int) -> str:
        return " ".join(rng.choices(["a", "B,", "c"], [6, 3, 1], k=count))

    items = [
        (i, make_repetitive_text(count))
        for i, count in enumerate([5, 7, 9, 10, 11, 14, 20, 25, 30], 5)
    ]
    items += [
        (1, "ONE"),
        (2, "école İı"),
        (3, None),
        (4, "?!"),
        (9, "a " * 12),
        (9, "a " * 12),
    ]
    items += [
        (None, generate_text(50, "no id")),
        (100, " ".join(generate_words(60_000, "long")[-10:])),
    ]
    docs = (
        [(i, make_repetitive_text(i % 60)) for i in range(300)]
        + [(300, "a " * 50)]
        + make_edge_case_docs()
    )
    data_dir = write_corpus(tmp_path, documents=docs, benchmark=items)
    expected = brute_force.compute_contamination(docs, items)
    assert_rows(queries.benchmark_contamination(spark, data_dir), expected)


def test_handles_skew_and_saturated_bloom_filter(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(decontamination, "screened", partial(screened, words=1))
    items = [(i, generate_text(30, f"item {i}")) for i in range(40)]
    shared_passage = " ".join(items[0][1].split()[5:17])
    docs = [
        (i, f"{generate_text(15, i)} {shared_passage * (i % 3 == 0)}")
        for i in range(2400)
    ]
    data_dir = write_corpus(tmp_path, documents=docs, benchmark=items)
    expected = brute_force.compute_contamination(docs, items)
    assert sum(row[-1] for row in expected) == 800
    assert_rows(queries.benchmark_contamination(spark, data_dir), expected)


def test_splits_words_only_on_non_alphanumeric_ascii(spark, tmp_path):
    docs = [
        (code_point, f"left{chr(code_point)}right")
        for code_point in [*range(256), 0x212A, 0x1F600]
    ]
    items = [(1, "left right"), (2, "leftkright")]
    data_dir = write_corpus(tmp_path, documents=docs, benchmark=items)
    expected = brute_force.compute_contamination(docs, items)
    assert_rows(queries.benchmark_contamination(spark, data_dir), expected)


def test_extends_matches_to_full_shared_passage(spark):
    item_words = generate_words(30, "item")
    docs = [
        (1, " ".join(["before", *item_words[3:28], "after"])),
        (2, " ".join(item_words[:9])),
        (3, None),
    ]
    docs_df = add_internal_name_columns(create_docs_df(spark, docs))
    benchmark_df = table(
        spark, "item_id string, text string", [("q", " ".join(item_words).upper())]
    )
    [hit] = (
        find_contamination(docs_df, add_internal_name_columns(benchmark_df))
        .filter("n_hit > 0")
        .collect()
    )
    assert (hit.doc_id, hit.spans, hit.item_ids) == (1, [(1, 26)], ["q"])
    assert_rows(
        drop_contaminated(docs_df, benchmark_df),
        [(*doc, *INTERNAL_COLUMN_NAMES) for doc in docs[1:]],
    )


def test_empty_benchmark_produces_no_matches(spark, tmp_path):
    docs = [(1, generate_text(30, 1)), (2, None)]
    result = queries.benchmark_contamination(
        spark, write_corpus(tmp_path, documents=docs)
    )
    assert_rows(result, brute_force.compute_contamination(docs, []))


def test_fingerprint_density_is_about_40_percent(spark):
    hashes = transform(sequence(lit(1), lit(20_000)), lambda word: xxhash64(word))
    [fingerprints] = (
        spark.range(1).select(array_compact(Winnowing(10).fingerprints(hashes))).first()
    )
    assert 0.38 < len(fingerprints) / 20_000 < 0.42
