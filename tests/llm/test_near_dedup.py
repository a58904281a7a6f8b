"""Test sketch accuracy and check near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from deskhouse.llm import queries
from deskhouse.llm.near_dedup.groups import NearDuplicates
from deskhouse.llm.near_dedup.prefix_filter import find_cross_component_pairs
from deskhouse.llm.near_dedup.setsketch import JointEstimate, SetSketch, merge
from deskhouse.llm.tables import store
from deskhouse.llm.words import mix64
from tests.builders import table
from tests.comparison import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    create_docs_df,
    replace_random_words,
    make_edge_case_docs,
    generate_text,
    read_corpus_table,
    add_internal_name_columns,
    generate_words,
)


def make_element_hashes(start: int, end: int) -> np.ndarray:
    return mix64(np.arange(start, end, dtype=np.uint64))


def test_merged_sketches_equal_sketch_of_union():
    hash_sets = [
        make_element_hashes(*bounds)
        for bounds in [(0, 1), (1, 700), (300, 9000), (0, 0), (0, 9000)]
    ]
    singleton, small, large, empty, union = SetSketch().registers(hash_sets)
    assert np.array_equal(merge(merge(singleton, small), merge(large, empty)), union)
    assert singleton.all() and not empty.any()
    assert np.array_equal(SetSketch().registers(hash_sets[1:2])[0], small)


@pytest.mark.parametrize(
    ("left", "common", "right"), [(10, 80, 10), (0, 8, 2), (300, 400, 300)]
)
def test_joint_estimates_are_unbiased_and_no_worse_than_register_match_rate(
    left, common, right
):
    union_size = left + common + right
    offsets = range(0, 400_000, 1000)
    a = SetSketch().registers(
        [make_element_hashes(offset, offset + left + common) for offset in offsets]
    )
    b = SetSketch().registers(
        [make_element_hashes(offset + left, offset + union_size) for offset in offsets]
    )
    estimate = JointEstimate(
        a, b, np.full(len(a), left + common), np.full(len(b), common + right)
    )
    errors = estimate.most_likely() - common / union_size
    assert abs(errors.mean()) < 0.005
    assert errors.std() <= 1.02 * (a == b).mean(axis=1).std()
    assert set(estimate.may_reach(0.8)) == {common / union_size >= 0.8}


def test_rejects_sketch_too_coarse_for_threshold():
    with pytest.raises(ValueError, match="would miss links"):
        NearDuplicates(percent=50)


def test_prefix_filter_has_full_recall_and_skips_same_component_pairs(
    spark, as_if_large
):
    rng = random.Random(2)
    sets = [set(rng.sample(range(14), rng.randint(1, 13))) for _ in range(150)]
    rows = [(node, node % 7, sorted(shingles)) for node, shingles in enumerate(sets)]
    members_df = store(
        table(spark, "node bigint, component bigint, shingles array<bigint>", rows)
    )
    candidate_pairs = set(collect_rows(find_cross_component_pairs(members_df, 80)))
    cross_component_pairs = {
        (a, b) for a, b in combinations(range(len(sets)), 2) if a % 7 != b % 7
    }
    similar_pairs = {
        (a, b)
        for a, b in cross_component_pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    assert similar_pairs and similar_pairs <= candidate_pairs < cross_component_pairs


def test_matches_brute_force_on_sample_corpus(spark, archives):
    groups = brute_force.find_near_duplicate_groups(
        read_corpus_table(archives["sf0.01"], "documents"), 2
    )
    expected = [(*row, row[0] == row[2]) for row in groups]
    assert_rows(queries.near_duplicate_groups(spark, archives["sf0.01"]), expected)


def test_handles_edge_cases_transitive_matches_skew_and_exact_threshold(
    spark, as_if_large
):
    base_text = generate_text(150, "base", 150)
    boilerplate = generate_text(60, "notice")
    chain_words = generate_words(400, "tape")
    unique_words = [f"w{i}" for i in range(12)]
    texts = [replace_random_words(base_text, i % 14, i) for i in range(400)] + [
        base_text.upper()
    ] * 300
    texts += [f"{boilerplate} {generate_text(i % 30, i)}" for i in range(200)]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [
        " ".join(unique_words[:9]),
        " ".join(unique_words[:11]),
        " ".join(unique_words[4:]),
    ]
    random.Random(4).shuffle(texts)
    docs = [*enumerate(texts), *make_edge_case_docs()]
    groups = NearDuplicates(shingle_words=2).groups(create_docs_df(spark, docs))
    assert_rows(groups, brute_force.find_near_duplicate_groups(docs, 2))


def test_drop_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(200, seed) for seed in range(3))
    expected_docs = [(1, first), (5, second), (None, third), (7, None), (8, "")]
    duplicate_docs = [
        (2, replace_random_words(first, 2, "edit")),
        (None, first),
        (5, second),
        (None, third),
    ]
    docs_df = add_internal_name_columns(
        create_docs_df(spark, duplicate_docs + expected_docs)
    )
    assert_rows(
        NearDuplicates().drop(docs_df),
        [(*doc, *INTERNAL_COLUMN_NAMES) for doc in expected_docs],
    )
