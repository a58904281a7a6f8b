"""Base metrics are exact, prose in any script passes, and rejections have the correct reason.

All texts here, including the deliberately corrupted ones, are synthetic.
"""

import base64
import random

import pytest

from deskhouse.llm import queries
from deskhouse.llm.quality import QualityThresholds, drop_low_quality, evaluate_quality
from deskhouse.llm.tokens.vocabulary import Vocabulary
from tests.builders import table
from tests.comparison import assert_rows, collect_records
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

BASE_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
PROSE_BY_LANGUAGE = {
    "en": "The harbour was quiet when the ferry left, and the few passengers on deck watched the "
    "lights of the town fade behind them while the crew prepared for a long night at sea.",
    "de": "Der Hafen war still, als die Fähre ablegte, und die wenigen Reisenden an Deck sahen die "
    "Lichter der Stadt verblassen, während sich die Mannschaft auf eine lange Nacht vorbereitete.",
    "ru": "В гавани было тихо, когда паром отошёл от причала, и немногие пассажиры на палубе "
    "смотрели, как гаснут огни города, пока команда готовилась к долгой ночи в открытом море.",
    "el": "Το λιμάνι ήταν ήσυχο όταν έφυγε το πλοίο και οι λίγοι επιβάτες στο κατάστρωμα έβλεπαν "
    "τα φώτα της πόλης να σβήνουν, ενώ το πλήρωμα ετοιμαζόταν για μια μεγάλη νύχτα.",
    None: "배가 떠날 때 항구는 조용했고 갑판 위의 몇 안 되는 승객들은 도시의 불빛이 멀어지는 "
    "것을 바라보았다 그 동안 선원들은 바다에서 보낼 긴 밤을 준비하고 있었다",
}


@pytest.fixture(scope="module")
def vocabularies():
    return [Vocabulary.load(name) for name in queries.FERTILITY_VOCABULARIES]


def test_sample_corpus_metrics_match_reference_and_verdicts_match_labels(
    spark, archives
):
    data_dir = archives["sf0.01"]
    verdicts = {
        row["doc_id"]: row
        for row in collect_records(queries.quality_verdicts(spark, data_dir))
    }
    for doc_id, text in read_corpus_table(data_dir, "documents"):
        assert tuple(
            verdicts[doc_id][name] for name in BASE_COLUMNS
        ) == brute_force.compute_quality_metrics(text)
    labelled = [
        (verdicts[doc_id], is_good)
        for doc_id, is_good in read_corpus_table(data_dir, "labels")
    ]
    good_kept_flags = [
        row["kept"] for row, is_good in labelled if is_good and not row["base_failed"]
    ]
    bad_kept_flags = [
        row["kept"]
        for row, is_good in labelled
        if not is_good and not row["base_failed"]
    ]
    assert sum(good_kept_flags) >= 0.99 * len(good_kept_flags) and sum(
        bad_kept_flags
    ) <= 0.1 * len(bad_kept_flags)


def test_base_rules_handle_edge_cases_and_boundary_values(spark, tmp_path):
    distinct_words = [f"w{i}" for i in range(51)]
    texts = [
        "a " * 8,
        "a " * 9,
        generate_text(19, 1),
        generate_text(20, 1),
        "x\n\nx\n \nx\r\n \n<#>\nx",
    ]
    texts += [
        " ".join(distinct_words + distinct_words[:9]),
        " ".join(distinct_words[:50] + distinct_words[:9]),
    ]
    docs = [*enumerate(texts), *make_edge_case_docs()]
    verdicts_df = queries.quality_verdicts(
        spark, write_corpus(tmp_path, documents=docs)
    )
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text), False)
        for doc_id, text in docs
    ]
    assert_rows(
        verdicts_df.selectExpr("doc_id", *BASE_COLUMNS, "base_failed AND kept"),
        expected,
    )


def test_low_quality_text_is_rejected_with_expected_reason(spark, vocabularies):
    rng = random.Random(1)
    rare_words = [chr(rng.randrange(0x1400, 0x1670)) * 3 for _ in range(40)]
    texts_by_reason = {
        "byte_fallback": " ".join(rare_words),
        "chars_per_token": " ".join(
            base64.b64encode(rng.randbytes(9)).decode() for _ in rare_words
        ),
        "token_entropy": " | ".join(generate_words(200, "list")),
        "repetitive": PROSE_BY_LANGUAGE["en"] + " " + PROSE_BY_LANGUAGE["en"],
        "too_short": "Hello there.",
    }
    rows = [(None, lang, text) for lang, text in PROSE_BY_LANGUAGE.items()]
    rows += [(reason, "en", text) for reason, text in texts_by_reason.items()]
    docs_df = table(spark, "doc_id string, lang string, text string", rows)
    verdicts = evaluate_quality(docs_df, vocabularies).collect()
    assert [row.reason for row in verdicts] == [row.doc_id for row in verdicts]
    assert [row.script for row in verdicts[:5]] == [
        "Latin",
        "Latin",
        "Cyrillic",
        "Greek",
        "Hangul",
    ]


def test_thresholds_fall_back_to_script_when_language_is_missing(spark, vocabularies):
    thresholds = {
        "Cyrillic": QualityThresholds(5, 6, 0, 9),
        "other": QualityThresholds(0, 9, 1, 0),
    }
    docs_df = add_internal_name_columns(
        create_docs_df(
            spark,
            [(1, PROSE_BY_LANGUAGE["en"]), (2, PROSE_BY_LANGUAGE["ru"]), (3, None)],
        )
    )
    assert_rows(
        drop_low_quality(docs_df, vocabularies, thresholds),
        [(1, PROSE_BY_LANGUAGE["en"], *INTERNAL_COLUMN_NAMES)],
    )
