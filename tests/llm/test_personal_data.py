"""Base PII spans match exactly, and weak supervision finds more without flagging clean text.

All names, addresses and numbers here are synthetic.
"""

import numpy as np
import pytest

from deskhouse.llm import queries
from deskhouse.llm.personal_data.detection import find_personal_data
from deskhouse.llm.personal_data.kinds import BASE_KIND_NAMES
from deskhouse.llm.personal_data.models import LabelModel, Patterns, SpanClassifier
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_docs,
    read_corpus_table,
    add_internal_name_columns,
    write_corpus,
)

PII_EXAMPLES = {
    "Dear Maria Santos, thank you.": ("name", "Maria Santos"),
    "It was signed by Peter Vanterpool.": ("name", "Peter Vanterpool"),
    "Please call (415) 555-0134 today.": ("local_phone", "(415) 555-0134"),
    "The SSN is 219-09-9999.": ("national_id", "219-09-9999"),
    "Pay to DE89 3704 0044 0532 0130 00 soon.": ("iban", "DE89 3704 0044 0532 0130 00"),
    "They live at 42 Orchard Street.": ("street_address", "42 Orchard Street"),
    "Try ann [at] post [dot] org.": ("spelled_email", "ann [at] post [dot] org"),
    "Phone: +1 (415) 555-0134.": ("phone", "+1 (415) 555-0134"),
}
NON_PII_EXAMPLES = [
    "The Apache License applies in New York.",
    "Quiet Harbour opens at nine.",
    "See order 415-555-0134 and part 219-09-9999.",
    "Fill in 000-000-0000 or 123-45-6789.",
    "The code DE00 3704 0044 0532 0130 00 is void.",
    "Batch 9000 4263 0996 6108 is ready.",
]


def compute_expected_base_rows(docs):
    for doc_id, text in docs:
        spans = brute_force.find_pii_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KIND_NAMES]
        serialized_spans = brute_force.listed(spans)
        yield doc_id, *counts, brute_force.sha256(serialized_spans), serialized_spans


def test_base_spans_match_reference_on_sample_corpus(spark, archives):
    report_df = queries.personal_data_report(spark, archives["sf0.01"])
    assert_rows(
        report_df,
        compute_expected_base_rows(read_corpus_table(archives["sf0.01"], "documents")),
    )


def test_base_spans_match_reference_on_edge_cases(spark, tmp_path):
    texts = [
        "😀 a@b.c_d@e.f x@y x@@y.z .@-.- a@b.c.@d.e",
        "1.2.3.4.5.6.7.8 256.1.1.1.1 0255.00.1.000000000000000000001 1.2.3",
        "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  111111111111, 1 4111111111111111 22",
        "+1234567 +12345678 +1 (23) 456-78.9. +1234567890123456 ++49 30 123456-",
        "1 " * 100_000 + "x@y" + ".z" * 100_000,
        "ann@post.org 10.0.0.1 " * 3000,
    ]
    docs = [*enumerate(texts), *make_edge_case_docs()]
    report_df = queries.personal_data_report(
        spark, write_corpus(tmp_path, documents=docs)
    )
    assert_rows(
        report_df.drop("spans"), [row[:-1] for row in compute_expected_base_rows(docs)]
    )


@pytest.mark.parametrize("among_others", [False, True])
def test_weak_supervision_detects_pii_missed_by_base_patterns(
    spark, archives, among_others
):
    texts = [*PII_EXAMPLES, *NON_PII_EXAMPLES]
    background_texts = [
        text for _, text in read_corpus_table(archives["sf0.01"], "documents")
    ] * among_others
    docs_df = add_internal_name_columns(
        create_docs_df(spark, enumerate(texts + background_texts))
    )
    spans_by_text = {
        texts[row.doc_id]: [
            (span.kind, texts[row.doc_id][span.start : span.end]) for span in row.spans
        ]
        for row in find_personal_data(docs_df)
        .filter(f"doc_id < {len(texts)}")
        .collect()
    }
    assert spans_by_text == {
        text: [PII_EXAMPLES[text]] if text in PII_EXAMPLES else [] for text in texts
    }


def simulate_votes(seed: int, accuracy: np.ndarray) -> tuple[np.ndarray, Patterns]:
    rng = np.random.default_rng(seed)
    n_samples = 20_000
    y_true = rng.random(n_samples) < 0.3
    is_correct = rng.random((n_samples, len(accuracy))) < accuracy
    votes = np.where(is_correct == y_true[:, None], 1.0, -1.0) * (
        rng.random(is_correct.shape) < 0.5
    )
    feature = (rng.random(n_samples) < np.where(y_true, 0.9, 0.1))[:, None]
    return y_true, Patterns(
        np.ones((n_samples, 1)), votes, feature.astype(float), np.ones(n_samples)
    )


def test_label_model_recovers_accuracies_and_classifier_outperforms_baselines():
    accuracy = np.array([0.95, 0.85, 0.7, 0.6, 0.6])
    _, training = simulate_votes(1, accuracy)
    label_model = LabelModel.fit(training)
    np.testing.assert_allclose(label_model.accuracy, accuracy, atol=0.03)
    np.testing.assert_allclose(label_model.prevalence, 0.3, atol=0.02)

    y_true, held_out = simulate_votes(2, accuracy)
    classifier = SpanClassifier.fit(training, label_model)
    features = np.hstack([held_out.votes, held_out.traits])
    scores = features @ classifier.weights + classifier.intercepts
    predictions = (
        held_out.votes.sum(axis=1) > 0,
        label_model.posterior(held_out) > 0.5,
        scores > 0,
    )
    majority_accuracy, label_model_accuracy, classifier_accuracy = (
        np.mean(y_pred == y_true) for y_pred in predictions
    )
    assert majority_accuracy < label_model_accuracy < classifier_accuracy
