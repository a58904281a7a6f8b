"""Detect PII in a single scan of the texts, using only built-in Spark functions.

Regexes extract candidate spans and labeling functions vote on them. The votes are materialized
without the texts, the models are trained on their aggregated counts, and the classifier is applied
as a column expression. Documents are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
    when,
)

from deskhouse.llm.arrays import let
from deskhouse.llm.matches import find_all, drop_nested_spans
from deskhouse.llm.personal_data.kinds import KIND_NAMES, KINDS, PiiKind
from deskhouse.llm.personal_data.labelers import LABELERS, FEATURE_EXTRACTORS
from deskhouse.llm.personal_data.models import LabelModel, Patterns, SpanClassifier
from deskhouse.llm.tables import store


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, ordered by code point offset.

    Each span has ``kind``, ``start``, ``end``, ``is_base`` and the classifier's ``probability``.
    Valid email addresses, IP addresses, card numbers and international phone numbers are base spans
    and are always reported. Other candidates are reported if their probability exceeds
    ``threshold`` and they are not nested in another span.

    Null and empty texts have no spans, and texts are never truncated. Rows with null or duplicate
    ids are preserved, and identical texts get identical spans. Other columns are ignored. Empty
    input produces empty output.
    """
    # Spans nested in a base span, such as the local part of a phone number, add no training signal.
    candidates = drop_nested_spans(_find_candidates(col("text")), in_base_only=True)
    labelled = store(docs.select("doc_id", candidates.alias("candidates")))
    patterns = Patterns.count(
        labelled.select(inline("candidates")),
        len(KINDS),
        len(LABELERS),
        len(FEATURE_EXTRACTORS),
    )
    classifier = SpanClassifier.fit(patterns, LabelModel.fit(patterns))

    def score_candidate(candidate: Column) -> Column:
        return struct(
            lit(list(KIND_NAMES))[candidate["kind_index"]].alias("kind"),
            *[candidate[name].alias(name) for name in ("start", "end", "is_base")],
            classifier.probability(candidate).alias("probability"),
        )

    accepted = F.filter(
        transform("candidates", score_candidate),
        lambda span: span["is_base"] | (span["probability"] > threshold),
    )
    return labelled.select("doc_id", drop_nested_spans(accepted).alias("spans"))


def _find_candidates(text: Column) -> Column:
    """Extract candidate spans of every kind, evaluating each distinct prefilter regex only once."""
    prefilters = sorted({kind.needs for kind in KINDS if kind.needs})

    def search(prefilter_hits: Column, kind: PiiKind) -> Column:
        filtered_text = (
            when(prefilter_hits[prefilters.index(kind.needs)], text)
            if kind.needs
            else text
        )
        return _apply_labelers(find_all(filtered_text, kind.pattern), kind)

    return let(
        array(*[text.rlike(prefilter) for prefilter in prefilters]),
        lambda prefilter_hits: concat(
            *[search(prefilter_hits, kind) for kind in KINDS]
        ),
    )


def _apply_labelers(matches: Column, kind: PiiKind) -> Column:
    def build_candidate(match: Column) -> Column:
        return struct(
            lit(KINDS.index(kind)).alias("kind_index"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            lit(kind.is_base).alias("is_base"),
            array(*[labeler(kind, match) for labeler in LABELERS.values()]).alias(
                "votes"
            ),
            array(
                *[
                    extractor(match).cast("int")
                    for extractor in FEATURE_EXTRACTORS.values()
                ]
            ).alias("traits"),
        )

    if kind.is_base:
        matches = F.filter(matches, lambda match: kind.is_valid(match["value"]))
    return transform(matches, build_candidate)
