"""Cheap, noisy labeling functions for candidate spans: 1 is PII, -1 is not PII and 0 is abstain."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from deskhouse.llm.personal_data.kinds import PiiKind

# Context keywords that precede non-personal identifiers.
_NEGATIVE_CUE = (
    "version|release|build|isbn|order|invoice|serial|sku|part|model|ticket|chapter"
)
# Placeholder values: a single repeated digit, or the sequence 123456789.
_DUMMY_DIGITS_PATTERN = r"^\D*+(\d)(?:\D*+\1)++\D*$|1\D?2\D?3\D?4\D?5\D?6\D?7\D?8\D?9"


def _vote(condition: Column, vote: int) -> Column:
    return when(condition, vote).otherwise(0)


def _vote_if_matches(match: Column, pattern: str | None, vote: int) -> Column:
    return _vote(match["value"].rlike(f"(?iu){pattern}"), vote) if pattern else lit(0)


def _label_validity(kind: PiiKind, match: Column) -> Column:
    return (
        when(kind.is_valid(match["value"]), 1).otherwise(-1)
        if kind.is_valid
        else lit(0)
    )


def _label_usual_format(kind: PiiKind, match: Column) -> Column:
    if not kind.usual_form:
        return lit(0)
    return when(match["value"].rlike(kind.usual_form), 1).otherwise(-1)


def _label_dummy_digits(kind: PiiKind, match: Column) -> Column:
    return _vote(match["value"].rlike(_DUMMY_DIGITS_PATTERN), -1)


def _label_primary_gazetteer(kind: PiiKind, match: Column) -> Column:
    return _vote_if_matches(match, "".join(kind.listed[:1]), 1)


def _label_secondary_gazetteer(kind: PiiKind, match: Column) -> Column:
    return _vote_if_matches(match, "".join(kind.listed[1:]), 1)


def _label_blocklist(kind: PiiKind, match: Column) -> Column:
    return _vote_if_matches(match, kind.blocked, -1)


def _label_positive_cue(kind: PiiKind, match: Column) -> Column:
    return _vote(
        match["before"].rlike(rf"(?iU)\b(?:{kind.cue})\b(?:\W++\w++){{0,3}}\W*$"), 1
    )


def _label_negative_cue(kind: PiiKind, match: Column) -> Column:
    pattern = rf"(?iU)\b(?:{_NEGATIVE_CUE})(?: number| no| id)?\W*$"
    return _vote(match["before"].rlike(pattern), -1)


def _label_partial_match(kind: PiiKind, match: Column) -> Column:
    is_partial = match["before"].rlike(r"(?U)(?:\w|\d[ ./-])\z") | match["after"].rlike(
        r"(?U)^(?:\w|[./-]\d)"
    )
    return _vote(is_partial, -1)


LABELERS: dict[str, Callable[[PiiKind, Column], Column]] = {
    "regex_valid": _label_validity,
    "regex_usual_form": _label_usual_format,
    "regex_filler": _label_dummy_digits,
    "gazetteer_listed": _label_primary_gazetteer,
    "gazetteer_also_listed": _label_secondary_gazetteer,
    "gazetteer_blocked": _label_blocklist,
    "context_announced": _label_positive_cue,
    "context_announced_as_thing": _label_negative_cue,
    "context_part_of_longer_code": _label_partial_match,
}

# Context features that no labeler uses. The final classifier learns their weights, which lets it
# generalize beyond the gazetteers.
FEATURE_EXTRACTORS: dict[str, Callable[[Column], Column]] = {
    "opens_sentence": lambda match: match["before"].rlike(r"(?:^|[.!?]\s+|\n)\z"),
    "follows_colon": lambda match: match["before"].rlike(r"[:=]\s*\z"),
    "closes_clause": lambda match: match["after"].rlike(r"^(?:[,.;)\n]|\z)"),
}
