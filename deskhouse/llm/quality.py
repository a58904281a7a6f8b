"""Evaluate text quality using metrics from public tokenizers.

A vocabulary is a model of ordinary text. Noise and symbol runs split into short tokens, broken
encodings trigger byte fallback, and lists and spam have low token entropy. Normal ranges differ by
language and script, so each has its own thresholds.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    length,
    lit,
    log2,
    map_from_arrays,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from deskhouse.llm.arrays import let
from deskhouse.llm.batches import Kernel, add_columns, split_lists, text_or_empty
from deskhouse.llm.tokens.vocabulary import Vocabulary
from deskhouse.llm.words import Hashes, hash_windows, hash_words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Limits that a text must satisfy under every vocabulary to be kept."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy_bits: float


# Lenient thresholds for vocabularies of 30,000 to 50,000 tokens, by language code, then by script.
# Such vocabularies encode most other scripts character by character, and the rarest byte by byte.
LANGUAGE_THRESHOLDS = {
    "en": QualityThresholds(1.8, 6.5, 0.15, 4.9),
    "de": QualityThresholds(1.8, 6.0, 0.15, 4.9),
    "es": QualityThresholds(1.6, 6.0, 0.15, 4.8),
    "fr": QualityThresholds(1.6, 6.0, 0.15, 4.8),
    "pt": QualityThresholds(1.6, 6.0, 0.15, 4.8),
    "Latin": QualityThresholds(1.1, 6.5, 0.25, 4.5),
    "Cyrillic": QualityThresholds(1.1, 5.0, 0.2, 4.5),
    "Greek": QualityThresholds(0.6, 4.0, 0.5, 3.3),
    "Arabic": QualityThresholds(0.6, 4.0, 0.4, 3.0),
    "Hebrew": QualityThresholds(0.6, 4.0, 0.4, 3.0),
    "Devanagari": QualityThresholds(0.5, 3.0, 0.5, 3.0),
    "Han": QualityThresholds(0.4, 2.5, 0.7, 4.0),
    "Hiragana": QualityThresholds(0.5, 3.0, 0.5, 4.0),
    "Katakana": QualityThresholds(0.5, 3.0, 0.5, 4.0),
    "Hangul": QualityThresholds(0.5, 3.0, 0.6, 3.3),
    "other": QualityThresholds(0.3, 4.0, 1.0, 2.0),
}
_SCRIPTS = (
    "Latin Cyrillic Greek Arabic Hebrew Devanagari Han Hiragana Katakana Hangul".split()
)

# A text of n tokens cannot score much above log2(n) bits, so its minimum entropy is capped at this
# fraction of log2(n).
_SHORT_TEXT_ENTROPY_RATIO = 0.7

# Computing the metrics takes about 15 times the memory of the input texts.
_BLOCK_BYTES = 4 * 1024 * 1024
_METRICS_SCHEMA = """n_words bigint, n_repeat_words bigint, script string, fertility array<struct<
    n_tokens bigint, chars_per_token double, fallback_share double, entropy_bits double>>"""


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    thresholds: Mapping[str, QualityThresholds] = LANGUAGE_THRESHOLDS,
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, ``base_failed``, ``kept`` and rejection ``reason``.

    A text fails the base rules if it is too short or repeats too many eight-word windows. Otherwise
    its ``fertility`` under each vocabulary must meet the thresholds for its ``lang``. If ``lang`` is
    null, unknown or missing, the lookup falls back to the dominant ``script``, then to ``other``.

    Null and empty texts have no words and fail. Texts are never truncated. Rows are evaluated
    independently, without a shuffle, so null ids and duplicate rows need no special handling, and
    empty input gives empty output. Other columns are ignored.
    """
    return (
        _apply_quality_rules(docs, vocabularies, thresholds)
        .select("row.doc_id", "*")
        .drop("row")
    )


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    thresholds: Mapping[str, QualityThresholds] = LANGUAGE_THRESHOLDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    return (
        _apply_quality_rules(docs, vocabularies, thresholds)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    thresholds: Mapping[str, QualityThresholds],
) -> DataFrame:
    fallback_ids = [vocabulary.fallback_ids() for vocabulary in vocabularies]
    metrics = add_columns(
        docs,
        text_or_empty(),
        _METRICS_SCHEMA,
        lambda: _create_metrics_kernel(vocabularies, fallback_ids),
        carry=[struct("*").alias("row")],
        block_bytes=_BLOCK_BYTES,
    )
    language = col("row.lang").cast("string") if "lang" in docs.columns else lit("")
    is_short = col("n_words") < MIN_WORDS
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    reason = (
        when(is_short, "too_short")
        .when(is_repetitive, "repetitive")
        .otherwise(let(_get_thresholds(thresholds, language), _first_failed_metric))
    )
    return (
        metrics.withColumns(_surface_counts(text_or_empty("row.text")))
        .withColumns({"base_failed": is_short | is_repetitive, "reason": reason})
        .withColumn("kept", col("reason").isNull())
    )


def _surface_counts(text: Column) -> dict[str, Column]:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    counts = {
        "word_chars": length(regexp_replace(text, r"[\x20\x09-\x0D]+", "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": let(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def _get_thresholds(
    thresholds: Mapping[str, QualityThresholds], language: Column
) -> Column:
    def to_struct(band: QualityThresholds) -> Column:
        return struct(
            *[lit(float(limit)).alias(name) for name, limit in asdict(band).items()]
        )

    by_name = map_from_arrays(
        lit(list(thresholds)), array(*map(to_struct, thresholds.values()))
    )
    lookup_keys = language, col("script"), lit("other")
    return coalesce(*[try_element_at(by_name, name) for name in lookup_keys])


def _first_failed_metric(band: Column) -> Column:
    """Return the name of the first metric outside its thresholds for any vocabulary, or null."""

    def get_failure_reason(metrics: Column) -> Column:
        length_bounds = band["min_chars_per_token"], band["max_chars_per_token"]
        short_text_threshold = _SHORT_TEXT_ENTROPY_RATIO * log2(metrics["n_tokens"])
        is_low_entropy = (metrics["entropy_bits"] < band["min_entropy_bits"]) & (
            metrics["entropy_bits"] < short_text_threshold
        )
        return (
            when(
                metrics["fallback_share"] > band["max_fallback_share"], "byte_fallback"
            )
            .when(
                ~metrics["chars_per_token"].between(*length_bounds), "chars_per_token"
            )
            .when(is_low_entropy, "token_entropy")
        )

    return array_min(transform("fertility", get_failure_reason))


def _create_metrics_kernel(
    vocabularies: Sequence[Vocabulary], fallback_ids: Sequence[list[int]]
) -> Kernel:
    encoders = [vocabulary.open() for vocabulary in vocabularies]
    fallback_masks = [
        np.isin(np.arange(max(ids, default=0) + 2), ids) for ids in fallback_ids
    ]
    script_table = _build_script_table()

    def compute_metrics(texts: pa.Array) -> list:
        words = hash_words(texts)
        windows = Hashes(hash_windows(words, REPEAT_WINDOW_WORDS), words.offsets)
        char_counts = pc.utf8_length(texts).to_numpy()
        fertility = []
        for vocabulary, encode, fallback_mask in zip(
            vocabularies, encoders, fallback_masks
        ):
            segments = vocabulary.cut(texts)
            ids = split_lists(segments.assemble(segments.encode(encode)))
            fertility.append(
                [
                    _compute_fertility(*pair, fallback_mask)
                    for pair in zip(ids, char_counts)
                ]
            )
        return [
            np.diff(words.offsets),
            [
                _count_repeated_words(window_hashes)
                for window_hashes in windows.per_text()
            ],
            [_detect_dominant_script(text.as_py(), script_table) for text in texts],
            list(map(list, zip(*fertility))),
        ]

    return compute_metrics


def _count_repeated_words(window_hashes: np.ndarray) -> int:
    """Count the words in repeated windows, given the hash of the window starting at each word."""
    full_windows = window_hashes[: 1 - REPEAT_WINDOW_WORDS]
    sorted_hashes = np.sort(full_windows)
    repeated = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(full_windows, repeated))
    return REPEAT_WINDOW_WORDS + int(
        np.minimum(np.diff(starts), REPEAT_WINDOW_WORDS).sum()
    )


def _compute_fertility(
    ids: np.ndarray, n_chars: int, fallback_mask: np.ndarray
) -> tuple:
    unique_ids, counts = np.unique(ids, return_counts=True)
    n_fallbacks = counts @ fallback_mask.take(unique_ids, mode="clip")
    n_tokens = max(len(ids), 1)
    return (
        len(ids),
        n_chars / n_tokens,
        n_fallbacks / n_tokens,
        _collision_entropy(counts, len(ids)),
    )


def _collision_entropy(counts: np.ndarray, n_tokens: int) -> float:
    """Return the order-2 Renyi entropy: -log2 of the chance that two tokens of the text are equal.

    Unlike the Shannon entropy of the observed counts, it doesn't grow with text length, so one
    threshold works for both short and long documents.
    """
    return math.log2((n_tokens * (n_tokens - 1) + 1) / (counts @ (counts - 1) + 1))


def _build_script_table() -> np.ndarray:
    """Map BMP code points to 0 for non-letters, 1 for other scripts and 2+ for ``_SCRIPTS``."""
    bmp_chars = "".join(map(chr, range(0x10000)))
    table = np.zeros(len(bmp_chars), np.uint8)
    for script_id, name in enumerate(["L", *_SCRIPTS], start=1):
        for match in regex.finditer(rf"\p{{{name}}}+", bmp_chars):
            table[match.start() : match.end()] = script_id
    return table


def _detect_dominant_script(text: str, script_table: np.ndarray) -> str:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
    script_counts = np.bincount(
        script_table.take(code_points, mode="clip"), minlength=2
    )[1:]
    return ["other", *_SCRIPTS][script_counts.argmax()]
