"""Detect benchmark passages in training documents by winnowing, using only Spark built-ins.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word k-gram and keeps the minimum of
every w consecutive hashes. Texts that share w + k - 1 consecutive words are guaranteed to share a
fingerprint. Candidates are found by joining on fingerprints alone, then expanded to full windows,
compared word for word and merged into spans. There are no false negatives, and hash collisions
cannot cause false positives.

A Bloom filter built from the benchmark drops nearly all non-matching fingerprints before they are
materialized or shuffled, so a benchmark too large to broadcast costs little more than a small one.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from deskhouse.llm.arrays import (
    between,
    covered_length,
    reduce_sliding_windows,
    indices,
    let,
    merge_spans,
    span,
)
from deskhouse.llm.tables import (
    document_key,
    join_by_document,
    pack_documents,
    salted_join,
    screened,
    store,
)

WINDOW_WORDS = 10

# Word delimiters: all non-alphanumeric ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


@dataclass(frozen=True)
class Winnowing:
    """Fingerprinting scheme guaranteed to detect every shared sequence of ``length`` words."""

    length: int

    @property
    def grams_per_window(self) -> int:
        """Number of k-grams per window.

        A larger value yields fewer fingerprints, but k-grams so short that they match by chance.
        """
        return max(1, 2 * self.length // 5)

    def fingerprints(self, word_hashes: Column) -> Column:
        """Return each window's minimum hash, or null if the previous one chose the same k-gram."""

        def select_fingerprints(gram_hashes: Column, min_hashes: Column) -> Column:
            def keep_if_new(min_hash: Column, i: Column) -> Column:
                return when(
                    (i == 0)
                    | (min_hash != min_hashes[i - 1])
                    | (min_hash == gram_hashes[i - 1]),
                    min_hash,
                )

            return transform(min_hashes, keep_if_new)

        def winnow(gram_hashes: Column) -> Column:
            min_hashes = reduce_sliding_windows(
                gram_hashes, self.grams_per_window, least
            )
            return let(
                min_hashes,
                lambda bound_hashes: select_fingerprints(gram_hashes, bound_hashes),
            )

        gram_size = self.length - self.grams_per_window + 1
        return let(reduce_sliding_windows(word_hashes, gram_size, xxhash64), winnow)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, matched word ``spans`` and ``item_ids`` per row.

    ``benchmark`` has ``item_id`` and ``text`` columns. A word matches if it is part of an
    occurrence of ``window_size`` consecutive words from an item, or of an entire shorter item.
    Matching lowercases A to Z and treats ASCII punctuation as a delimiter. Item IDs are sorted as
    strings.

    Null and empty texts have no words in either input. Texts are never truncated. Every input row
    produces an output row, even if its ID is null or duplicated. Item IDs are deduplicated; items
    with a null ID still match but are not listed. Other columns are ignored. An empty benchmark
    yields no matches, and empty ``docs`` yields no rows.
    """
    word_counts, matches = _find_benchmark_matches(docs, benchmark, window_size)
    spans = coalesce("spans", array())
    return join_by_document(word_counts, matches, "left").select(
        "doc.doc_id",
        "n_words",
        covered_length(spans).alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match, preserving all columns."""
    _, matches = _find_benchmark_matches(docs, benchmark, window_size)
    return join_by_document(pack_documents(docs), matches, "left_anti").select("row.*")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all rows and benchmark matches for contaminated documents."""
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    passages = store(_extract_passages(benchmark, window_size))
    # Items shorter than a window need their own scheme. There are at most `window_size` lengths.
    lengths = sorted(
        row.length for row in passages.select("length").distinct().collect()
    )
    schemes = [Winnowing(length) for length in lengths or [window_size]]

    benchmark_fingerprints = store(_fingerprint_benchmark(passages, schemes))
    candidates = store(
        _find_candidate_fingerprints(docs, benchmark_fingerprints, schemes)
    )
    seeds = salted_join(
        candidates.filter("fingerprint IS NOT NULL"),
        benchmark_fingerprints,
        "fingerprint",
        "doc",
    )
    verified_matches = salted_join(_extend(docs, seeds), passages, "passage", "doc")
    matches_by_doc = verified_matches.groupBy("doc").agg(
        collect_set("span").alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    matches = store(matches_by_doc.withColumn("spans", merge_spans(col("spans"))))
    return candidates.filter("opens_row").select("doc", "n_words"), matches


def _split_words(text: Column) -> Column:
    """Tokenize text, mapping delimiters to spaces first to avoid a slower regex split."""
    spaces = " " * len(_SEPARATORS)
    normalized = translate(
        text, string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + spaces
    )
    return array_remove(split(coalesce(normalized, lit("")), " "), "")


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _extract_passages(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Extract each sliding window of each item as a space-joined ``passage`` of ``length`` words."""

    def build_windows(words: Column) -> Column:
        count = when(size(words) > 0, greatest(size(words) - window_size + 1, lit(1)))
        return transform(
            indices(count), lambda start: between(words, start, start + window_size)
        )

    windows = let(_split_words(col("text")), build_windows)
    exploded_df = benchmark.select("item_id", explode(windows).alias("words"))
    return exploded_df.select(
        col("item_id").cast("string"),
        concat_ws(" ", "words").alias("passage"),
        size("words").alias("length"),
    ).distinct()


def _fingerprint_benchmark(
    passages: DataFrame, schemes: Sequence[Winnowing]
) -> DataFrame:
    hashes = _hash_words(split("passage", " "))
    fingerprint_exprs = [
        when(col("length") == s.length, s.fingerprints(hashes)[0]) for s in schemes
    ]
    return passages.select(coalesce(*fingerprint_exprs).alias("fingerprint")).distinct()


def _find_candidate_fingerprints(
    docs: DataFrame, benchmark_fingerprints: DataFrame, schemes: Sequence[Winnowing]
) -> DataFrame:
    """Return document fingerprints that may occur in the benchmark.

    One row flagged ``opens_row`` is always kept per input row. Each fingerprint represents up to
    ``reach`` consecutive windows beginning at ``start``.
    """

    def fingerprint_by_scheme(hashes: Column) -> Column:
        return array(
            *[
                struct(
                    size(hashes).cast("bigint").alias("n_words"),
                    lit(scheme.length).alias("length"),
                    lit(scheme.grams_per_window).alias("reach"),
                    scheme.fingerprints(hashes).alias("fingerprints"),
                )
                for scheme in schemes
            ]
        )

    is_first_row = (col("length") == schemes[0].length) & (
        coalesce("start", lit(0)) == 0
    )
    should_keep = col("fingerprint").isNotNull() | col("opens_row")
    doc_fingerprints = (
        docs.select(
            document_key(),
            inline(let(_hash_words(_split_words(col("text"))), fingerprint_by_scheme)),
        )
        .select("*", posexplode_outer("fingerprints").alias("start", "fingerprint"))
        .withColumn("opens_row", is_first_row)
        .filter(should_keep)
        .drop("fingerprints")
    )
    return screened(doc_fingerprints, benchmark_fingerprints, "fingerprint").filter(
        should_keep
    )


def _extend(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Expand seed matches into the ``span`` and ``passage`` of every candidate window."""
    start, length = col("start"), col("length")
    last_start = least(start + col("reach") - 1, col("n_words").cast("int") - length)
    window_starts = seeds.select(
        "doc", "length", explode(sequence(start, last_start)).alias("start")
    )
    candidate_windows = store(
        window_starts.groupBy("doc").agg(
            collect_set(span(start, start + length)).alias("windows")
        )
    )

    def build_passages(words: Column) -> Column:
        def build_passage(window: Column) -> Column:
            passage = concat_ws(" ", between(words, window["start"], window["end"]))
            return struct(window.alias("span"), passage.alias("passage"))

        return transform("windows", build_passage)

    candidate_docs = join_by_document(
        docs.select(document_key(), "text"), candidate_windows
    )
    return candidate_docs.select(
        "doc", inline(let(_split_words(col("text")), build_passages))
    )
