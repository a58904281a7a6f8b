"""Detect credentials and classify them by ownership, using only built-in Spark functions.

A key from a tutorial looks just like a real one, but it appears in the repositories of many
unrelated owners. So every candidate is hashed, and each hash is counted over the whole corpus by
distinct repositories and owners. No secret is stored or shuffled as plain text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from deskhouse.llm.arrays import let
from deskhouse.llm.matches import find_all, drop_nested_spans
from deskhouse.llm.tables import salted_join, store


@dataclass(frozen=True)
class SecretPattern:
    """Regex for one kind of secret. The span is the full match; ``group`` captures the secret."""

    kind: str
    pattern: str
    group: int = 0
    is_base: bool = False


# Matches of a base pattern are always reported; the others only if they are classified as live.
# Possessive quantifiers and lookbehinds keep the search linear on long runs of one character class.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]++)""",
        group=2,
        is_base=True,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}+", is_base=True),
    SecretPattern("hex", r"[0-9a-f]{24,}+", is_base=True),
    SecretPattern(
        "vendor_token",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|npm_|hf_)"
        r"[\w-]{16,}+",
    ),
    SecretPattern(
        "web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"
    ),
    SecretPattern("bearer", r"Bearer ([\w.~+/=-]{16,}+)", group=1),
    SecretPattern("url_password", r"://[^\s:/@]++:([^\s/@]++)@", group=1),
    SecretPattern(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
        group=1,
    ),
)
KINDS = tuple(spec.kind for spec in SECRET_PATTERNS)
BASE_KINDS = tuple(spec.kind for spec in SECRET_PATTERNS if spec.is_base)

_MIN_SECRET_CHARS = 6
_MIN_ENTROPY_BITS = 3.0
# Common placeholders for real secrets.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|x{6}|^[$<{%]"
)


@dataclass(frozen=True)
class OwnershipRule:
    """A secret is widely copied if it has many owners and none holds most of its repositories."""

    min_owners: int = 3
    max_owner_share: float = 0.8

    def verdict(self) -> Column:
        is_widely_copied = (col("n_owners") >= self.min_owners) & (
            col("top_owner_repositories")
            <= self.max_owner_share * col("n_repositories")
        )
        return (
            when(is_widely_copied, "example")
            .when(col("looks_live"), "live")
            .otherwise("weak")
        )


def scan_secrets(
    docs: DataFrame, repository: str, owner: str, rule: OwnershipRule = OwnershipRule()
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, ordered by code point offset.

    A span has ``kind``, ``start``, ``end``, ``is_base``, the secret's ``digest``, its
    ``n_repositories`` and ``n_owners``, and a ``verdict``: ``example`` if it is widely copied,
    ``live`` if it is not and looks randomly generated, and ``weak`` otherwise. ``repository`` and
    ``owner`` are column names; repositories are scoped by owner.

    Null and empty texts have no spans, and texts are never truncated. Null owners count as one
    owner, and likewise for repositories. Every input row produces one output row, even with a null
    or duplicate id, and duplicates don't inflate the counts. Other columns are ignored. Empty input
    gives empty output.
    """
    scanned = store(
        docs.select(
            monotonically_increasing_id().alias("row_id"),
            "doc_id",
            col(repository).alias("repository"),
            col(owner).alias("owner"),
            concat(
                *[_find_candidates(col("text"), spec) for spec in SECRET_PATTERNS]
            ).alias("candidates"),
        )
    )
    occurrences = scanned.select(
        "row_id", "doc_id", "repository", "owner", inline("candidates")
    )
    ownership = store(_aggregate_ownership(occurrences))
    with_ownership = salted_join(
        occurrences, ownership, "digest", spread_by="row_id", counts=ownership
    )

    fields = (
        "kind",
        "start",
        "end",
        "is_base",
        "digest",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    is_reported = col("is_base") | (col("verdict") == "live")
    reports = (
        with_ownership.withColumn("verdict", rule.verdict())
        .groupBy("row_id", "doc_id")
        .agg(collect_list(when(is_reported, struct(*fields))).alias("spans"))
        .select("doc_id", drop_nested_spans(col("spans")).alias("spans"))
    )
    clean_docs = scanned.filter(size("candidates") == 0).select(
        "doc_id", array().alias("spans")
    )
    return reports.unionByName(clean_docs)


def _aggregate_ownership(occurrences: DataFrame) -> DataFrame:
    """Count each secret's occurrences, distinct owners and distinct repositories.

    Aggregates in stages, each combined map-side, so that a common secret doesn't skew one task.
    """
    total_count = F.sum("count").alias("count")
    return (
        occurrences.groupBy("digest", "owner", "repository")
        .count()
        .groupBy("digest", "owner")
        .agg(total_count, count("*").alias("repositories"))
        .groupBy("digest")
        .agg(
            total_count,
            count("*").alias("n_owners"),
            F.sum("repositories").alias("n_repositories"),
            F.max("repositories").alias("top_owner_repositories"),
        )
    )


def _find_candidates(text: Column, spec: SecretPattern) -> Column:
    def build_candidate(match: Column, secret: Column) -> Column:
        candidate = struct(
            lit(spec.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            lit(spec.is_base).alias("is_base"),
            sha2(secret, 256).alias("digest"),
            _is_likely_live(secret).alias("looks_live"),
        )
        return when(length(secret) >= _MIN_SECRET_CHARS, candidate)

    def parse_match(match: Column) -> Column:
        secret = regexp_extract(match["value"], spec.pattern, spec.group)
        return let(
            regexp_replace(secret, r"\s+", ""),
            lambda stripped: build_candidate(match, stripped),
        )

    candidates = transform(find_all(text, spec.pattern), parse_match)
    return F.filter(candidates, lambda candidate: candidate.isNotNull())


def _is_likely_live(secret: Column) -> Column:
    has_digit_and_letter = secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")
    return (
        has_digit_and_letter
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
        & (_entropy(secret) >= _MIN_ENTROPY_BITS)
    )


def _entropy(secret: Column) -> Column:
    """Return the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(secret, character)) / length(secret)
        return acc - let(probability, lambda p: p * log2(p))

    return aggregate(array_distinct(split(secret, "")), lit(0.0), add_entropy_term)
