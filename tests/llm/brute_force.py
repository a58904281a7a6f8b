"""Brute-force reference implementations that compute the operators' expected results."""

import hashlib
import re
from collections import Counter
from itertools import combinations

from tests.llm.corpus import Doc

Span = tuple[str, int, int]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(items: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def find_pii_spans(text: str | None) -> list[Span]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_secret_spans(text: str | None) -> list[Span]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    detectors = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_on_whitespace(lowercase_ascii(text))
    return set(get_ngrams(words, min(shingle_size, len(words)))) if words else set()


def find_near_duplicate_groups(docs: list[Doc], shingle_size: int) -> list[tuple]:
    shingle_sets = [get_shingles(text, shingle_size) for _, text in docs]
    group_ids = list(range(len(docs)))
    for left, right in combinations(range(len(docs)), 2):
        smaller, larger = sorted((shingle_sets[left], shingle_sets[right]), key=len)
        if (
            smaller
            and group_ids[left] != group_ids[right]
            and 100 * len(smaller) >= 80 * len(larger)
        ):
            overlap = len(smaller & larger)
            if 100 * overlap >= 80 * (len(smaller) + len(larger) - overlap):
                old_group, new_group = group_ids[right], group_ids[left]
                group_ids = [
                    new_group if group == old_group else group for group in group_ids
                ]
    min_doc_ids: dict[int, int] = {}
    for (doc_id, _), group in zip(docs, group_ids):
        if doc_id is not None:
            min_doc_ids[group] = min(doc_id, min_doc_ids.get(group, doc_id))
    return [
        (doc[0], len(shingles), min_doc_ids.get(group))
        for doc, shingles, group in zip(docs, shingle_sets, group_ids)
    ]


def compute_contamination(
    docs: list[Doc], benchmark_items: list[Doc], ngram_size: int = 10
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    item_ids_by_ngram: dict[tuple[str, ...], set] = {}
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in get_ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    rows = []
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(get_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids_by_ngram[ngram] - {None}))
        digest = sha256(",".join(sorted(matched_ids)))
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions),
            )
        )
    return rows


def compute_quality_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(get_ngrams(words, 8))
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(get_ngrams(words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def deduplicate_lines(docs: list[Doc], window_size: int = 3) -> list[tuple]:
    """Remove repeated line windows, keeping the first occurrence.

    Distinct texts with the same ID must not share a window: the operator orders them by hash.
    """
    seen, results = set(), {}
    for doc in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)):
        lines = (doc[1] or "").split("\n")
        stripped_lines = [line.strip(" \t\x0b\x0c\r") for line in lines]
        removed_indices = set()
        for indices in get_ngrams(
            [i for i, line in enumerate(stripped_lines) if line], window_size
        ):
            window = tuple(stripped_lines[i] for i in indices)
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc] = doc[0], doc[1] and deduplicated_text, len(removed_indices)
    return [results[doc] for doc in docs]
