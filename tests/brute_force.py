"""Brute-force Python reference implementations of jobs that cannot be expressed in SQL."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations, pairwise
from typing import Any

from deskhouse.domain import KNOWN_HEADERS

Record = Mapping[str, Any]


def read_time(text: str | None) -> datetime | None:
    match = re.fullmatch(
        r" *(\d{4})-(\d\d)-(\d\d)[ T](\d\d):(\d\d):(\d\d) *", text or "", re.ASCII
    )
    try:
        return datetime(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def read_integer(text: str | None) -> int | None:
    is_integer = re.fullmatch(r" *[+-]?\d+ *", text or "", re.ASCII)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def landing_text(value: Any) -> str | None:
    if isinstance(value, datetime):
        return value.isoformat(" ", "seconds")
    if isinstance(value, float):
        return (
            f"{Decimal(repr(value + 0.0)).normalize():f}"
            if math.isfinite(value)
            else None
        )
    return value


def group_by(rows: Iterable, key: Callable[[Any], Hashable]) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def get_latest_records(rows: Iterable[Record]) -> list[Record]:
    sorted_rows = sorted(rows, key=lambda row: (row["landed_at"], row["source_file"]))
    return list({row["numero"]: row for row in sorted_rows}.values())


def parse_csv_records(content: str) -> Iterator[list[str] | None]:
    """Parse CSV character by character, yielding each record's fields or None for bad quoting."""
    fields = [""]
    state = "start"
    is_valid = True
    is_blank = True
    for token in re.findall(r"(?s)\r\n|.", content.removeprefix("\ufeff")):
        if state != "quoted" and token in ("\n", "\r\n"):
            if not is_blank:
                yield fields if is_valid else None
            fields = [""]
            state = "start"
            is_valid = True
            is_blank = True
            continue
        is_blank = False
        if state == "quoted" and token == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and token == '"'):
            fields[-1], state = fields[-1] + token, "quoted"
        elif token == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and token == '"':
            state = "quoted"
        else:
            is_valid = is_valid and state != "closed" and token != '"'
            fields[-1], state = fields[-1] + token, "plain"
    if not is_blank:
        yield fields if is_valid and state != "quoted" else None


def parse_json_line(payload: str) -> list[str | None] | None:
    """Return the known columns of a JSON line, or None if it is not a single valid object."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def to_text(value: Any) -> str | None:
        is_text = value is None or isinstance(value, str)
        return value if is_text else json.dumps(value, separators=(",", ":"))

    try:
        parsed = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return [to_text(parsed.get(header)) for header in KNOWN_HEADERS.values()]


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components with at least two nodes."""
    components: set[frozenset] = set()
    for edge in map(frozenset, edges):
        overlapping = {component for component in components if component & edge}
        components = (components - overlapping) | {edge.union(*overlapping)}
    return {component for component in components if len(component) > 1}


def find_outages(
    deliveries: Iterable[Record], gap_seconds: int = 1800
) -> Iterator[tuple]:
    incidents = {row["numero"]: row for row in get_latest_records(deliveries)}
    opened_at = {number: read_time(row["aberto"]) for number, row in incidents.items()}
    config_items = {
        number: row["item_configuracao"] for number, row in incidents.items()
    }
    candidates = [
        number
        for number in incidents
        if opened_at[number] and config_items[number] is not None
    ]
    edges = [
        (a, b)
        for a, b in combinations(candidates, 2)
        if config_items[a] == config_items[b]
        and abs((opened_at[a] - opened_at[b]).total_seconds()) <= gap_seconds
    ]
    parents = {number: row["incidente_pai"] for number, row in incidents.items()}
    edges += [
        (child, parent) for child, parent in parents.items() if parent in incidents
    ]
    for cluster in find_connected_components(edges):
        timestamps = [opened_at[number] for number in cluster if opened_at[number]]
        yield (
            min(cluster),
            len(cluster),
            len({config_items[number] for number in cluster} - {None}),
            sum(incidents[number]["entrou_kpi"] == "SIM" for number in cluster),
            min(timestamps, default=None),
            max(timestamps, default=None),
        )


def find_parent_matches(deliveries: Iterable[Record]) -> list[tuple]:
    rows = {
        (row["numero"], row["incidente_pai"], read_time(row["aberto"]))
        for row in deliveries
    }
    timestamped_rows = [row for row in rows if row[2]]
    pairs = [
        (child, parent, int((opened_at - parent_opened_at).total_seconds()))
        for child, parent, opened_at in timestamped_rows
        for number, _, parent_opened_at in timestamped_rows
        if parent == number != child
    ]
    pairs_in_window = [pair for pair in pairs if 0 <= pair[2] <= 86400]
    return [
        min(group)
        for group in group_by(pairs_in_window, lambda pair: pair[:2]).values()
    ]


def find_change_points(
    counts: Sequence[int], max_cuts: int, min_days: int
) -> Iterator[tuple]:
    """Yield each split's number, the index of the day after it, both means and the exact gain."""
    prefix_sums = [0, *accumulate(counts)]
    prefix_squares = [0, *accumulate(count**2 for count in counts)]

    def mean(start: int, end: int) -> Fraction:
        return Fraction(prefix_sums[end] - prefix_sums[start], end - start)

    def squared_error(start: int, end: int) -> Fraction:
        return (
            prefix_squares[end]
            - prefix_squares[start]
            - (end - start) * mean(start, end) ** 2
        )

    bounds = [0, len(counts)]
    for split_number in range(1, max_cuts + 1):
        candidates = [
            (
                squared_error(start, split)
                + squared_error(split, end)
                - squared_error(start, end),
                split,
                start,
                end,
            )
            for start, end in pairwise(sorted(bounds))
            for split in range(start + min_days, end - min_days + 1)
        ]
        error_delta, split, start, end = min(candidates, default=(0, 0, 0, 0))
        if error_delta >= 0:
            return
        bounds.append(split)
        yield split_number, split, float(mean(start, split)), float(
            mean(split, end)
        ), float(-error_delta)
