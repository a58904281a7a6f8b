"""Generate a small archive of mostly edge-case rows. All data is synthetic and deliberately corrupted.

Values are sampled from short lists so that ties, duplicates and boundary values are common.
"""

import json
from datetime import datetime, timedelta
from random import Random
from typing import Any

from deskhouse.domain import KNOWN_HEADERS
from tests.builders import (
    HEADERS,
    TIME_COLUMNS,
    make_csv_text,
    make_incident,
    source_values,
    make_workbook,
)

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "NaT",
    "2025-03-03",
    "2025-3-3 1:2:3",
    "03/03/2025 10:00:00",
    "2025-02-30 10:00:00",
    "2025-03-03 24:00:00",
    "2025-03-03 10:00:60",
    "2025-03-03 10:00:00Z",
    "2025-03-03 10:00:00.5",
    "2025-03-03 10:00:00\n",
    "\t2025-03-03 10:00:00",
    "2025-03-03t10:00:00",
    "  2025-03-03T10:00:00 ",
    "2024-02-29 23:59:59",
    "1500-01-01 00:00:00",
    "1969-12-31 23:59:59",
    "2023-01-01 23:59:59",
    "2023-01-02 00:00:00",
    "2025-03-09 02:30:00",
    "2025-12-28 23:59:59",
    "2025-12-31 23:59:59",
    "2026-01-01 00:00:00",
    "2026-01-31 23:59:59",
    "2026-02-01 00:00:00",
]
EDGE_CASE_DURATIONS = [
    None,
    "",
    "nan",
    "10.0",
    "1e3",
    "\t5",
    "- 5",
    "٣",
    " +7 ",
    "-45",
    "0",
    "007",
]
HUGE_DURATIONS = [str(2**31), str(2**62), str(2**63)]
PRIORITIES = ["1-Crítica", "2-Alta", "3-Média", "4-Baixa", "5-Mínima"]
MISSPELLED_PRIORITIES = ["3 - Média", " 2-Alta", "2-ALTA", "Alta", "3"]
EDGE_CASE_PRIORITIES = [None, "", "-", *MISSPELLED_PRIORITIES, "7-x-y", "0-", "٣-a"]
EDGE_CASE_NAMES = [
    None,
    "",
    "nan",
    "mail",
    "Mail ",
    "Caf\u00e9",
    "Cafe\u0301",
    "\uff21",
    "\U0001f600",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "nan",
    " a ",
    'say "hi", twice',
    "a\nb",
    "a\r\nb",
    "c:\\",
    "\t\U0001f525",
]

_INITIAL_LANDING_TIMES = [
    datetime(2025, 4, 1),
    datetime(2025, 10, 1),
    datetime(2026, 1, 2),
]
_UPDATE_LANDING_TIMES = [
    datetime(2025, 4, 1),
    datetime(2026, 1, 2),
    datetime(2026, 1, 20, 0, 0, 0, 500),
]
_BURST_START_TIMES = [
    datetime(2025, 3, 3, 23),
    datetime(2025, 9, 30, 12),
    datetime(2025, 11, 20, 8),
]
_TIME_OFFSETS_SECONDS = [
    0,
    0,
    1,
    899,
    900,
    1800,
    1801,
    3600,
    3601,
    5401,
    86400,
    86401,
    604800,
    604801,
]
_INCIDENT_NUMBER_COUNT = 500


def generate_edge_case_tables() -> dict[str, list[dict[str, Any]]]:
    rng = Random(11)
    history = generate_edge_case_deliveries(rng, 900, _INITIAL_LANDING_TIMES)
    return {
        "incidents": history + [history[0]] * 450,
        "incident_updates": _generate_updates(rng),
        "incident_sheet_rows": [_generate_sheet_row(rng) for _ in range(60)] * 2,
        "incident_csv_files": _make_file_records(
            "file_id", "content", _generate_csv_files(rng)
        ),
        "incident_json_lines": _make_file_records(
            "line_id", "payload", _generate_json_lines(rng)
        ),
        "incident_workbooks": _make_file_records(
            "workbook_id", "content", _generate_workbooks(rng)
        ),
        "events": [_generate_event(rng) for _ in range(200)],
    }


def generate_edge_case_deliveries(
    rng: Random, count: int, landing_times: list[datetime] = _INITIAL_LANDING_TIMES
) -> list[dict[str, Any]]:
    """Generate incidents. Rows sharing a number and source file are exact duplicates, as in real extracts."""
    versions: dict[tuple[str, str], dict[str, Any]] = {}
    rows = []
    for _ in range(count):
        landed_at = rng.choice(landing_times)
        source_file = f"{landed_at:%Y/%m}={rng.choice('aB')} %é"
        row = _generate_edge_case_incident(rng) | {
            "source_file": source_file,
            "landed_at": landed_at,
        }
        rows.append(versions.setdefault((row["numero"], source_file), row))
    return rows


def _generate_edge_case_incident(rng: Random) -> dict[str, Any]:
    def sample_value(typical_values: list, edge_cases: list) -> Any:
        return rng.choice(typical_values if rng.random() < 0.75 else edge_cases)

    number = rng.randrange(_INCIDENT_NUMBER_COUNT)
    opened_at = rng.choice(_BURST_START_TIMES) + timedelta(
        seconds=rng.choice(_TIME_OFFSETS_SECONDS)
    )
    opened_at += timedelta(days=sample_value([0], list(range(-40, 40))))
    duration_seconds = rng.choice(
        [-5, 0, 60, 14400, 14401, 43200, 144000, 144001, 432001, 9_000_000]
    )
    finished_at = str(opened_at + timedelta(seconds=duration_seconds))
    durations = [str(duration_seconds + offset) for offset in (0, 60, -61)]
    edge_case_parents = ["", "nan", "INC-1", "INC0", f"INC{number}", f"INC{number + 1}"]
    return make_incident(
        f"INC{number}",
        prioridade=sample_value(PRIORITIES, EDGE_CASE_PRIORITIES),
        produto=sample_value(["Mail", "Web", "NAO_CLASSIFICADO"], EDGE_CASE_NAMES),
        categoria=sample_value(["Login", "Disk"], EDGE_CASE_NAMES),
        subcategoria=rng.choice(EDGE_CASE_NAMES),
        grupo_designado=sample_value(["Desk", "Network"], [None, None, "desk", ""]),
        item_configuracao=sample_value(
            ["hub", "hub", f"host-{number % 40}"], EDGE_CASE_NAMES
        ),
        aberto=sample_value([str(opened_at)], EDGE_CASE_TIMESTAMPS),
        resolvido=sample_value([finished_at, None], EDGE_CASE_TIMESTAMPS),
        encerrado=sample_value([finished_at, None], EDGE_CASE_TIMESTAMPS),
        duracao=sample_value(durations, EDGE_CASE_DURATIONS + HUGE_DURATIONS),
        codigo_fechamento=rng.choice(EDGE_CASE_NAMES),
        descricao_resumida=rng.choice(EDGE_CASE_TEXTS),
        solucao=rng.choice(EDGE_CASE_TEXTS),
        aberto_por=sample_value(["Monitoramento"], ["Manual", "monitoramento", None]),
        incidente_pai=sample_value([None, None, f"INC{number - 1}"], edge_case_parents),
        status=sample_value(
            ["Encerrado", "Sem Intervenção"], [None, "Sem Intervenc\u0327a\u0303o", ""]
        ),
        entrou_kpi=sample_value(["SIM"], ["NAO", "NAO", "sim", "SIM ", None]),
        kpi_violado=sample_value(["SIM", "NAO"], [None, "NÃO", "sim"]),
    )


def _generate_updates(rng: Random) -> list[dict[str, Any]]:
    rows = generate_edge_case_deliveries(rng, 300, _UPDATE_LANDING_TIMES)
    new_incidents = [
        make_incident(
            f"INC{_INCIDENT_NUMBER_COUNT + day}",
            produto="AAA first",
            categoria="zzz last",
            grupo_designado="Cloud",
            aberto=f"2026-01-{day:02d} 08:00:00",
            source_file="january",
            landed_at=_UPDATE_LANDING_TIMES[-1],
        )
        for day in range(1, 15)
    ]
    return [row | {"canal": row["subcategoria"]} for row in rows + new_incidents]


def _generate_sheet_row(rng: Random) -> dict[str, Any]:
    timestamps = [
        None,
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 12, 31, 23, 59, 59, 999_999),
    ]
    durations = [
        None,
        float("nan"),
        float("inf"),
        -0.0,
        10.5,
        -2.0,
        31536000.0,
        1e22,
        1.25e-7,
    ]
    timestamp_fields = {name: rng.choice(timestamps) for name in TIME_COLUMNS}
    return (
        _generate_edge_case_incident(rng)
        | timestamp_fields
        | {"duracao": rng.choice(durations)}
    )


def _generate_csv_files(rng: Random) -> list[str]:
    def generate_records(count: int) -> list[list]:
        return [source_values(_generate_edge_case_incident(rng)) for _ in range(count)]

    valid_csv = make_csv_text([HEADERS, *generate_records(3)])
    return [
        valid_csv,
        valid_csv,
        "\ufeff" + make_csv_text([HEADERS, *generate_records(9)], "\n").rstrip("\n"),
        "\r\n\n" + valid_csv.replace("\r\nINC", "\r\n\r\n\nINC"),
        make_csv_text(record[::-1] for record in [HEADERS, *generate_records(9)]),
        make_csv_text(
            [
                [*HEADERS, "Canal", "Other"],
                *[[*row, "Chat", "x"] for row in generate_records(9)],
            ]
        ),
        make_csv_text(
            [
                HEADERS,
                ["too", "few"],
                [*HEADERS, "many"],
                [None] * 19,
                [" "],
                *generate_records(2),
            ]
        ),
        make_csv_text([HEADERS[1:], *[row[1:] for row in generate_records(2)]]),
        make_csv_text(
            [[*HEADERS, HEADERS[0]], *[[*row, "again"] for row in generate_records(2)]]
        ),
        valid_csv.replace(",", ";"),
        make_csv_text([HEADERS]),
        "\ufeff",
        "",
    ]


def _generate_json_lines(rng: Random) -> list[str]:
    def generate_line(ensure_ascii: bool) -> str:
        row = _generate_edge_case_incident(rng) | {"canal": rng.choice(EDGE_CASE_NAMES)}
        names = rng.sample(list(KNOWN_HEADERS), 15)
        return json.dumps(
            {KNOWN_HEADERS[name]: row[name] for name in names},
            ensure_ascii=ensure_ascii,
        )

    valid_lines = [generate_line(ensure_ascii) for ensure_ascii in (True, False) * 10]
    edge_case_objects = [
        "{}",
        ' {"Duração": 120, "Status": true, "unknown": {"a": [1]}}\t',
        '{"Duração": -123456789012345678901234567890, "Produto": [1,"a"], "Solução": {"a":null}}',
        '{"Duração": 10.5, "status": "lower-case key"}',
        '{"Status": "first", "Status": "last", "Produto": "first", "Produto": null}',
    ]
    non_objects = [
        "",
        " ",
        "null",
        "7",
        '"text"',
        "plain text",
        "[]",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]",
    ]
    malformed_objects = [
        "{'Status': 'x'}",
        '{"Status": "x",}',
        '{"Duração": NaN}',
        '{"Status": "x"} tail',
    ]
    return [
        *valid_lines,
        valid_lines[0],
        valid_lines[0][:-1],
        valid_lines[1][:40],
        *edge_case_objects,
        *non_objects,
        *malformed_objects,
    ]


def _generate_workbooks(rng: Random) -> list[bytes]:
    rows = [source_values(_generate_edge_case_incident(rng)) for _ in range(5)]
    valid_workbook = make_workbook([HEADERS, *rows])
    return [
        valid_workbook,
        valid_workbook,
        valid_workbook[:-30],
        b"",
        make_workbook([HEADERS, *rows], sheet="Other"),
    ]


def _make_file_records(
    id_column: str, content_column: str, contents: list
) -> list[dict[str, Any]]:
    lineage = {"source_file": "upload", "landed_at": _INITIAL_LANDING_TIMES[0]}
    indexed_contents = enumerate(contents, start=-1)
    return [
        {id_column: record_id, **lineage, content_column: content}
        for record_id, content in indexed_contents
    ]


def _generate_event(rng: Random) -> dict[str, Any]:
    event_time = datetime(2024, 2, 20) + timedelta(hours=rng.randrange(24 * 20))
    return {
        "event_id": rng.randrange(50),
        "ts": rng.choice([None, event_time, event_time, event_time]),
        "event_type": rng.choice([None, "", "view", "View"]),
    }
