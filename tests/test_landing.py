"""Test that every delivery format lands without adding, dropping or altering values.

All extracts are synthetic, and many are deliberately corrupted.
"""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, substring_index

from deskhouse.domain import KNOWN_HEADERS
from deskhouse.sources import queries
from deskhouse.sources.csv_extracts import validate_csv_structure, screen_csv
from deskhouse.sources.csv_files import screen_csv_files
from deskhouse.sources.json_extracts import screen_json
from deskhouse.sources.landing import METADATA_COLUMNS, MissingColumnsError
from deskhouse.sources.uploads import land_uploads, read_processed_uploads
from deskhouse.sources.workbooks import screen_workbooks
from deskhouse.storage.listing import list_files
from deskhouse.streaming.bronze import BronzeTable
from deskhouse.streaming.queries import bronze_mixed_formats
from tests import brute_force
from tests.builders import (
    HEADERS,
    RawCell,
    read_archive_table,
    make_csv_text,
    deliveries,
    make_incident,
    settings,
    source_values,
    table,
    make_workbook,
    write_archive,
)
from tests.comparison import assert_rows, collect_records, collect_rows
from tests.odd_rows import EDGE_CASE_NAMES, EDGE_CASE_TEXTS

parametrize_archives = pytest.mark.parametrize(
    "archive", ["sf0.001", "odd", "empty"], indirect=True
)


def parse_csv_strict(file_id: int, content: str) -> tuple[tuple, list[tuple]]:
    """Return the expected structure validation summary and valid rows for a CSV file."""
    header, *records = list(brute_force.parse_csv_records(content)) or [[]]
    header_counts = Counter(header)
    if any(header_counts[name] != 1 for name in HEADERS):
        return (
            file_id,
            False,
            sum(not header_counts[name] for name in HEADERS),
            None,
            None,
            None,
        ), []
    valid_records = [
        dict(zip(header, record))
        for record in records
        if record and len(record) == len(header)
    ]
    rows = [
        (file_id, *[record.get(h) or None for h in KNOWN_HEADERS.values()])
        for record in valid_records
    ]
    return (
        file_id,
        True,
        0,
        len(header) - len(HEADERS),
        len(rows),
        len(records) - len(rows),
    ), rows


@parametrize_archives
def test_typed_rows_land_as_strings(spark, archive):
    expected = [
        (*map(brute_force.landing_text, source_values(row)), row["source_file"])
        for row in read_archive_table(archive, "incident_sheet_rows")
    ]
    assert_rows(queries.landing_normalize_typed_rows(spark, archive), expected)


@parametrize_archives
def test_csv_landing_matches_strict_parser(spark, archive):
    files = read_archive_table(archive, "incident_csv_files")
    parsed_files = [
        parse_csv_strict(file["file_id"], file["content"]) for file in files
    ]
    assert_rows(
        queries.landing_shape_check(spark, archive),
        [summary for summary, _ in parsed_files],
    )
    landed_df = queries.landing_csv_multiline(spark, archive)
    assert_rows(landed_df, [row for _, rows in parsed_files for row in rows])


def generate_corrupted_csv(rng: Random, num_records: int) -> str:
    body = list(
        make_csv_text(
            [rng.choices(EDGE_CASE_TEXTS, k=len(HEADERS)) for _ in range(num_records)]
        )
    )
    for _ in range(rng.randrange(4)):
        body[rng.randrange(len(body))] = rng.choice(["", '"', ",", "\n", "\r", "x"])
    return make_csv_text([HEADERS]) + "".join(body)


def test_corrupted_csv_parsing_matches_strict_parser(spark):
    rng = Random(7)
    files = [(file_id, generate_corrupted_csv(rng, 6)) for file_id in range(300)]
    parsed_files = [parse_csv_strict(*file) for file in files]
    extracts_df = table(spark, "file_id bigint, content string", files)
    assert_rows(
        validate_csv_structure(extracts_df), [summary for summary, _ in parsed_files]
    )
    valid_df = (
        screen_csv(extracts_df)
        .filter("reason IS NULL")
        .select("file_id", *KNOWN_HEADERS)
    )
    assert_rows(valid_df, [row for _, rows in parsed_files for row in rows])


@pytest.mark.parametrize("lines_per_piece", [1, 3, 1000])
def test_chunked_csv_read_matches_whole_file_read(
    spark, archives, tmp_path, lines_per_piece
):
    rng = Random(8)
    contents = [
        file["content"]
        for file in read_archive_table(archives["odd"], "incident_csv_files")
    ]
    contents += [generate_corrupted_csv(rng, 60) + "\r\n" for _ in range(20)]
    contents += [
        contents[0].replace(HEADERS[0], f'\ufeff"{HEADERS[0]}"'),
        contents[0] + '"open\n,',
    ]
    record = ",".join("x" * len(HEADERS))
    contents += [
        contents[-3].replace(",", ";"),
        make_csv_text([HEADERS]) + record + "\r",
        "",
        "\n\n",
    ]
    contents += [
        make_csv_text([HEADERS]) + f'{record}\n"never closed\n' + f'{record}""\n' * 200
    ]
    for index, content in enumerate(contents):
        (tmp_path / str(index)).write_bytes(content.encode())
    parsed_files = [parse_csv_strict(*file) for file in enumerate(contents)]

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        screened_df = screen_csv_files(
            spark, list_files(spark, str(tmp_path)), lines_per_piece
        )
    file_id = substring_index("source_file", "/", -1).cast("int")
    rows = collect_rows(screened_df.select("reason", file_id, *KNOWN_HEADERS))
    expected = Counter(row for _, valid_rows in parsed_files for row in valid_rows)
    assert Counter(row[1:] for row in rows if not row[0]) == expected
    rejected_counts = Counter(row[1] for row in rows if row[0])
    assert all(
        rejected_counts[index] == num_invalid
        for (index, accepted, *_, num_invalid), _ in parsed_files
        if accepted
    )
    whole_file_df = screen_csv(
        table(spark, "file_id int, content string", enumerate(contents))
    )
    assert_rows(
        screened_df.withColumn("source_file", file_id), collect_rows(whole_file_df)
    )


def test_long_csv_field_is_not_truncated(spark):
    text = 'a "quoted", line\r\n' * 100_000
    content = make_csv_text(
        [HEADERS, source_values(make_incident(descricao_resumida=text))]
    )
    screened_df = screen_csv(table(spark, "content string", [(content,)]))
    assert collect_rows(screened_df.select("descricao_resumida", "reason")) == [
        (text, None)
    ]


@parametrize_archives
def test_json_lines_are_landed_or_rejected(spark, archive):
    expected = []
    for line in read_archive_table(archive, "incident_json_lines"):
        values = brute_force.parse_json_line(line["payload"])
        expected.append(
            (line["line_id"], bool(values), *(values or [None] * len(KNOWN_HEADERS)))
        )
    assert_rows(queries.landing_json_lines(spark, archive), expected)


def test_json_numbers_are_preserved_verbatim(spark):
    numbers = [
        "31536000.0",
        "10.50",
        "-0.00001",
        "1e3",
        "1E+999",
        "0.1234567890123456789",
    ]
    malformed = ["1.", "1.5.5", "01.5", ".5", "1e"]
    template = '{{"Solução": "say \\": 1.0", "Duração": {0}, "Produto":{0}}}'
    lines_df = table(
        spark, "payload string", zip(map(template.format, numbers + malformed))
    )
    valid_df = (
        screen_json(lines_df)
        .filter("reason IS NULL")
        .select("solucao", "duracao", "produto")
    )
    assert_rows(valid_df, [('say ": 1.0', number, number) for number in numbers])


def test_nested_json_numbers_are_preserved_in_any_key_order(spark):
    entries = [
        '"Duração": 31536000.0',
        '"Produto": [31536000.0, {"a": 1e3, "b": "1.0"}, -7]',
    ]
    payloads = ["{" + ", ".join(order) + "}" for order in (entries, entries[::-1])] + [
        "{1.5: 2}"
    ]
    screened_df = screen_json(table(spark, "payload string", zip(payloads)))
    expected_row = "31536000.0", '[31536000.0,{"a":1e3,"b":"1.0"},-7]'
    assert_rows(
        screened_df.filter("reason IS NULL").select("duracao", "produto"),
        [expected_row] * 2,
    )


def test_workbook_round_trip_is_lossless(spark, tmp_path):
    rng = Random(9)
    cells = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_NAMES,
        0.0,
        10.5,
        -3.0,
        1e22,
        datetime(2025, 12, 31, 23, 59, 59),
    ]
    headers = list(KNOWN_HEADERS.values())
    uploads, expected = [], []
    for workbook_id, num_rows in enumerate([0, 5, 40, 40, 2500]):
        columns = rng.sample([*headers, "Other"], len(headers) + 1)
        rows = [
            dict(zip(columns, rng.choices(cells, k=len(columns))))
            for _ in range(num_rows)
        ]
        content = make_workbook(
            [columns, [], *[list(row.values()) for row in rows]],
            inline=workbook_id % 2 == 0,
            from_1904=workbook_id == 3,
        )
        uploads.append(
            make_incident() | {"workbook_id": workbook_id, "content": content}
        )
        expected += [
            (
                workbook_id,
                sheet_row,
                *[brute_force.landing_text(row[name]) or None for name in headers],
            )
            for sheet_row, row in enumerate(rows, start=3)
        ]
    archive = write_archive(tmp_path, {"incident_workbooks": uploads})
    assert_rows(queries.landing_convert_workbooks(spark, archive), expected)


def test_all_cell_types_are_decoded(spark):
    expected_by_xml = {
        't="b"><v>1</v>': "TRUE",
        't="str"><f>A1</f><v>a_x000D_b</v>': "a\rb",
        't="d"><v>2025-03-03T10:00:00</v>': "2025-03-03 10:00:00",
        't="inlineStr"><is><r><t>bo</t></r><r><t>ld</t></r><rPh><t>hint</t></rPh></is>': "bold",
        's="1"><v>45719.9999999</v>': "2025-03-04 00:00:00",
        's="1"><v>20250303</v>': "20250303",
        's="2"><v>45719</v>': "45719",
        's="3"><v>45719.5</v>': "2025-03-03 12:00:00",
        "><v>1.5E+7</v>": "15000000",
        "><v></v>": None,
    }
    content = make_workbook(
        [HEADERS, *[["INC1", RawCell(xml)] for xml in expected_by_xml]]
    )
    screened_df = screen_workbooks(table(spark, "content binary", [(content,)]))
    assert_rows(
        screened_df.select("sheet_row", "prioridade"),
        enumerate(expected_by_xml.values(), start=2),
    )


def test_invalid_workbook_yields_one_row_with_rejection_reason(spark):
    rows = [source_values(make_incident())] * 3
    content_by_reason = {
        "damaged workbook": make_workbook([HEADERS, *rows])[:-30],
        "damaged workbook: mismatched tag": make_workbook(
            [HEADERS, *rows, [RawCell("><v>")]]
        ),
        "damaged workbook: mismatched": make_workbook(
            [HEADERS, *rows * 700, [RawCell("><v>")]]
        ),
        "no sheet named 'Dataset Geral'": make_workbook(
            [HEADERS, *rows], sheet="Dataset"
        ),
        "missing headers: Número": make_workbook([HEADERS[1:], *rows]),
        "repeated headers: Status": make_workbook([[*HEADERS, "Status"], *rows]),
        "missing headers": make_workbook([[], HEADERS, *rows]),
    }
    screened_df = screen_workbooks(
        table(spark, "expected string, content binary", content_by_reason.items())
    )
    reason_checks_df = screened_df.select(
        "expected", col("reason").startswith(col("expected"))
    )
    assert_rows(reason_checks_df, [(reason, True) for reason in content_by_reason])


def test_sample_workbook_timestamps_are_consistent_with_durations(spark, archives):
    rows = collect_records(
        queries.landing_convert_workbooks(spark, archives["sf0.001"])
    )
    resolved = [
        row for row in rows if row["aberto"] and row["resolvido"] and row["duracao"]
    ]
    elapsed_times = [
        brute_force.read_time(row["resolvido"]) - brute_force.read_time(row["aberto"])
        for row in resolved
    ]
    matches = [
        elapsed.total_seconds() == float(row["duracao"])
        for elapsed, row in zip(elapsed_times, resolved)
    ]
    assert matches and sum(matches) > 0.8 * len(matches)


def test_rejection_counts_cover_all_invalid_input(spark, archives):
    archive = archives["odd"]
    files = read_archive_table(archive, "incident_csv_files")
    lines = read_archive_table(archive, "incident_json_lines")
    summaries = [parse_csv_strict(0, file["content"])[0] for file in files]
    expected = {
        "csv": sum(
            num_invalid if accepted else 1 for _, accepted, *_, num_invalid in summaries
        ),
        "json": sum(
            brute_force.parse_json_line(line["payload"]) is None for line in lines
        ),
        "workbook": 3,
    }
    rejections_df = queries.landing_refusals(spark, archive)
    assert_rows(rejections_df.groupBy("source_format").sum("refused"), expected.items())


@pytest.mark.parametrize("archive", ["odd", "empty"], indirect=True)
def test_all_formats_load_into_one_bronze_table(spark, archive):
    files = read_archive_table(archive, "incident_csv_files")
    lines = read_archive_table(archive, "incident_json_lines")
    rows_by_format = {
        "csv": [
            row[1:] for file in files for row in parse_csv_strict(0, file["content"])[1]
        ],
        "json": list(
            filter(
                None, [brute_force.parse_json_line(line["payload"]) for line in lines]
            )
        ),
        "sheet": [
            [*map(brute_force.landing_text, source_values(row)), None]
            for row in read_archive_table(archive, "incident_sheet_rows")
        ],
    }
    expected = []
    for source_format, rows in rows_by_format.items():
        for position, header in enumerate(KNOWN_HEADERS.values()):
            non_null = [row[position] for row in rows if row[position] is not None]
            expected.append(
                (
                    source_format,
                    header,
                    "string",
                    len(rows),
                    len(non_null),
                    len("".join(non_null)),
                )
            )
    assert_rows(bronze_mixed_formats(spark, archive), expected)


def test_landing_files_have_only_string_columns_and_are_not_overwritten(spark, zone):
    typed_columns = {"duracao": lit(7), "solucao": lit(None)}
    df = deliveries(spark, [make_incident()]).withColumns(typed_columns)
    zone.land(df)
    zone.land(df)
    landed_tables = [
        pq.read_table(path) for path in Path(zone.incidents_folder).rglob("*.parquet")
    ]
    assert sum(arrow_table.num_rows for arrow_table in landed_tables) == 2
    for arrow_table in landed_tables:
        assert arrow_table.schema.names == [*HEADERS, "source_file", "landed_at"]
        assert set(map(str, arrow_table.schema.types)) == {"string"}


def test_landing_named_delivery_is_idempotent(spark, zone):
    for _ in range(2):
        zone.land(deliveries(spark, [make_incident()]), delivery="march")
    assert zone.read().count() == 1


@pytest.mark.parametrize("name", ["_march", ".march", "../march", "march[1]"])
def test_rejects_delivery_name_that_bronze_would_skip(spark, zone, name):
    with pytest.raises(ValueError, match="delivery name"):
        zone.land(deliveries(spark, [make_incident()]), delivery=name)


def test_rejects_extract_with_missing_columns(spark, zone):
    with pytest.raises(MissingColumnsError, match="Grupo designado"):
        zone.land(deliveries(spark, [make_incident()]).drop("grupo_designado"))
    assert zone.deliveries() == []


def test_uploads_of_every_format_land_exactly_once(spark, zone):
    def make_row(incident_number: str) -> list:
        return source_values(make_incident(incident_number))

    uploads_dir = Path(zone.uploads_folder)
    (uploads_dir / "a.xlsx").write_bytes(make_workbook([HEADERS, make_row("INC1")]))
    (uploads_dir / "b.csv").write_bytes(
        make_csv_text([HEADERS, make_row("INC2"), ["short"]]).encode()
    )
    (uploads_dir / "c.jsonl").write_text(
        json.dumps(dict(zip(HEADERS, make_row("INC3")))) + "\n{broken\n"
    )
    land_uploads(zone)
    (uploads_dir / "LARGE.CSV").write_bytes(
        make_csv_text([HEADERS, *[make_row("INC4")] * 9]).encode()
    )
    land_uploads(zone)

    file_name = substring_index("source_file", "/", -1)
    landed = [("INC1", "a.xlsx"), ("INC2", "b.csv"), ("INC3", "c.jsonl")]
    assert_rows(
        zone.read().select("Número", file_name), landed + [("INC4", "LARGE.CSV")] * 9
    )
    rejected = [("short", "b.csv"), ("{broken", "c.jsonl")]
    assert_rows(zone.read_refused().select("refused_text", file_name), rejected)


def test_unexpected_columns_of_every_format_are_preserved_in_bronze(layer, zone):
    def make_record(incident_number: str) -> dict:
        return dict(zip(HEADERS, source_values(make_incident(incident_number))))

    uploads_dir = Path(zone.uploads_folder)
    extra_headers = ["Impacto", "Impacto", "status", "landed_at", ""]
    rows = [[*HEADERS, *extra_headers], [*make_record("csv").values(), *"abcde"]]
    (uploads_dir / "a {1,2} [x] é%20.csv").write_text(make_csv_text(rows), newline="")
    (uploads_dir / "b.json").write_text(
        json.dumps(make_record("json") | {"Lote (v1.2)": 7, "Impacto": "f"})
    )
    (uploads_dir / "c.xlsx").write_bytes(
        make_workbook([["Impacto", *HEADERS], [3, "xlsx"]])
    )
    for name, duration in ("d", 10.0), ("e", "11"):
        typed_record = make_record(name) | {
            "Duração": duration,
            "Em?": datetime(2025, 3, 3),
        }
        pq.write_table(
            pa.Table.from_pylist([typed_record]), uploads_dir / f"{name}.parquet"
        )
    land_uploads(zone)
    bronze = BronzeTable(layer, zone)
    bronze.ingest()

    stored = {
        row["Número"]: row
        for row in collect_records(bronze.read().drop(*METADATA_COLUMNS))
    }
    assert (stored["d"]["Duração"], stored["e"]["Duração"]) == ("10", "11")
    assert {
        incident_number: {
            name: value for name, value in row.items() if value and name not in HEADERS
        }
        for incident_number, row in stored.items()
    } == {
        "csv": {
            "Impacto": "a",
            "Impacto (2)": "b",
            "status (2)": "c",
            "landed_at (2)": "d",
        },
        "json": {"Impacto": "f", "Lote (v1.2)": "7"},
        "xlsx": {"Impacto": "3"},
        **dict.fromkeys("de", {"Em?": "2025-03-03 00:00:00"}),
    }


def test_rejects_completed_uploads_that_yield_no_rows(zone):
    uploads_dir = Path(zone.uploads_folder)
    for name in "empty.csv", "empty.xlsx", "empty.parquet", ".unfinished.csv":
        (uploads_dir / name).touch()
    for name in "notes.txt", "README", "text.parquet":
        (uploads_dir / name).write_text("not an extract")
    pq.write_table(pa.table({"Número": ["INC1"]}), uploads_dir / "narrow.parquet")
    land_uploads(zone)
    rejections_df = zone.read_refused().select(
        substring_index("source_file", "/", -1), substring_index("reason", " ", 1)
    )
    reasons = {
        **dict.fromkeys(["empty.csv", "narrow.parquet"], "missing"),
        **dict.fromkeys(["empty.xlsx", "empty.parquet", "text.parquet"], "damaged"),
        **dict.fromkeys(["notes.txt", "README"], "unsupported"),
    }
    assert_rows(rejections_df, reasons.items())
    assert zone.read().isEmpty() and read_processed_uploads(zone).count() == len(
        reasons
    )


def test_interrupted_landing_resumes_with_same_files(zone, monkeypatch):
    def upload(incident_number: str) -> None:
        Path(zone.uploads_folder, f"{incident_number}.jsonl").write_text(
            f'{{"Número": "{incident_number}"}}\nbad\n'
        )

    upload("INC2")
    upload("INC3")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(zone, "land", lambda *args: 1 / 0)
        land_uploads(zone, files_per_batch=1)
    upload("INC1")
    land_uploads(zone)
    assert_rows(zone.read().select("Número"), [("INC1",), ("INC2",), ("INC3",)])
    assert zone.read_refused().count() == 3
