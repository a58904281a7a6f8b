"""Builders for small synthetic test inputs: incidents, CSV files, workbooks and archives."""

import csv
import io
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskhouse.domain import REQUIRED_HEADERS, SOURCE_COLUMNS
from deskhouse.operators.joins import BROADCAST_LIMIT_SETTING
from deskhouse.operators.skew import HOT_KEY_SETTING

HEADERS = list(REQUIRED_HEADERS.values())
TIME_COLUMNS = ("aberto", "resolvido", "encerrado")

# Force the large-data code paths on small inputs: multiple partitions, hot keys and no broadcast.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: 0,
    HOT_KEY_SETTING: 8,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 4,
}

_TIMESTAMP_TYPE = pa.timestamp("us")
_LINEAGE_FIELDS = {"source_file": pa.string(), "landed_at": _TIMESTAMP_TYPE}
_STRING_FIELDS = dict.fromkeys(SOURCE_COLUMNS, pa.string())
_TYPED_FIELDS = (
    _STRING_FIELDS
    | dict.fromkeys(TIME_COLUMNS, _TIMESTAMP_TYPE)
    | {"duracao": pa.float64()}
)
_ARCHIVE_SCHEMAS = {
    "incidents": _STRING_FIELDS | _LINEAGE_FIELDS,
    "incident_updates": _STRING_FIELDS | {"canal": pa.string()} | _LINEAGE_FIELDS,
    "incident_sheet_rows": _TYPED_FIELDS | _LINEAGE_FIELDS,
    "incident_csv_files": {
        "file_id": pa.int64(),
        **_LINEAGE_FIELDS,
        "content": pa.string(),
    },
    "incident_json_lines": {
        "line_id": pa.int64(),
        **_LINEAGE_FIELDS,
        "payload": pa.string(),
    },
    "incident_workbooks": {
        "workbook_id": pa.int64(),
        **_LINEAGE_FIELDS,
        "content": pa.binary(),
    },
    "events": {
        "event_id": pa.int64(),
        "ts": _TIMESTAMP_TYPE,
        "event_type": pa.string(),
    },
}


def make_incident(numero: str = "INC1", **changes: Any) -> dict[str, Any]:
    """Build a raw record for a KPI incident resolved in one hour; ``changes`` overrides fields."""
    defaults = {
        "numero": numero,
        "prioridade": "3-Média",
        "produto": "Mail",
        "categoria": "Login",
        "grupo_designado": "Desk",
        "item_configuracao": "host-1",
        "aberto": "2025-03-03 10:00:00",
        "resolvido": "2025-03-03 11:00:00",
        "encerrado": "2025-03-03 12:00:00",
        "duracao": "3600",
        "aberto_por": "Manual",
        "status": "Encerrado",
        "entrou_kpi": "SIM",
        "kpi_violado": "NAO",
        "source_file": "march",
        "landed_at": datetime(2025, 4, 1),
    }
    return dict.fromkeys(SOURCE_COLUMNS) | defaults | changes


def deliveries(spark: SparkSession, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Create a DataFrame with the raw incident history schema."""
    schema = pa.schema(
        _STRING_FIELDS | _LINEAGE_FIELDS | {"landed_at": pa.timestamp("us", "UTC")}
    )
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def table(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema without starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_archive(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping[str, Any]]]
) -> str:
    """Write every archive table as Parquet; omitted tables are written empty."""
    for name, columns in _ARCHIVE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), pa.schema(columns)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_archive_table(data_dir: str, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class ReadCounter:
    """Count the rows read from DataFrames instrumented with ``watch``."""

    def __init__(self, spark: SparkSession) -> None:
        self._reads = spark.sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        return self._reads.value

    def watch(self, df: DataFrame) -> DataFrame:
        accumulator = self._reads
        return df.where(
            udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
        )


def source_values(row: Mapping[str, Any]) -> list[Any]:
    return [row[name] for name in SOURCE_COLUMNS]


def make_csv_text(
    records: Iterable[Sequence[Any]], line_terminator: str = "\r\n"
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


class RawCell(str):
    """Raw XML following a cell's address, for cells `make_workbook` cannot build from a value."""


def make_workbook(
    rows: Iterable[Sequence[Any]],
    sheet: str = "Dataset Geral",
    inline: bool = False,
    from_1904: bool = False,
) -> bytes:
    """Build an .xlsx file with the rows (strings, numbers, datetimes, None) on its second sheet."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    shared_strings: dict[str, int] = {}

    def render_cell(value: Any) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, datetime):
            return f's="1"><v>{(value - epoch).total_seconds() / 86400!r}</v>'
        if not isinstance(value, str):
            return f"><v>{value!r}</v>"
        text = '<t xml:space="preserve">' + escape(value, {"\r": "&#13;"}) + "</t>"
        if inline:
            return f't="inlineStr"><is>{text}</is>'
        return f't="s"><v>{shared_strings.setdefault(text, len(shared_strings))}</v>'

    def render_row(number: int, values: Sequence[Any]) -> str:
        cells = [
            (chr(ord("A") + i), value)
            for i, value in enumerate(values)
            if value is not None
        ]
        cells_xml = "".join(
            f'<c r="{letter}{number}" {render_cell(value)}</c>'
            for letter, value in cells
        )
        return f'<row r="{number}">{cells_xml}</row>'

    rows_xml = "".join(
        render_row(number, values) for number, values in enumerate(rows, start=1)
    )
    targets = [
        ("worksheet", "worksheets/notes.xml"),
        ("worksheet", "/xl/worksheets/data.xml"),
        ("sharedStrings", "sharedStrings.xml"),
        ("styles", "styles.xml"),
    ]
    relationships = "".join(
        f'<Relationship Id="rId{number}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
        for number, (rel_type, target) in enumerate(targets, start=1)
    )
    strings_xml = "".join(f"<si>{text}</si>" for text in shared_strings)
    parts = {
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><workbookPr date1904="{int(from_1904)}"/><sheets>'
            f'<sheet name="Notes" r:id="rId1"/><sheet name="{sheet}" r:id="rId2"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f"{relationships}</Relationships>"
        ),
        "xl/styles.xml": (
            f"<styleSheet {main_xmlns}><numFmts>"
            '<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm:ss"/>'
            '<numFmt numFmtId="165" formatCode="0 &quot;days&quot;"/></numFmts><cellXfs>'
            '<xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="22"/>'
            "</cellXfs></styleSheet>"
        ),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{strings_xml}</sst>",
        "xl/worksheets/notes.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/data.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
