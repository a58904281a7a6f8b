"""Decode the cells of one sheet of an .xlsx file (ECMA-376) into text. Runs inside Spark tasks."""

import io
import math
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
# Exceptions caused by a corrupt archive, malformed XML, or a missing part or value.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

Cells = list[str | None]


class UnreadableWorkbookError(Exception):
    """Raised when a workbook is corrupt or lacks the requested sheet."""


def read_sheet(
    content: bytes, sheet: str, buffer_size: int = 2000
) -> Iterator[tuple[int, Cells]]:
    """Return the non-empty rows with their row numbers, raising any parse errors eagerly.

    A sheet with more than ``buffer_size`` rows is read twice, to validate it in bounded memory.
    """
    rows = _iter_rows(content, sheet)
    buffered_rows = list(islice(rows, buffer_size))
    return _iter_rows(content, sheet) if sum(1 for _ in rows) else iter(buffered_rows)


def _iter_rows(content: bytes, sheet: str) -> Iterator[tuple[int, Cells]]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            yield from _Workbook(archive).rows(sheet)
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableWorkbookError(f"damaged workbook: {error}") from error


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile) -> None:
        self._archive = archive
        self._parts = {}
        for rel in self._elements("xl/_rels/workbook.xml.rels", "Relationship"):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            rel_type = posixpath.basename(rel.attrib["Type"])
            self._parts[rel.attrib["Id"]] = self._parts[rel_type] = part
        shared_strings = self._elements(self._parts.get("sharedStrings"), "si")
        self._strings = [_rich_text(item) for item in shared_strings]
        self._date_styles = self._find_date_styles(self._parts.get("styles"))
        properties = self._elements("xl/workbook.xml", "workbookPr")
        uses_1904_epoch = any(
            prop.get("date1904") in ("1", "true") for prop in properties
        )
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def rows(self, sheet: str) -> Iterator[tuple[int, Cells]]:
        row_number = 0
        for row in self._elements(self._sheet_part(sheet), "row"):
            row_number = int(row.get("r", row_number + 1))
            values, column = {}, -1
            for cell in row:
                column = _column_index(cell.get("r", ""), column + 1)
                if text := self._cell_text(cell):
                    values[column] = text
            if values:
                yield row_number, [
                    values.get(column) for column in range(max(values) + 1)
                ]

    def _cell_text(self, cell: Element) -> str | None:
        value = None
        for child in cell:
            if child.tag.endswith("}v"):
                value = child.text
            elif child.tag.endswith("}is"):
                return _rich_text(child)
        if not value:
            return None
        match cell.get("t", "n"):
            case "s":
                return self._strings[int(value)]
            case "b":
                return "TRUE" if value == "1" else "FALSE"
            case "d":
                return _format_time(datetime.fromisoformat(value).replace(tzinfo=None))
            case "n" if int(cell.get("s", 0)) in self._date_styles:
                return self._date_or_number(float(value))
            case "n":
                return _format_number(float(value))
        return _unescape(value)

    def _date_or_number(self, days: float) -> str | None:
        """Format a serial date as a timestamp, or as a number if it is out of range.

        Users sometimes enter numbers such as 20250303 in date-formatted cells.
        """
        try:
            return _format_time(self._epoch + timedelta(days=days))
        except (OverflowError, ValueError):
            return _format_number(days)

    def _sheet_part(self, name: str) -> str:
        for sheet in self._elements("xl/workbook.xml", "sheet"):
            attributes = {
                key.rpartition("}")[2]: value for key, value in sheet.attrib.items()
            }
            if attributes["name"] == name:
                return self._parts[attributes["id"]]
        raise UnreadableWorkbookError(f"no sheet named {name!r}")

    def _find_date_styles(self, part: str | None) -> set[int]:
        is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_fmt in self._elements(part, "numFmt"):
            symbols = _FORMAT_LITERALS.sub("", custom_fmt.attrib["formatCode"]).lower()
            is_date[int(custom_fmt.attrib["numFmtId"])] = any(
                unit in symbols for unit in "ymdhs"
            )
        return {
            index
            for styles in self._elements(part, "cellXfs")
            for index, style in enumerate(styles)
            if is_date.get(int(style.get("numFmtId", 0)))
        }

    def _elements(self, part: str | None, name: str) -> Iterator[Element]:
        """Stream a part's XML elements with the given tag name, clearing each one after use."""
        if part is None:
            return
        suffix = "}" + name
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith(suffix):
                    yield element
                    element.clear()


def _column_index(cell_ref: str, default: int) -> int:
    column_number = 0
    for letter in cell_ref[:3].rstrip(string.digits):
        column_number = column_number * 26 + string.ascii_uppercase.index(letter) + 1
    return column_number - 1 if column_number else default


def _rich_text(item: Element) -> str:
    """Extract the text of a plain or rich-text string item, excluding phonetic hints."""
    nodes = (
        node
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    return _unescape(
        "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    )


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match.group(1), 16)), text)


def _format_time(timestamp: datetime) -> str:
    return (timestamp + timedelta(seconds=0.5)).isoformat(" ", "seconds")


def _format_number(number: float) -> str | None:
    if not math.isfinite(number):
        return None
    return format(Decimal(repr(number)).normalize(), "f") if number else "0"
