"""Parse an uploaded file into records of string cells. Spark has no reader for file contents stored in a column.

All further processing, from header matching to number parsing, runs on the resulting DataFrame.
"""

import csv
import io
import math
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import IO
from xml.etree import ElementTree

Record = list[str]

_LONE_CR_PATTERN = re.compile(r"\r(?!\n|\Z)")
_SURROGATE_SENTINEL = "\ud800"
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_LAST_COLUMN = 16_384


class UnreadableFileError(ValueError):
    """Raised when a file's content cannot be parsed in the format its extension indicates."""


def parse_csv_records(content: bytes) -> Iterator[Record]:
    """Parse UTF-8 CSV content into records. Only LF and CRLF end a record; a lone CR is kept in its cell."""
    try:
        text, lone_cr_count = _LONE_CR_PATTERN.subn(
            _SURROGATE_SENTINEL, content.decode("utf-8-sig")
        )
    except UnicodeDecodeError as error:
        raise UnreadableFileError("Not UTF-8 text") from error
    csv.field_size_limit(sys.maxsize)
    records = csv.reader(io.StringIO(text, newline=""))
    return (
        (
            [cell.replace(_SURROGATE_SENTINEL, "\r") for cell in record]
            for record in records
        )
        if lone_cr_count
        else records
    )


def parse_workbook_records(content: bytes, date_header: str) -> list[Record]:
    """Parse the first sheet of an ``.xlsx`` workbook, converting serial dates under ``date_header`` to ISO strings.

    The sheet is read eagerly because corruption may only surface at its end. The format limits a sheet to about a
    million rows.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return list(_read_first_sheet(archive, date_header))
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise any exception type from the ZIP reader, the decompressor or the XML parser.
        raise UnreadableFileError("Not a workbook that can be opened") from error


def _read_first_sheet(archive: zipfile.ZipFile, date_header: str) -> Iterator[Record]:
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    workbook = _read_xml_part(archive, workbook_path)
    rels = _read_relationships(archive, workbook_path)
    sheet_attrs = {
        key.rpartition("}")[2]: value
        for key, value in workbook.findall("{*}sheets/{*}sheet")[0].items()
    }
    shared_strings = (
        list(map(_extract_text, _read_xml_part(archive, rels["sharedStrings"])))
        if "sharedStrings" in rels
        else []
    )
    uses_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.iterfind("{*}workbookPr")
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
    rows = _rows(archive.open(rels[sheet_attrs["id"]]))
    first_row = next(rows, None)
    if first_row is not None and first_row.get("r", "1") == "1":
        header = _cells(first_row, shared_strings, {})
        epoch_by_column = {
            column: epoch
            for column, name in enumerate(header)
            if name.strip() == date_header
        }
        yield header
        yield from (_cells(row, shared_strings, epoch_by_column) for row in rows)


def _rows(sheet: IO[bytes]) -> Iterator[ElementTree.Element]:
    """Yield a sheet's row elements, clearing each after use so the full XML tree is never held in memory."""
    for _, element in ElementTree.iterparse(sheet):
        if element.tag.endswith("row"):
            yield element
            element.clear()


def _read_xml_part(archive: zipfile.ZipFile, path: str) -> ElementTree.Element:
    return ElementTree.fromstring(archive.read(path))


def _read_relationships(archive: zipfile.ZipFile, source_path: str) -> dict[str, str]:
    """Return the paths of the parts that ``source_path`` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(source_path)
    rels = {}
    for rel in _read_xml_part(archive, posixpath.join(folder, "_rels", f"{name}.rels")):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text item, excluding phonetic hints."""
    nodes = (
        node for child in item if not child.tag.endswith("rPh") for node in child.iter()
    )
    text = "".join(
        node.text or "" for node in nodes if node.tag.rpartition("}")[2] == "t"
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _cells(
    row: ElementTree.Element,
    shared_strings: list[str],
    epoch_by_column: dict[int, datetime],
) -> list[str]:
    """Return a row's cells as strings, positioned by cell reference. Missing and error cells become empty strings."""
    namespace = row.tag.removesuffix("row")
    cells, column = {}, -1
    for cell in row.findall(f"{namespace}c"):
        cell_ref = cell.get("r")
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{namespace}v")
        column = (
            _column_index(cell_ref.rstrip("0123456789")) if cell_ref else column + 1
        )
        if cell_type == "inlineStr":
            cells[column] = "".join(map(_extract_text, cell.findall(f"{namespace}is")))
        elif not value or cell_type == "e":
            continue
        elif cell_type == "s":
            cells[column] = shared_strings[int(value)]
        elif cell_type == "b":
            cells[column] = "FALSE" if value == "0" else "TRUE"
        else:
            cells[column] = (
                _serial_to_iso(value, epoch_by_column[column])
                if cell_type == "n" and column in epoch_by_column
                else value
            )
    return [cells.get(index, "") for index in range(max(cells, default=-1) + 1)]


def _column_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    if not 0 < number <= _LAST_COLUMN:
        raise ValueError(f"No such column: {letters}")
    return number - 1


def _serial_to_iso(serial_days: str, epoch: datetime) -> str:
    try:
        return (
            epoch + timedelta(seconds=math.floor(float(serial_days) * 86_400 + 0.5))
        ).isoformat(" ")
    except (OverflowError, ValueError):
        return serial_days
