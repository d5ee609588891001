"""Read an XLSX sheet as strings. This is the only per-file Python code; it runs on executors."""

import io
import posixpath
import re
import zipfile
import zlib
from decimal import Decimal
from xml.etree import ElementTree

Cells = list[str | None]

# Exceptions raised when unzipping and parsing a truncated, corrupt or non-XLSX file.
WORKBOOK_READ_ERRORS = (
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

_DIGITS = "0123456789"
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def _column(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip(_DIGITS):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


def _parse_string_item(item: ElementTree.Element, ns: str) -> str:
    text = item.findtext(f"{ns}t")
    if text is None:
        text = "".join(run.findtext(f"{ns}t", "") for run in item.findall(f"{ns}r"))
    if "_x" in text:
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return text


def _cell_text(cell: ElementTree.Element, ns: str, shared: list[str]) -> str | None:
    if (inline := cell.find(f"{ns}is")) is not None:
        return _parse_string_item(inline, ns)
    cell_type = cell.get("t", "n")
    value = cell.findtext(f"{ns}v")
    if value and cell_type == "s":
        return shared[int(value)]
    if value and cell_type == "n" and "E" in value.upper():
        return format(Decimal(value), "f")
    return value


def _iter_elements(archive: zipfile.ZipFile, part: str, *names: str):
    """Stream the named elements of an XML part with their namespace, clearing each after use."""
    tag_suffixes = tuple("}" + name for name in names)
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffixes):
                yield element, element.tag[: element.tag.index("}") + 1]
                element.clear()


def _first_sheet_and_strings(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    parts, shared = {}, []
    for rel, _ in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts[rel.attrib["Id"]] = part
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared = [
                _parse_string_item(item, ns)
                for item, ns in _iter_elements(archive, part, "si")
            ]
    sheet_rel_ids = [
        value
        for sheet, _ in _iter_elements(archive, "xl/workbook.xml", "sheet")
        for attribute, value in sheet.items()
        if attribute.endswith("}id")
    ]
    return parts[sheet_rel_ids[0]], shared


def _set_cell(cells: Cells, column: int, text: str | None) -> None:
    while len(cells) <= column:
        cells.append(None)
    cells[column] = text or None


def read_first_sheet(
    content: bytes, header_rows: int
) -> tuple[list[Cells], list[Cells]]:
    """Return the header rows and data rows, repeating merged header labels across their columns."""
    rows: dict[int, Cells] = {}
    row_number = 0
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet, shared = _first_sheet_and_strings(archive)
        for element, ns in _iter_elements(archive, sheet, "row", "mergeCell"):
            if element.tag.endswith("}row"):
                row_number = int(element.get("r", row_number + 1))
                cells = rows[row_number] = []
                for cell in element.findall(f"{ns}c"):
                    column = _column(cell.get("r")) if cell.get("r") else len(cells)
                    _set_cell(cells, column, _cell_text(cell, ns, shared))
                continue
            start_ref, _, end_ref = element.attrib["ref"].partition(":")
            top, left = int(re.sub(r"\D", "", start_ref)), _column(start_ref)
            if top <= header_rows and left < len(rows.get(top, [])):
                for column in range(left + 1, _column(end_ref) + 1):
                    _set_cell(rows[top], column, rows[top][left])
    header = [rows.pop(row_number, []) for row_number in range(1, header_rows + 1)]
    return header, list(rows.values())
