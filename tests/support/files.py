"""Helpers for building CSV and XLSX files in memory."""

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from random import Random
from xml.sax.saxutils import escape

from afterdesk.sources.layouts import LAYOUTS

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw cell XML starting at the type attribute, for cells with no Python value equivalent."""


def build_csv_file(rows: Iterable[Sequence], line_terminator: str = "\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode("windows-1251")


def _text_xml(text: str) -> str:
    escaped = escape(text).replace("\r", "_x000D_")
    return f'<t xml:space="preserve">{escaped}</t>'


def _cell_xml(value: object, string_table: list[str] | None) -> str:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, datetime):
        return f"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1):.8f}</v>"
    if not isinstance(value, str):
        return f"><v>{value}</v>"
    if string_table is None:
        return f't="inlineStr"><is>{_text_xml(value)}</is>'
    string_table.append(value)
    return f't="s"><v>{len(string_table) - 1}</v>'


def _column_letters(column_index: int) -> str:
    quotient, remainder = divmod(column_index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def workbook(rows: Iterable[Sequence], shared_strings: bool = True) -> bytes:
    """Build an XLSX file whose first sheet is ``sheet2.xml``, omitting null cells and empty rows."""
    string_table = [] if shared_strings else None
    sheet_xml = ""
    for row_number, row in enumerate(rows, 1):
        cells_xml = "".join(
            f'<c r="{_column_letters(column_index)}{row_number}" {_cell_xml(value, string_table)}</c>'
            for column_index, value in enumerate(row)
            if value is not None
        )
        sheet_xml += f'<row r="{row_number}">{cells_xml}</row>' if cells_xml else ""
    relationships = {"rId1": ("worksheet", "worksheets/sheet1.xml")}
    relationships["rId2"] = ("worksheet", "/xl/worksheets/sheet2.xml")
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="Data" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
        "</sheets></workbook>",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}">'
        f"<sheetData>{sheet_xml}</sheetData></worksheet>",
    }
    if shared_strings:
        items_xml = "".join(f"<si>{_text_xml(text)}</si>" for text in string_table)
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{_SPREADSHEET_NS}">{items_xml}</sst>'
        )
        relationships["rId3"] = ("sharedStrings", "sharedStrings.xml")
    relationships_xml = "".join(
        f'<Relationship Id="{id_}" Type="{_RELATIONSHIPS_NS}/{type_}" Target="{target}"/>'
        for id_, (type_, target) in relationships.items()
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_export_file(kind: str, rows: Sequence[Mapping], seed: int = 0) -> bytes:
    """Serialize rows keyed by column name as an office upload, shuffling header-mapped columns."""
    layout = LAYOUTS[kind]
    if kind == "call":
        column_names = [
            next((f.name for f in layout.fields if f.source == i), None)
            for i in range(23)
        ]
        headers, footer_rows = [None, *["Поле"] * 22], [["Итого", len(rows)]]
    else:
        headers, footer_rows = [field.source for field in layout.fields], []
        Random(seed).shuffle(headers)
        names_by_header = {
            header: [f.name for f in layout.fields if f.source == header]
            for header in headers
        }
        column_names = [names_by_header[header].pop(0) for header in headers]
    title_rows = [["Отчёт"]] * (layout.header_row - 1)
    lines = [
        *title_rows,
        headers,
        *[[row.get(name) for name in column_names] for row in rows],
        *footer_rows,
    ]
    return (
        build_csv_file(lines)
        if layout.format == "csv"
        else workbook(lines, seed % 2 == 0)
    )
