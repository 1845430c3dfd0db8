"""XLSX serialization and deserialization that runs in Python workers."""

import io
import re
import sys
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import islice
from typing import TextIO
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark import cloudpickle

from afterdesk.sources.decoding import CELL_TYPE, Workbook

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_ROWS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "sheet": pa.string(),
        "cells": pa.map_(pa.string(), CELL_TYPE),
    }
)

_MAX_XML_CHARACTERS = 64 * 2**20
_ROWS_PER_BATCH = 1_000
_EXCEL_EPOCH = datetime(1899, 12, 30)
# Spreadsheet applications interpret earlier dates inconsistently, so those are written as text.
_MIN_EXCEL_DATE = datetime(1900, 3, 1)
_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")

# Namespaces and content types defined by the Office Open XML format.
_OOXML_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_OOXML_BASE_URL}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_STYLES_XML = (
    f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/>'
    "</numFmts><fonts><font/></fonts><fills><fill><patternFill/></fill></fills><borders><border/>"
    '</borders><cellStyleXfs><xf/></cellStyleXfs><cellXfs><xf/><xf numFmtId="164" '
    'applyNumberFormat="1"/></cellXfs></styleSheet>'
)


def _column_letters(position: int) -> str:
    quotient, remainder = divmod(position, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _cell(address: str, value: str | datetime) -> str:
    if isinstance(value, datetime):
        value = value.replace(microsecond=0)
        if value >= _MIN_EXCEL_DATE:
            return f'<c r="{address}" s="1"><v>{(value - _EXCEL_EPOCH) / timedelta(days=1)!r}</v></c>'
    text = _NEEDS_ESCAPE.sub(
        lambda match: f"_x{ord(match[0]):04X}_", escape(str(value))
    )
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _render_row_xml(number: int, values: Sequence) -> str:
    cells = [
        _cell(f"{_column_letters(index)}{number}", value)
        for index, value in enumerate(values)
        if value
    ]
    return f'<row r="{number}">{"".join(cells)}</row>'


def _render_relationships_xml(types_by_target: Mapping[str, str]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for number, (target, rel_type) in enumerate(types_by_target.items(), 1)
    )
    return f'<Relationships xmlns="{_OOXML_BASE_URL}/package/2006/relationships">{relationships_xml}</Relationships>'


def _write_workbook_metadata(archive: zipfile.ZipFile, sheets: Sequence[str]) -> None:
    """Write the content type, relationship, workbook and style parts to the archive."""
    sheet_parts = [
        f"worksheets/sheet{number}.xml" for number in range(1, len(sheets) + 1)
    ]
    part_types = dict.fromkeys(sheet_parts, "worksheet") | {"styles.xml": "styles"}
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{number}" r:id="rId{number}"/>'
        for number, name in enumerate(sheets, 1)
    )
    overrides_xml = "".join(
        f'<Override PartName="/xl/{part}" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.{part_type}+xml"/>'
        for part, part_type in {"workbook.xml": "sheet.main", **part_types}.items()
    )
    files = {
        "[Content_Types].xml": f'<Types xmlns="{_OOXML_BASE_URL}/package/2006/content-types"><Default '
        f'Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>{overrides_xml}</Types>',
        "_rels/.rels": _render_relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/_rels/workbook.xml.rels": _render_relationships_xml(part_types),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "xl/styles.xml": _STYLES_XML,
    }
    for name, xml in files.items():
        archive.writestr(name, xml)


@contextmanager
def _open_sheet(
    archive: zipfile.ZipFile, number: int, header: Sequence[str]
) -> Iterator[TextIO]:
    """Write a sheet's header and yield a stream that compresses data rows as they are written."""
    part = archive.open(f"xl/worksheets/sheet{number}.xml", "w")
    with io.TextIOWrapper(part, "utf-8", newline="") as stream:
        format_xml = '<sheetFormatPr defaultColWidth="20" defaultRowHeight="15"/>'
        stream.write(
            f"<worksheet {_MAIN_XMLNS}>{format_xml}<sheetData>{_render_row_xml(1, header)}"
        )
        yield stream
        stream.write("</sheetData></worksheet>")


def _iter_records(batches: Iterator[pa.RecordBatch], chunk_size: int) -> Iterator[dict]:
    """Yield rows as dicts, converting only ``chunk_size`` rows to Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def pack_workbooks(
    batches: Iterator[pa.RecordBatch],
    columns: Sequence[str],
    sheets: Sequence[str],
    optional_sheets: Sequence[str],
    max_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Serialize rows into as many workbooks as needed, yielding the ``content`` of each.

    Rows must be sorted by ``_book`` and then in the order of ``sheets``. This lets them stream
    directly into the archive, so a worker holds only one compressed workbook in memory. Each
    workbook ends with a line feed, stored as the ZIP comment.
    """
    rows = _iter_records(batches, _ROWS_PER_BATCH)
    row = next(rows, None)

    def can_append_row(sheet: str) -> bool:
        has_capacity = xml_size < _MAX_XML_CHARACTERS
        return (
            has_capacity
            and row is not None
            and (row["_book"], row["sheet"]) == (book_key, sheet)
        )

    while row is not None:
        if row["sheet"] not in sheets:
            raise KeyError(row["sheet"])
        book_key, written_sheets, xml_size, buffer = row["_book"], [], 0, io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1
        ) as archive:
            archive.comment = b"\n"
            for sheet in sheets:
                if sheet in optional_sheets and not can_append_row(sheet):
                    continue
                written_sheets.append(sheet)
                with _open_sheet(archive, len(written_sheets), columns) as stream:
                    row_number = 2
                    while row_number <= max_rows and can_append_row(sheet):
                        xml_size += stream.write(
                            _render_row_xml(row_number, [row[name] for name in columns])
                        )
                        row_number, row = row_number + 1, next(rows, None)
            _write_workbook_metadata(archive, written_sheets)
        yield pa.record_batch({"_book": [book_key], "content": [buffer.getvalue()]})


def unpack_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse ``path`` and ``content`` records into rows of all sheets, with cells keyed by header."""

    def iter_workbook_rows(path: str, content: bytes) -> Iterator[dict]:
        workbook = Workbook(content)
        for index, (sheet, _) in enumerate(workbook.sheets):
            rows = workbook.rows(index)
            _, headers = next(rows)
            for _, row in rows:
                cells = [(headers[position][0], cell) for position, cell in row.items()]
                yield {"path": path, "sheet": sheet, "cells": cells}

    rows = (
        row for file in _iter_records(batches, 1) for row in iter_workbook_rows(**file)
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, SHEET_ROWS_SCHEMA)
