"""Decode uploaded file bytes into rows of raw cell text in Python workers.

Spark has no XLSX source, and its CSV source can neither read bytes from a column nor align files
by their own headers. All downstream processing, including type casting, uses Spark expressions.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from hashlib import sha256
from itertools import islice
from typing import TYPE_CHECKING
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

if TYPE_CHECKING:
    from afterdesk.sources.layouts import Layout

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps the column position of each non-empty cell to (text, is_number).
Row = dict[int, tuple[str, bool]]
# A group of rows as (layout field cells, extra column cells), each with one entry per row.
Chunk = tuple[Sequence, Sequence]

CELL_TYPE = pa.struct({"text": pa.string(), "is_number": pa.bool_()})
EMPTY_FILE_MESSAGE = "the file has no content"

_EXTRA_CELL_TYPE = pa.struct(
    {"column_no": pa.int32(), "header": pa.string(), "cell": CELL_TYPE}
)

# ``content`` is populated only in the status record of an invalid file.
DECODED_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "kind": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.list_(CELL_TYPE),
        "further_cells": pa.list_(_EXTRA_CELL_TYPE),
        "file_name": pa.string(),
        "data_rows": pa.int64(),
        "problem": pa.string(),
        "digest": pa.string(),
        "uploaded_at": pa.timestamp("us"),
        "content": pa.binary(),
    }
)

_FILE_METADATA_COLUMNS = ("file_id", "kind", "file_name")
_RECORDS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 * 2**20
_XML_CHUNK_BYTES = 16 * 1024
_ESCAPED_CHARACTER = re.compile("_x(00[0-9A-Fa-f]{2}|FFF[EF])_")
_FORMAT_ERRORS = (
    csv.Error,
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class InvalidFileError(Exception):
    """Raised when a file cannot be loaded. The message gives the reason."""


def _column_position(letters: str) -> int:
    position = 0
    for letter in letters:
        position = position * 26 + ord(letter) - ord("A") + 1
    return position - 1


class Workbook:
    """XLSX reader. ``sheets`` lists each sheet's name and archive path, in workbook order."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook = self._parse("xl/workbook.xml")
        namespace = workbook.tag.removesuffix("workbook")
        self._tags = {
            name: namespace + name for name in ("sheetData", "c", "v", "is", "r", "t")
        }
        self._position = cache(_column_position)

        parts_by_id, self._strings = {}, []
        for relationship in self._parse("xl/_rels/workbook.xml.rels"):
            part = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            parts_by_id[relationship.attrib["Id"]] = part
            if relationship.attrib["Type"].endswith("/sharedStrings"):
                self._strings = [self._text(item) for item in self._parse(part)]
        self.sheets = [
            (sheet.get("name"), parts_by_id.get(value))
            for sheet in workbook.findall(f"{namespace}sheets/{namespace}sheet")
            for name, value in sheet.items()
            if name.endswith("}id")
        ]

    def rows(self, sheet: int = 0) -> Iterator[tuple[int, Row]]:
        row_number = 0
        for element in self._row_elements(self.sheets[sheet][1]):
            row_number = int(element.get("r", row_number + 1))
            yield row_number, self._cells(element)

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _row_elements(self, part: str) -> Iterator[ElementTree.Element]:
        """Parse incrementally, detaching completed rows. ``iterparse`` would visit every tag."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        path = f"*/{self._tags['sheetData']}"
        with self._archive.open(part) as stream:
            while chunk := stream.read(_XML_CHUNK_BYTES):
                parser.feed(chunk)
                for sheet_data in document.findall(path):
                    yield from sheet_data[:-1]
                    del sheet_data[:-1]
        parser.close()
        yield from document.findall(f"{path}/*")

    def _text(self, item: ElementTree.Element) -> str:
        """Return the text of a shared or inline string, concatenating its rich-text runs."""
        text = item.findtext(self._tags["t"], "")
        for run in item.findall(self._tags["r"]):
            text += run.findtext(self._tags["t"], "")
        if "_x" in text:
            return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        return text

    def _cells(self, element: ElementTree.Element) -> Row:
        row, position, tags = {}, -1, self._tags
        for cell in element.findall(tags["c"]):
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            position = (
                self._position(address.rstrip("0123456789"))
                if address
                else position + 1
            )
            if (value := cell.findtext(tags["v"])) and cell_type != "e":
                text = self._strings[int(value)] if cell_type == "s" else value
                row[position] = (text, cell_type == "n")
            elif (inline := cell.find(tags["is"])) is not None:
                row[position] = (self._text(inline), False)
        return row


def _locate_fields(
    headers: Mapping[int, str], layout: Layout
) -> tuple[list[int | None], dict[int, str]]:
    """Return each field's column position and the extra column headers keyed by position."""
    unmatched = dict(headers)
    positions = []
    missing = []
    for field in layout.fields:
        if isinstance(field.source, int):
            position = field.source
            label = f"column {field.source + 1}"
        else:
            position = next(
                (
                    index
                    for index, header in unmatched.items()
                    if header == field.source
                ),
                None,
            )
            label = field.source
        if unmatched.pop(position, None) is None and field.required:
            missing.append(label)
        positions.append(position)
    if missing:
        raise InvalidFileError(f"missing headers: {', '.join(missing)}")
    extra_headers = {
        index: header
        for index, header in unmatched.items()
        if index not in layout.ignored_positions
    }
    return positions, extra_headers if layout.has_further_columns else {}


def _columns_to_list_array(
    columns: Sequence[pa.Array], size: int, value_type: pa.DataType
) -> pa.Array:
    """Transpose ``columns`` of length ``size`` into an array with one list of values per row."""
    row_major_indices = (
        np.arange(size * len(columns)).reshape(len(columns), size).T.ravel()
    )
    values = (
        pa.chunked_array(columns, value_type).combine_chunks().take(row_major_indices)
    )
    return pa.ListArray.from_arrays(np.arange(size + 1) * len(columns), values)


def _build_csv_chunk(
    rows: pa.ListArray,
    positions: Sequence[int | None],
    extra_headers: Mapping[int, str],
    layout: Layout,
) -> Chunk:
    """Align variable-length CSV rows to the layout, one column at a time."""
    values = rows.values
    offsets = rows.offsets.to_numpy()
    is_null = pc.is_in(values, pa.array(layout.null_texts, pa.string()))
    # Append a null sentinel that stands in for any cell missing from a row.
    is_null = np.append(is_null.to_numpy(zero_copy_only=False), True)
    has_values = np.diff(np.append(0, np.cumsum(~is_null))[offsets]) > 0
    starts = offsets[:-1][has_values]
    ends = offsets[1:][has_values]
    size = int(has_values.sum())

    def build_cells(position: int | None) -> pa.Array:
        indices = ends if position is None else starts + position
        indices = np.where(indices < ends, indices, len(values))
        cell_values = values.take(pa.array(indices, mask=is_null[indices]))
        arrays = [cell_values, pa.array(np.zeros(size, dtype=bool))]
        return pa.StructArray.from_arrays(
            arrays, fields=list(CELL_TYPE), mask=cell_values.is_null()
        )

    def build_extra_cells(position: int) -> pa.Array:
        labels = (
            pa.scalar(position + 1, pa.int32()),
            pa.scalar(extra_headers[position], pa.string()),
        )
        arrays = [*(pa.repeat(label, size) for label in labels), build_cells(position)]
        return pa.StructArray.from_arrays(arrays, fields=list(_EXTRA_CELL_TYPE))

    return (
        _columns_to_list_array(list(map(build_cells, positions)), size, CELL_TYPE),
        _columns_to_list_array(
            list(map(build_extra_cells, extra_headers)), size, _EXTRA_CELL_TYPE
        ),
    )


def _iter_csv_chunks(content: bytes, layout: Layout) -> Iterator[Chunk]:
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    stream = io.TextIOWrapper(io.BytesIO(content), layout.encoding, newline="")
    reader = csv.reader(stream, delimiter=layout.separator, strict=True)
    header_cells = next(islice(reader, layout.header_row - 1, None), [])
    headers = {
        index: header
        for index, header in enumerate(header_cells)
        if header not in layout.null_texts
    }
    positions, extra_headers = _locate_fields(headers, layout)
    while chunk := list(islice(reader, _RECORDS_PER_BATCH)):
        yield _build_csv_chunk(
            pa.array(chunk, pa.list_(pa.string())), positions, extra_headers, layout
        )


def _iter_sheet_rows(content: bytes, layout: Layout) -> Iterator[tuple[int, Row]]:
    """Yield the non-empty rows of the first sheet, starting at the header row."""
    for row_number, row in Workbook(content).rows():
        non_null_cells = {
            index: cell
            for index, cell in row.items()
            if cell[0] not in layout.null_texts
        }
        if non_null_cells and row_number >= layout.header_row:
            yield row_number, non_null_cells


def _iter_sheet_chunks(content: bytes, layout: Layout) -> Iterator[Chunk]:
    rows = _iter_sheet_rows(content, layout)
    row_number, first_row = next(rows, (0, {}))
    headers = (
        {index: first_row[index][0] for index in sorted(first_row)}
        if row_number == layout.header_row
        else {}
    )
    positions, extra_headers = _locate_fields(headers, layout)
    while chunk := [row for _, row in islice(rows, _RECORDS_PER_BATCH)]:
        yield (
            [list(map(row.get, positions)) for row in chunk],
            [
                [
                    (index + 1, header, row.get(index))
                    for index, header in extra_headers.items()
                ]
                for row in chunk
            ],
        )


def _iter_chunks(content: bytes | None, layout: Layout) -> Iterator[Chunk]:
    """Yield chunks of the non-empty rows below the header, including footer rows."""
    if not content:
        raise InvalidFileError(EMPTY_FILE_MESSAGE)
    try:
        yield from (_iter_csv_chunks if layout.format == "csv" else _iter_sheet_chunks)(
            content, layout
        )
    except _FORMAT_ERRORS as error:
        raise InvalidFileError(
            f"not well-formed {layout.format.upper()}: {error}"
        ) from error


def _build_record_batch(size: int, **columns: Sequence) -> pa.RecordBatch:
    arrays = [
        (
            pa.array(columns[f.name], f.type)
            if f.name in columns
            else pa.nulls(size, f.type)
        )
        for f in DECODED_SCHEMA
    ]
    return pa.record_batch(arrays, DECODED_SCHEMA)


def _decode_file(
    upload: dict, layouts: Mapping[str, Layout]
) -> Iterator[pa.RecordBatch]:
    """Yield one record per data row, followed by a file status record with a null ``row_no``.

    Corruption even at the very end invalidates the whole file, so records are buffered until it
    has been fully parsed. The buffer is compressed and uses about as much memory as the file.
    """
    content = upload["content"]
    buffer = pa.BufferOutputStream()
    row_count = 0
    file_status = {**upload, "digest": sha256(content).hexdigest() if content else None}
    write_options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    try:
        if upload["kind"] not in layouts:
            raise InvalidFileError(f"unknown kind: {upload['kind']}")
        layout = layouts[upload["kind"]]
        with pa.ipc.new_stream(buffer, DECODED_SCHEMA, options=write_options) as writer:
            for cells, extra_cells in _iter_chunks(content, layout):
                size = len(cells)
                columns = {
                    name: [upload[name]] * size for name in _FILE_METADATA_COLUMNS
                }
                columns["row_no"] = np.arange(row_count + 1, row_count + size + 1)
                writer.write(
                    _build_record_batch(
                        size, cells=cells, further_cells=extra_cells, **columns
                    )
                )
                row_count += size
    except InvalidFileError as error:
        file_status["problem"] = str(error)
    else:
        data_rows = max(row_count - layout.footer_rows, 0)
        for batch in pa.ipc.open_stream(buffer.getvalue()):
            yield batch[: np.count_nonzero(batch["row_no"].to_numpy() <= data_rows)]
        file_status |= {"data_rows": data_rows, "content": None}
    yield _build_record_batch(
        1, **{name: [value] for name, value in file_status.items()}
    )


def decode_batches(
    batches: Iterator[pa.RecordBatch], layouts: Mapping[str, Layout]
) -> Iterator[pa.RecordBatch]:
    """Decode a task's uploads into ``DECODED_SCHEMA`` batches, one file at a time in one pass."""
    uploads = (upload for batch in batches for upload in batch.to_pylist())
    buffered_batches, buffered_bytes = [], 0
    for decoded_batch in (
        batch for upload in uploads for batch in _decode_file(upload, layouts)
    ):
        buffered_batches.append(decoded_batch)
        if (
            buffered_bytes := buffered_bytes + decoded_batch.get_total_buffer_size()
        ) >= _BYTES_PER_BATCH:
            yield pa.concat_batches(buffered_batches)
            buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield pa.concat_batches(buffered_batches)
