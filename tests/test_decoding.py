"""Compare columnar CSV decoding with a row-by-row reference implementation on synthetic files."""

import csv
import io
from dataclasses import replace
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from afterdesk.sources import decoding
from afterdesk.sources.layouts import LAYOUTS

TEXTS = st.sampled_from(["", "NA", "NULL", " ", "0", "да", 'a;"b"', "two\r\nlines"])


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.lists(TEXTS, max_size=9), max_size=12), st.integers(0, 4))
def test_handles_ragged_blank_and_footer_rows_across_batches(rows, footer_rows):
    layout = replace(LAYOUTS["status"], footer_rows=footer_rows)
    headers = [field.source for field in reversed(layout.fields)] + ["Office"]
    buffer = io.StringIO(newline="")
    csv.writer(buffer, delimiter=layout.separator).writerows([headers, *rows])
    content = buffer.getvalue().encode(layout.encoding)
    upload = {
        "file_id": [1],
        "kind": ["status"],
        "file_name": ["a.csv"],
        "content": [content],
    }
    with patch.object(decoding, "_RECORDS_PER_BATCH", 3):
        batches = decoding.decode_batches([pa.record_batch(upload)], {"status": layout})
        *records, file_summary = pa.Table.from_batches(batches).to_pylist()

    def build_expected_cell(row, header):
        text = dict(zip(headers, row)).get(header, "")
        return None if text in layout.null_texts else {"text": text, "is_number": False}

    non_blank_rows = [row for row in rows if set(row) - set(layout.null_texts)]
    expected = [
        (
            row_no,
            [build_expected_cell(row, field.source) for field in layout.fields],
            [
                {
                    "column_no": len(headers),
                    "header": "Office",
                    "cell": build_expected_cell(row, "Office"),
                }
            ],
        )
        for row_no, row in enumerate(non_blank_rows[: -footer_rows or None], 1)
    ]
    assert [(r["row_no"], r["cells"], r["further_cells"]) for r in records] == expected
    assert file_summary["data_rows"] == len(expected)
