"""Tests for upload timestamps, extra source columns and Excel exports. All data is synthetic."""

import json
import re
import tracemalloc
import zipfile
from datetime import datetime
from xml.etree import ElementTree

import pyarrow as pa
import pytest

from afterdesk import Rules, jobs
from afterdesk.audits.catalog import FINDING_TIME_COLUMNS
from afterdesk.plans.control.workbooks import SHEETS
from afterdesk.rules import ACTIVE, REASON_NO_CASE, WARM_CARD
from afterdesk.sinks.workbooks import MAX_SHEET_ROWS, read_workbooks, write_workbooks
from afterdesk.sinks.xlsx import pack_workbooks, unpack_workbooks
from afterdesk.sources.decoding import Workbook
from afterdesk.sources.layouts import LAYOUTS
from afterdesk.sources.uploads import (
    MAX_FILE_BYTES_SETTING,
    TimestampParseError,
    decode_files,
)
from tests.support.files import build_csv_file, build_export_file, workbook
from tests.support.sessions import create_skew_session
from tests.support.tables import (
    assert_same_rows,
    at,
    collect_dicts,
    run_sql_spec,
    collect_sorted_tuples,
    write_tables,
)


def get_source_headers(kind):
    return [field.source for field in LAYOUTS[kind].fields]


def uploads(folder, *files):
    return write_tables(
        folder, export_files=[{"kind": k, "content": c} for k, c in files]
    )


def test_invalid_timestamps_are_reported_and_fail_strict_audit(spark, tmp_path):
    changes = [
        {"pan": "1", "changed_at": t} for t in ["NA", "31.11.2023 10:00:00", " "]
    ]
    cases = [{"event_at": "44990.5", "interaction_at": 1e9, "auth_at": at("10:00")}]
    calls = [{"started_at": "05.03.2023 10:00"}]
    rows_by_kind = {"status": changes, "case": cases, "call": calls}
    files = [
        (kind, build_export_file(kind, rows)) for kind, rows in rows_by_kind.items()
    ]
    data_dir = uploads(
        tmp_path, *files, ("sms", b""), ("sms", build_export_file("sms", []))
    )
    invalid_df = jobs.validate_upload_times(spark, data_dir, tmp_path / "out")
    assert collect_sorted_tuples(invalid_df.drop("file_name")) == [
        (1, 2, "changed_at", "status", "31.11.2023 10:00:00"),
        (1, 3, "changed_at", "status", " "),
        (2, 1, "event_at", "case", "44990.5"),
        (2, 1, "interaction_at", "case", "1000000000.0"),
        (3, 1, "started_at", "call", "05.03.2023 10:00"),
    ]
    per_file_df = spark.read.parquet(str(tmp_path / "out" / "times_per_file"))
    assert collect_sorted_tuples(per_file_df, "file_id", "unreadable_times") == [
        (1, 2),
        (2, 2),
        (3, 1),
        (5, 0),
    ]
    with pytest.raises(
        TimestampParseError, match=r"changed_at in file 1 \(file 1\), row 2"
    ):
        jobs.audit_status_files(
            spark, data_dir, tmp_path / "strict", Rules(strict_times=True)
        )
    assert not (tmp_path / "strict").exists()


def test_published_findings_preserve_extra_source_columns(spark, tmp_path):
    change = ["05.03.2023 10:00:00", WARM_CARD, "00000000007", None]
    changes = [
        [*get_source_headers("status"), "Офис", None, "Офис"],
        ["1", *change, " a ", "x"],
        ["2", *change],
    ]
    cases = [
        ["Отчёт"],
        [*get_source_headers("case"), "Балл"],
        [7, ACTIVE, *[None] * 11, 5.0],
    ]
    messages = [
        [*get_source_headers("sms"), "Статус", "Смена"],
        ["3", "text", "soon", "ok", "ночь"],
    ]
    blocks = [{"operation_id": "op", "fraud_status": "L"}]
    data_dir = uploads(
        tmp_path,
        *[
            ("status", build_csv_file(changes)),
            ("case", workbook(cases)),
            ("sms", build_csv_file(messages)),
        ],
        *[("block", build_export_file("block", blocks)), ("fax", b"?")],
    )
    output_dir = tmp_path / "out"
    findings_df = jobs.publish_upload_findings(
        spark, data_dir, output_dir, first_call_columns=["operation_id"]
    )
    assert collect_sorted_tuples(findings_df) == [
        ("missing_case", 3, 1, "sms", 5, "Смена", "ночь"),
        ("missing_first_call", 4, 1, "block", None, None, None),
        ("status_mismatch", 1, 1, "status", 6, "Офис", " a "),
        ("status_mismatch", 1, 1, "status", 8, "Офис", None),
        ("status_mismatch", 1, 2, "status", 6, "Офис", None),
        ("status_mismatch", 1, 2, "status", 8, "Офис", None),
        ("status_mismatch", 2, 1, "case", 14, "Балл", "5"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(output_dir / "first_call_list"))
    ) == [("op",)]
    assert collect_sorted_tuples(
        spark.read.parquet(str(output_dir / "missing_case")), "reason"
    ) == [(REASON_NO_CASE,)]
    assert collect_sorted_tuples(
        spark.read.parquet(str(output_dir / "unusable_other_files")), "kind"
    ) == [("fax",)]
    assert json.loads((output_dir / "unreadable_times.json").read_text()) == {
        "unreadable_times": 1
    }
    assert all(
        (output_dir / finding / "_SUCCESS").exists() for finding in FINDING_TIME_COLUMNS
    )


@pytest.mark.parametrize("job", [jobs.audit_calls, jobs.audit_call_files])
def test_column_selection_applies_only_to_written_output(spark, tmp_path, job):
    blocks = [{"operation_id": "op", "phone": "1", "fraud_status": "L"}]
    files = [{"kind": "block", "content": build_export_file("block", blocks)}]
    data_dir = write_tables(tmp_path, blocked_operations=blocks, export_files=files)
    findings_df = job(
        spark, data_dir, tmp_path / "out", columns={"missing_first_call": ["phone"]}
    )
    assert collect_sorted_tuples(findings_df, "operation_id", "phone") == [("op", "1")]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out" / "missing_first_call"))
    ) == [("1",)]


def test_file_content_is_not_shuffled_and_oversized_file_is_reported(spark, tmp_path):
    session = create_skew_session(spark)
    source = {"sms": str(tmp_path)}
    session.conf.set(MAX_FILE_BYTES_SETTING, "100")
    (tmp_path / "a.csv").write_bytes(build_export_file("sms", [{"text": "short"}]))
    (tmp_path / "b.csv").write_bytes(build_export_file("sms", [{"text": "long" * 100}]))
    plan = (
        decode_files(session, source, LAYOUTS)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert len(re.findall(r"FileScan binaryFile \[[^\]]*content", plan)) == 1
    assert "Exchange" not in re.search("MapInArrow.*?FileScan", plan, re.DOTALL)[0]
    manifest = collect_sorted_tuples(
        jobs.validate_export_files(session, source), "data_rows", "problem"
    )
    assert manifest == [(None, "the file has more than 100 bytes"), (1, None)]


def truncate_to_cell_precision(value):
    return value.replace(microsecond=0) if isinstance(value, datetime) else value


def test_workbook_export_round_trips_all_findings(spark, odd_dir, tmp_path):
    (tmp_path / "call_workbooks").mkdir()
    (tmp_path / "call_workbooks" / "earlier.xlsx").write_text("from an earlier run")
    findings_df = jobs.findings_workbook_export(spark, odd_dir, tmp_path)
    expected = []
    for audit, spec_name in {"status": "audit_statuses", "call": "audit_calls"}.items():
        for row in run_sql_spec(odd_dir, spec_name):
            finding_time = row[FINDING_TIME_COLUMNS[row["finding"]]]
            row |= {
                "audit": audit,
                "finding_date": finding_time and finding_time.date(),
            }
            row["sheet"] = SHEETS[row["finding"]]
            values = {
                name: truncate_to_cell_precision(row.get(name))
                for name in findings_df.columns
            }
            expected.append(
                {name: None if v == "" else v for name, v in values.items()}
            )
    assert_same_rows(collect_dicts(findings_df), expected)
    workbooks = [
        Workbook(path.read_bytes()) for path in tmp_path.glob("call_workbooks/*/*.xlsx")
    ]
    assert {tuple(dict(wb.sheets)) for wb in workbooks} == {tuple(SHEETS.values())[4:]}


def test_cell_values_round_trip_and_full_sheets_roll_over_to_new_workbook(
    spark, folder, tmp_path
):
    texts = [
        "=1+1",
        " 007 ",
        "NA",
        "<b>&😀\r\n\x00\x1f\uffff",
        "_x000D_ _x0041\x01",
        "я" * 32_768,
    ]
    timestamps = [
        at("0001-01-01"),
        at("1900-02-28"),
        at("9999-12-31 23:59:59"),
        *[at("10:00:01")] * 3,
    ]
    values = [
        (-(2**63) + n, text, ts) for n, (text, ts) in enumerate(zip(texts, timestamps))
    ]
    schema = "day date, sheet string, id bigint, text string, time timestamp_ntz"
    input_df = spark.createDataFrame([(None, "B", *row) for row in values], schema)
    write_workbooks(
        input_df, folder, "report", "day", ["A", "B", "C"], ["C"], max_rows=5
    )
    result_df = read_workbooks(folder, "report", "day", input_df.dtypes[2:])
    assert collect_sorted_tuples(result_df) == [
        (None, "B", n, text[:32_767], ts) for n, text, ts in values
    ]
    truncated_df = spark.read.parquet((folder / "report_cut_texts").path)
    assert collect_sorted_tuples(truncated_df, "cut_column", "text") == [
        ("text", texts[-1])
    ]
    files = sorted(tmp_path.glob("out/report/day=undated/[!.]*"))
    assert [file.name for file in files] == ["report-1.xlsx", "report-2.xlsx"]
    assert [name for name, _ in Workbook(files[0].read_bytes()).sheets] == ["A", "B"]
    with zipfile.ZipFile(files[0]) as archive:
        assert archive.comment == b"\n" and archive.testzip() is None
        assert all(
            len(ElementTree.fromstring(archive.read(n))) for n in archive.namelist()
        )


def measure_peak_memory(action):
    tracemalloc.start()
    try:
        return action(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_workbook_io_does_not_buffer_whole_sheet_in_memory():
    row_count = 20_000
    text = "Перезвонить 📞 " * 20
    input_batch = pa.record_batch(
        {
            "_book": ["day"] * row_count,
            "sheet": ["A"] * row_count,
            "t": [text] * row_count,
        }
    )
    packed_batches = pack_workbooks(
        iter([input_batch]), ["t"], ["A"], [], MAX_SHEET_ROWS
    )
    (packed_batch,), peak_write_bytes = measure_peak_memory(
        lambda: list(packed_batches)
    )
    unpacked_batches = unpack_workbooks(
        iter([packed_batch.rename_columns(["path", "content"])])
    )
    rows_read, peak_read_bytes = measure_peak_memory(
        lambda: sum(map(len, unpacked_batches))
    )
    assert rows_read == row_count
    assert max(peak_write_bytes, peak_read_bytes) < row_count * len(text.encode()) / 2
