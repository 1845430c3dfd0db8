"""Test ingestion of uploaded files. All test data, including the corrupt files, is synthetic."""

import csv
from datetime import datetime
from decimal import Decimal
from itertools import count

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterdesk import jobs
from afterdesk.sources.decoding import decode_batches
from afterdesk.sources.layouts import LAYOUTS, Field, Layout
from afterdesk.sources.uploads import read_export_files
from tests.support.files import RawCell, build_csv_file, build_export_file, workbook
from tests.support.odd_exports import generate_edge_case_exports
from tests.support.tables import (
    assert_same_rows,
    at,
    query,
    collect_dicts,
    run_sql_spec,
    collect_sorted_tuples,
    write_tables,
)

INGEST_JOBS = {
    "status": jobs.ingest_status_csv,
    "sms": jobs.ingest_sms_csv,
    "case": jobs.ingest_case_workbooks,
    "block": jobs.ingest_block_workbooks,
    "call": jobs.ingest_call_workbooks,
}
SMS_HEADERS = ["Телефон", "Текст", "Дата создания"]
BLOCK_HEADERS = [field.source for field in LAYOUTS["block"].fields]


def to_file_value(value):
    if isinstance(value, datetime):
        return value.replace(microsecond=0)
    if isinstance(value, str):
        return (
            None
            if value in ("", "NA")
            else value.encode("cp1251", "replace").decode("cp1251")
        )
    return value


@pytest.fixture(scope="module")
def twins(tmp_path_factory):
    """Return a data directory with identical rows in uploads and tables, and those rows by kind."""
    tables = {}
    uploads = []
    file_ids = count(1)
    exports = generate_edge_case_exports(seed=2)
    for kind, layout in LAYOUTS.items():
        rows = [
            {k: to_file_value(v) for k, v in row.items()}
            for row in exports[layout.table]
        ]
        tables[layout.table] = rows
        for start, file_id in zip(range(0, len(rows), 90), file_ids):
            file_rows = rows[start : start + 90]
            for row_no, row in enumerate(file_rows, 1):
                row.update(file_id=file_id, row_no=row_no)
            content = build_export_file(kind, file_rows, seed=file_id)
            uploads.append({"file_id": file_id, "kind": kind, "content": content})
    data_dir = write_tables(
        tmp_path_factory.mktemp("twins"), export_files=uploads[::-1], **tables
    )
    return data_dir, {kind: tables[layout.table] for kind, layout in LAYOUTS.items()}


def upload(tmp_path, kind, *contents):
    return write_tables(
        tmp_path, export_files=[{"kind": kind, "content": c} for c in contents]
    )


@pytest.mark.parametrize("kind", LAYOUTS)
def test_rows_round_trip_through_export_files(spark, twins, kind):
    data_dir, rows_by_kind = twins
    parsed_timestamps = {
        row["raw_text"]: row["read_at"] for row in run_sql_spec(data_dir, "time_texts")
    }
    loaded_df = INGEST_JOBS[kind](spark, data_dir)
    expected = [
        {
            c: parsed_timestamps[row[c]] if c in ("changed_at", "auth_at") else row[c]
            for c in loaded_df.columns
        }
        for row in rows_by_kind[kind]
    ]
    assert_same_rows(collect_dicts(loaded_df), expected)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.audit_status_files, "audit_statuses"),
        (jobs.audit_sms_files, "audit_sms"),
        (jobs.audit_call_files, "audit_calls"),
    ],
)
def test_file_audit_findings_match_table_audit(spark, twins, job, statement):
    findings_df = job(spark, twins[0])
    spec_rows = run_sql_spec(twins[0], statement)
    common_columns = [name for name in findings_df.columns if name in spec_rows[0]]
    expected = [{name: row[name] for name in common_columns} for row in spec_rows]
    assert_same_rows(collect_dicts(findings_df.select(*common_columns)), expected)
    lineage_keys = collect_sorted_tuples(
        findings_df.drop(*set(common_columns) - {"finding"})
    )
    assert len(set(lineage_keys)) == len(lineage_keys)


def test_uploaded_blocks_are_unioned_with_table_rows(spark, twins):
    data_dir, rows_by_kind = twins
    union_df = jobs.union_exports(spark, data_dir)
    null_columns_by_origin = {
        "table": {"file_id": None, "row_no": None},
        "upload": {"exported_at": None},
    }
    expected = [
        {
            name: {**row, **null_columns, "origin": origin}[name]
            for name in union_df.columns
        }
        for origin, null_columns in null_columns_by_origin.items()
        for row in rows_by_kind["block"]
    ]
    assert_same_rows(collect_dicts(union_df), expected)


def test_csv_parsing_edge_cases(spark, tmp_path):
    first_file = build_csv_file(
        [
            ["Смена", *reversed(SMS_HEADERS)],
            ["", "05.03.2023 10:00:00", ' a;"b"\r\nc ', "+70005550001"],
            [],
            ["NA", "NULL", "N/A", ""],
            ["ночная"],
            ["", "31.02.2023 10:00:00", "na" * 100_000, "007"],
        ]
    )
    second_file = build_csv_file(
        [SMS_HEADERS, ["80005550002", "NA ", "2023-03-05 11:00:00"]], "\n"
    )
    assert collect_sorted_tuples(
        jobs.ingest_sms_csv(spark, upload(tmp_path, "sms", first_file, second_file))
    ) == [
        (1, 1, "+70005550001", ' a;"b"\r\nc ', at("10:00")),
        (1, 2, None, None, None),
        (1, 3, "007", "na" * 100_000, None),
        (2, 1, "80005550002", "NA ", at("11:00")),
    ]


def test_workbook_cell_types_and_unknown_columns(spark, tmp_path):
    rich_text_cell = RawCell(
        't="inlineStr"><is><r><t>А </t></r><r><t>Б</t></r><rPh><t>x</t></rPh></is>'
    )
    formula_cell, error_cell = RawCell('t="str"><f>A1</f><v>L</v>'), RawCell(
        't="e"><v>#N/A</v>'
    )
    numeric_cells = [RawCell("><v>7.0E+11</v>"), 70005550001.0, 1.5]
    timestamp_cells = [44990.5000057, "05.03.2023 13:00:00", 1e300]
    content = workbook(
        [
            [*BLOCK_HEADERS, *[None] * 20, "Офис", "Офис"],
            [
                *numeric_cells,
                rich_text_cell,
                formula_cell,
                *timestamp_cells,
                error_cell,
                0,
                1.005,
            ],
            [],
            [
                "1.0",
                *[None] * 4,
                "44990.5",
                44990.5000058,
                *[None] * 3,
                1e20,
                *[None] * 20,
                "x",
                5,
            ],
        ]
    )
    data_dir = upload(tmp_path, "block", content)
    loaded_df = jobs.ingest_block_workbooks(spark, data_dir, tmp_path / "out")
    first_row, second_row = collect_sorted_tuples(loaded_df.drop("file_id"))
    assert first_row[:6] == (1, "700000000000", "70005550001", "1.5", "А Б", "L")
    assert first_row[6:] == (at("12:00"), at("13:00"), None, None, "0", Decimal("1.01"))
    assert second_row == (2, "1.0", *[None] * 5, at("12:00:01"), *[None] * 4)
    written_df = spark.read.parquet(str(tmp_path / "out" / "blocked_operations")).where(
        "row_no = 2"
    )
    assert written_df.first().other_columns == {"Офис": "x", "Офис (column 33)": "5"}


def test_footer_row_is_dropped_from_each_call_file(spark, tmp_path):
    rows = [
        {"failed": flag, "phone": "4812"}
        for flag in (1, "1", 1.0, 1.5, " 1", 2**40, -1)
    ]
    contents = [
        build_export_file("call", rows),
        build_export_file("call", []),
        build_export_file("call", rows[:1]),
    ]
    loaded_df = jobs.ingest_call_workbooks(spark, upload(tmp_path, "call", *contents))
    expected_first_file = [
        (1, n, flag) for n, flag in enumerate([1, 1, 1, None, None, None, -1], 1)
    ]
    assert collect_sorted_tuples(loaded_df, "file_id", "row_no", "failed") == [
        *expected_first_file,
        (3, 1, 1),
    ]


def test_large_file_is_loaded_atomically(spark, tmp_path):
    large_file = build_export_file(
        "sms", [{"phone": number} for number in range(1, 60_001)]
    )
    loaded_df = jobs.ingest_sms_csv(
        spark, upload(tmp_path, "sms", large_file, large_file + b'"cut off')
    )
    assert collect_sorted_tuples(
        loaded_df.where("phone = row_no").groupBy("file_id").count()
    ) == [(1, 60_000)]


def test_validation_reports_invalid_and_duplicate_files(spark, tmp_path):
    sms_file = build_export_file("sms", [{"text": "a"}] * 2)
    block_file = build_export_file("block", [{"agent": "A"}])
    header_only_file = build_csv_file([SMS_HEADERS])
    files = [
        ("sms", sms_file, 2, None),
        ("sms", sms_file, 2, 1),
        ("status", sms_file, None, None),
        ("sms", header_only_file, 0, None),
        ("sms", header_only_file + b'1;"cut off', None, None),
        ("sms", header_only_file + b"1;\x98;", None, None),
        *[("sms", b"", None, None)] * 2,
        *[("sms", None, None, None)] * 2,
        ("block", block_file, 1, None),
        ("block", block_file[:-30], None, None),
        ("block", block_file[:-30], None, 12),
        ("block", workbook([BLOCK_HEADERS[:-2]]), 0, None),
        ("block", workbook([BLOCK_HEADERS[1:]]), None, None),
        ("block", workbook([BLOCK_HEADERS, [RawCell("><v>")]]), None, None),
        ("call", workbook([["Отчёт"], [], ["Поле"] * 22]), None, None),
        ("case", block_file, None, None),
        ("fax", sms_file, None, None),
    ]
    data_dir = write_tables(
        tmp_path, export_files=[{"kind": f[0], "content": f[1]} for f in files]
    )
    manifest_df = jobs.validate_export_files(spark, data_dir, tmp_path / "out")
    assert collect_sorted_tuples(manifest_df.drop("problem")) == [
        (file_id, kind, data_rows is not None, data_rows, copy_of)
        for file_id, (kind, _, data_rows, copy_of) in enumerate(files, 1)
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    problems = collect_sorted_tuples(
        manifest_df.where("NOT usable"), "file_id", "problem"
    )
    assert collect_sorted_tuples(quarantine_df, "file_id", "problem") == problems
    assert (
        all(problem for _, problem in problems) and "content" in quarantine_df.columns
    )


def test_sample_manifest_matches_loaded_row_counts(spark, sample_dir):
    manifest = collect_dicts(jobs.validate_export_files(spark, sample_dir))
    assert (
        len(manifest) == query(sample_dir, "SELECT file_id FROM export_files").num_rows
    )
    for kind, job in INGEST_JOBS.items():
        row_counts = dict(job(spark, sample_dir).groupBy("file_id").count().collect())
        files = [
            file for file in manifest if file["kind"] == kind and file["data_rows"]
        ]
        assert row_counts and row_counts == {
            file["file_id"]: file["data_rows"] for file in files
        }


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    kind=st.sampled_from(list(LAYOUTS)),
    start=st.integers(0, 1500),
    junk=st.binary(max_size=6),
)
def test_decoding_corrupt_file_never_raises(kind, start, junk):
    content = build_export_file(kind, [{"phone": "1", "pan": "2"}] * 3)
    corrupt_content = content[:start] + junk + content[start + len(junk) :]
    input_batch = pa.RecordBatch.from_pylist(
        [
            {
                "file_id": 1,
                "kind": kind,
                "file_name": "damaged",
                "content": corrupt_content,
            }
        ]
    )
    (decoded_batch,) = decode_batches([input_batch], LAYOUTS)
    *rows, file_status = decoded_batch.to_pylist()
    assert len(rows) == (file_status["data_rows"] or 0)
    assert (file_status["problem"] is None) != (file_status["data_rows"] is None)


def test_audit_accepts_file_and_directory_paths(spark, tmp_path):
    sms_dir = tmp_path / "Офис 1, sms 100%"
    (sms_dir / "later").mkdir(parents=True)
    (sms_dir / "a+b.csv").write_bytes(
        build_export_file("sms", [{"phone": "80005550001"}])
    )
    (sms_dir / "empty.csv").write_bytes(b"")
    (sms_dir / "later" / "b.csv").write_bytes(
        build_export_file("sms", [{"phone": "2", "text": "Ёж"}])
    )
    case_requiring_sms = {
        "card_state": "Заблокирована",
        "fraud_flag": "НЕТ",
        "phone": 70005550001,
    }
    (tmp_path / "crm.xlsx").write_bytes(build_export_file("case", [case_requiring_sms]))

    paths_by_kind = {"sms": str(sms_dir), "case": [str(tmp_path / "crm.xlsx")]}
    report_df = jobs.audit_sms_files(spark, paths_by_kind, tmp_path / "out")
    assert collect_sorted_tuples(report_df, "file_id", "row_no", "phone") == [
        (4, 1, "2")
    ]
    (unusable_file,) = spark.read.parquet(
        str(tmp_path / "out" / "unusable_sms_files")
    ).collect()
    assert unusable_file.file_name.endswith("Офис 1, sms 100%/empty.csv")
    part_files = (tmp_path / "out" / "sms_report").glob("*.csv")
    report_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text("cp1251").splitlines())
    ]
    assert [(row["reason"], row["text"]) for row in report_rows] == [
        ("Нет в CRM", "Ёж")
    ]


def test_reads_files_with_custom_layout(spark, tmp_path):
    (tmp_path / "staff.csv").write_text(
        "title\nid,,name\n7,x,Ёж\ntotal,1\n", encoding="utf-8"
    )
    fields = (
        Field("name", "name"),
        Field("id", "id", "int"),
        Field("mark", 1, required=False),
    )
    layout = Layout(
        "staff", "csv", fields, 2, footer_rows=1, encoding="utf-8", separator=","
    )
    assert collect_sorted_tuples(read_export_files(spark, str(tmp_path), layout)) == [
        (1, 1, "Ёж", 7, "x")
    ]
