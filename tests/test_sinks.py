"""Tests for reports, date-partitioned datasets, persisted tables and scratch storage."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from afterdesk import Rules, jobs, scratch
from afterdesk.plans.quality.time_texts import TimestampValidationError
from afterdesk.sinks.csv_report import read_csv_report, write_csv_report
from afterdesk.sinks.datasets import read_dataset, overwrite_day_partitions
from afterdesk.sinks.stored import AppendTable, KeyedTable
from tests.support.faults import stopped_at
from tests.support.tables import (
    assert_same_rows,
    at,
    collect_dicts,
    run_sql_spec,
    collect_sorted_tuples,
    write_tables,
)


def round_trip_cp1251(value):
    if not isinstance(value, str):
        return value
    return value.encode("cp1251", "replace").decode("cp1251") or None


def test_csv_report_is_encoded_as_windows_1251(spark, folder):
    # Synthetic edge cases for CSV quoting and encoding.
    texts = [
        "Ёж №1 «да»",
        "a,b",
        '"a""',
        "a\\",
        '\\"',
        " a ",
        "007",
        "NA",
        "#a",
        "\t",
        "",
        None,
    ]
    texts += ["a\nb", "a\r\nb", "a\rb", "a\r", "\n", "📞é\x98\xa0", "п»ї", "\x00a"]
    data = [(text, i, at("10:00:01"), text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(
        data, "`Текст` string, n int, time timestamp_ntz, last string"
    )
    write_csv_report(df.repartition(3), folder, "report")

    expected = [[round_trip_cp1251(value) for value in row] for row in data]
    actual = read_csv_report(folder, "report", df.schema).orderBy("n").collect()
    assert list(map(list, actual)) == expected
    stdlib_parsed = {}
    for part_file in Path(folder.path, "report").glob("*.csv"):
        with part_file.open(encoding="cp1251", newline="") as lines:
            stdlib_parsed |= {
                int(r["n"]): r["Текст"] or None for r in csv.DictReader(lines)
            }
    assert stdlib_parsed == {i: text for text, i, *_ in expected}


def test_sms_report_export_returns_round_tripped_rows(
    spark, odd_dir, empty_dir, tmp_path
):
    expected = [
        {name: round_trip_cp1251(value) for name, value in row.items()}
        for row in run_sql_spec(odd_dir, "audit_sms")
    ]
    assert_same_rows(
        collect_dicts(jobs.sms_report_export(spark, odd_dir, tmp_path)), expected
    )
    assert jobs.sms_report_export(spark, empty_dir, tmp_path).count() == 0
    (part_file,) = (tmp_path / "sms_report").glob("*.csv")
    assert next(csv.reader([part_file.read_text()])) == list(expected[0])


def test_overwrites_only_affected_day_partitions(spark, folder):
    schema = "value string, day date"
    days = [date(2023, 3, n) for n in (1, 2, 3, 4)]
    overwrite_day_partitions(
        spark.createDataFrame([("old", d) for d in days[:3]], schema),
        folder,
        "t",
        "day",
    )
    overwrite_day_partitions(
        spark.createDataFrame([("new", days[1])], schema), folder, "t", "day", days[2:]
    )
    assert collect_sorted_tuples(read_dataset(folder, "t", schema)) == [
        ("new", days[1]),
        ("old", days[0]),
    ]


def test_batch_append_is_idempotent_and_atomic(spark, folder):
    table = AppendTable(folder / "numbers", "id bigint")
    assert table.read().count() == 0
    with stopped_at("numbers"):
        table.append(9, spark.range(2))
        table.append(10, spark.range(100, 200))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    table.append(9, spark.range(50))
    table.append(10, spark.range(5, 6))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (5,)]
    assert (table.batch_ids(), table.read(before=10).count()) == ([9, 10], 2)


def test_keyed_table_matches_dict_semantics_across_compactions(spark, folder):
    schema = "key string, value int"
    table, expected = KeyedTable(folder, schema, ["key"], compact_every=2), {}
    batches = [
        ({"a": 1, None: 2}, []),
        ({"b": 3}, ["a", "x"]),
        ({"a": 4, "b": None}, ["b"]),
        ({}, [None]),
        ({"c": 5}, []),
    ]
    for batch_id, (upserts, deletes) in enumerate(batches):
        previous = expected
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        deletes_df = spark.createDataFrame([(key,) for key in deletes], "key string")
        table.upsert(
            batch_id, spark.createDataFrame(list(upserts.items()), schema), deletes_df
        )
        assert dict(table.read().collect()) == expected
        assert dict(table.read(before=batch_id).collect()) == previous
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch-3",
        "batch-4",
    }

    table.revise(
        9, spark.createDataFrame([("a", None), ("d", 1)], schema), F.col("value") > 0
    )
    table.upsert(9, spark.createDataFrame([("ignored", 0)], schema))
    assert dict(table.read().collect()) == {"b": None, "c": 5, "d": 1}
    with pytest.raises(ValueError, match="older"):
        table.upsert(7, table.read())


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    (tmp_path / "another job").mkdir()
    materialized = scratch.materialize(session.range(3))
    assert all(str(tmp_path) in file for file in materialized.inputFiles())
    scratch.cleanup_scratch(session)
    assert [entry.name for entry in tmp_path.iterdir()] == ["another job"]


@pytest.mark.parametrize(
    ("job", "dataset", "order"),
    [
        (jobs.ordered_status_history, "status_history", ["line_no"]),
        (jobs.customer_contact_timeline, "contact_timeline", ["phone", "step"]),
    ],
)
def test_output_files_are_globally_sorted(
    crowded_spark, odd_dir, tmp_path, job, dataset, order
):
    job(crowded_spark, odd_dir, tmp_path)
    part_files = sorted((tmp_path / dataset).glob("*.parquet"))
    rows = [
        row
        for part_file in part_files
        for row in pq.read_table(part_file, columns=order).to_pylist()
    ]
    assert len(part_files) > 1 and rows == sorted(
        rows, key=lambda row: list(row.values())
    )


def test_unparseable_timestamps_are_quarantined_and_fail_in_strict_mode(
    spark, tmp_path
):
    changes = [
        {"changed_at": text} for text in ("05.03.2023 10:00:00", "05.03.2023", None)
    ]
    data_dir = write_tables(tmp_path, status_changes=changes)
    with pytest.raises(TimestampValidationError, match="1 rows"):
        jobs.validate_time_texts(spark, data_dir, tmp_path / "out", strict=True)
    quarantined = spark.read.parquet(
        str(tmp_path / "out" / "unreadable_status_changes")
    )
    assert collect_sorted_tuples(quarantined, "src_order", "changed_at") == [
        (2, "05.03.2023")
    ]
    lenient_rules = Rules(time_layouts=(*Rules().time_layouts, "dd.MM.yyyy"))
    assert (
        jobs.validate_time_texts(
            spark, data_dir, rules=lenient_rules, strict=True
        ).count()
        == 0
    )
