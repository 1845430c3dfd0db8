"""Tests for the control run and the backfill, including failure recovery and reruns."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from afterdesk import Rules, jobs
from afterdesk.plans.control import backfill, control_run
from afterdesk.schemas import BLOCKS, CALLS, MissingColumnsError
from afterdesk.sinks import findings as findings_sink
from tests.support.faults import stopped_at
from tests.support.odd_exports import generate_edge_case_exports
from tests.support.tables import (
    build_arrow_table,
    assert_same_rows,
    at,
    collect_dicts,
    run_sql_spec,
    collect_sorted_tuples,
    write_tables,
)

DAYS = [date(2024, 3, 9), date(2024, 3, 10), date(2024, 3, 12)]


def list_parquet_files(folder):
    return sorted(folder.rglob("*.parquet"))


def test_failed_run_publishes_no_partial_audit_and_rerun_skips_completed_audits(
    spark, small_dir, tmp_path, monkeypatch
):
    original_write = findings_sink.write_counted

    def failing_write(df, folder, name):
        if name == "sla_breach":
            raise RuntimeError("stopped on purpose")
        return original_write(df, folder, name)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(findings_sink, "write_counted", failing_write)
        jobs.run_all_audits(spark, small_dir, tmp_path)
    assert sorted(path.name for path in tmp_path.glob("[!_]*")) == ["sms", "status"]

    committed_files = list_parquet_files(tmp_path / "status")
    summary_rows = collect_dicts(jobs.run_all_audits(spark, small_dir, tmp_path))
    assert list_parquet_files(tmp_path / "status") == committed_files
    assert_same_rows(summary_rows, run_sql_spec(small_dir, "run_all_audits"))
    for row in summary_rows:
        published_df = spark.read.parquet(str(tmp_path / row["audit"] / row["finding"]))
        assert published_df.count() == row["finding_rows"]


def test_runs_selected_audits_and_rejects_changed_rules_or_unknown_audit(
    spark, empty_dir, tmp_path
):
    summary_df = control_run.run_all_audits(spark, empty_dir, tmp_path, audits=["sms"])
    assert collect_sorted_tuples(summary_df) == [
        ("sms", "missing_case", 0, True),
        ("sms", "missing_sms", 0, True),
    ]
    with pytest.raises(FileExistsError):
        control_run.run_all_audits(spark, empty_dir, tmp_path, Rules(default_year=2024))
    with pytest.raises(ValueError, match="choose audits"):
        control_run.run_all_audits(spark, empty_dir, tmp_path, audits=["fax"])


def test_validates_required_columns_before_writing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    pq.write_table(
        build_arrow_table(CALLS, []).drop_columns("failed"),
        f"{data_dir}/{CALLS}.parquet",
    )
    with pytest.raises(
        MissingColumnsError, match="call_attempts lacks required columns: failed"
    ):
        jobs.run_all_audits(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def make_three_day_exports():
    tables = generate_edge_case_exports(seed=3)
    for table, rows in tables.items():
        days = DAYS[:2] if table == CALLS else DAYS
        for i, row in enumerate(rows):
            time_of_day = ["00:00", "02:30", "12:00", "12:00", "23:59:59.999999"][i % 5]
            row["exported_at"] = at(f"{days[i % len(days)]} {time_of_day}")
    return tables


def expected_daily_summaries(data_dir):
    return [
        {"export_date": day, **row}
        for day in DAYS
        for row in run_sql_spec(
            data_dir, "summarize_findings", f"exported_at::DATE = '{day}'"
        )
    ]


def test_backfill_resumes_after_failure_and_overwrites_selected_partitions(
    spark, tmp_path
):
    tables = make_three_day_exports()
    output_dir = tmp_path / "out"
    data_dir = write_tables(tmp_path / "in", **tables)
    with stopped_at("daily_counts"):
        backfill.backfill_daily_audits(spark, data_dir, output_dir, days_per_pass=2)
    first_partition_dir = output_dir / "sla_breach" / f"export_date={DAYS[0]}"
    committed_files = list_parquet_files(first_partition_dir)
    daily_counts = collect_dicts(
        backfill.backfill_daily_audits(spark, data_dir, output_dir)
    )
    assert_same_rows(daily_counts, expected_daily_summaries(data_dir))

    tables[BLOCKS] = [
        row for row in tables[BLOCKS] if row["exported_at"].date() != DAYS[1]
    ]
    corrected_dir = write_tables(tmp_path / "corrected", **tables)
    single_day_kwargs = {"first_day": DAYS[1], "last_day": str(DAYS[1]), "redo": True}
    assert (
        backfill.backfill_daily_audits(
            spark, corrected_dir, output_dir, **single_day_kwargs
        ).count()
        == 10
    )

    daily_counts = collect_dicts(
        backfill.backfill_daily_audits(spark, corrected_dir, output_dir)
    )
    assert_same_rows(daily_counts, expected_daily_summaries(corrected_dir))
    assert (
        committed_files and list_parquet_files(first_partition_dir) == committed_files
    )
    for finding in {row["finding"] for row in daily_counts}:
        written_counts_df = (
            spark.read.parquet(str(output_dir / finding)).groupBy("export_date").count()
        )
        nonzero_counts = [
            row
            for row in daily_counts
            if row["finding"] == finding and row["finding_rows"]
        ]
        assert dict(written_counts_df.collect()) == {
            row["export_date"]: row["finding_rows"] for row in nonzero_counts
        }
