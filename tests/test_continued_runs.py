"""Jobs rerun on existing output must match a full recompute or raise a clear error."""

from datetime import date
from itertools import count

import pytest
from pyspark.sql import functions as F

from afterdesk import Rules, jobs
from afterdesk.plans.incremental.cards import LatestCardStatus
from afterdesk.rules import BLOCKED, REASON_NO_SMS, NOT_FRAUD
from afterdesk.sources.ledger import VERIFY_SETTING, ExportConflictError
from tests.support.files import build_export_file
from tests.support.sessions import sum_stage_metric
from tests.support.tables import at, collect_sorted_tuples, write_tables

OLDER = {"exported_at": at("2023-03-06")}
NEWER = {"exported_at": at("2023-03-10")}
SLOW_BLOCK_ROW = {
    "operation_id": "slow",
    "blocked_at": at("10:00"),
    "handled_at": at("11:00"),
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that overwrites the input tables and runs a job, reusing the same paths."""

    def run_job(job, rules=None, **tables):
        job_kwargs = {"rules": rules} if rules else {}
        return job(
            spark,
            write_tables(tmp_path / "in", **tables),
            tmp_path / "out",
            **job_kwargs,
        )

    return run_job


def test_upsert_merges_late_arriving_block_export(run):
    newer_rows = [{"operation_id": "a", **NEWER}]
    older_rows = [{"operation_id": "a", **OLDER}, {"operation_id": "b", **OLDER}]
    run(jobs.upsert_current_blocks, blocked_operations=newer_rows)
    current_df = run(
        jobs.upsert_current_blocks, blocked_operations=newer_rows + older_rows
    )
    assert collect_sorted_tuples(
        current_df, "operation_id", "exported_at", "first_exported_at"
    ) == [
        ("a", at("2023-03-10"), at("2023-03-06")),
        ("b", at("2023-03-06"), at("2023-03-06")),
    ]
    with pytest.raises(ExportConflictError, match="had 2 rows and now has 4"):
        run(jobs.upsert_current_blocks, blocked_operations=newer_rows + older_rows * 2)


def test_checksums_detect_export_modified_in_place(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(VERIFY_SETTING, "true")

    def upsert(*operation_ids):
        blocks = [{"operation_id": operation_id} for operation_id in operation_ids]
        data_dir = write_tables(tmp_path / "in", blocked_operations=blocks)
        return jobs.upsert_current_blocks(session, data_dir, tmp_path / "out")

    upsert("a", "b")
    assert collect_sorted_tuples(upsert("b", "a"), "operation_id") == [("a",), ("b",)]
    with pytest.raises(ExportConflictError, match="other values"):
        upsert("a", "c")


def test_late_sms_with_same_export_timestamp_matches_case(run):
    cases = [{"card_state": BLOCKED, "fraud_flag": NOT_FRAUD, "phone": "1"}]
    assert collect_sorted_tuples(
        run(jobs.stream_missing_sms, crm_cases=cases), "reason"
    ) == [(REASON_NO_SMS,)]
    assert run(
        jobs.stream_missing_sms, crm_cases=cases, sms_messages=[{"phone": "1"}]
    ).isEmpty()


def test_loads_late_upload_with_lower_id_and_same_export_timestamp(run):
    first_upload, late_upload, duplicate_upload = (
        {
            "file_id": file_id,
            "kind": "sms",
            "content": build_export_file("sms", [{"text": text}]),
        }
        for file_id, text in [(5, "a"), (3, "b"), (1, "a")]
    )
    run(jobs.stream_export_inbox, export_files=[first_upload])
    ledger_df = run(
        jobs.stream_export_inbox,
        export_files=[first_upload, late_upload, duplicate_upload],
    )
    assert collect_sorted_tuples(ledger_df) == [("sms", 3, 0, 2, 1, 2)]


@pytest.mark.parametrize(
    "job", [jobs.merge_case_verdict_history, jobs.stream_sla_alerts]
)
def test_order_dependent_jobs_reject_out_of_order_export(run, job):
    run(job, crm_cases=[NEWER], blocked_operations=[NEWER])
    with pytest.raises(ExportConflictError, match="2023-03-06 00:00:00 is older"):
        run(job, crm_cases=[OLDER, NEWER], blocked_operations=[OLDER, NEWER])


def test_control_run_rejects_input_with_new_rows(spark, tmp_path):
    jobs.run_all_audits(spark, write_tables(tmp_path), tmp_path / "out", audits=["sms"])
    updated_dir = write_tables(tmp_path, sms_messages=[{"phone": "1"}])
    with pytest.raises(FileExistsError, match="other inputs"):
        jobs.run_all_audits(spark, updated_dir, tmp_path / "out", audits=["sms"])


def test_rule_change_recomputes_backfill_but_fails_sla_refresh(run):
    blocks = [{**SLOW_BLOCK_ROW, "handled_at": at("10:20")}]
    stricter_rules = Rules(sla_minutes=10)
    for rules, expected in [(Rules(), []), (stricter_rules, [("sla_breach", 1)])]:
        counts_df = run(jobs.backfill_daily_audits, rules, blocked_operations=blocks)
        assert (
            collect_sorted_tuples(
                counts_df.where("finding_rows > 0"), "finding", "finding_rows"
            )
            == expected
        )
    run(jobs.refresh_daily_sla, blocked_operations=blocks)
    with pytest.raises(FileExistsError, match="other settings"):
        run(jobs.refresh_daily_sla, stricter_rules, blocked_operations=blocks)


def test_rerun_in_same_month_replaces_previous_results(run):
    february = date(2023, 2, 1)
    march = date(2023, 3, 1)
    uncalled_block = {
        **SLOW_BLOCK_ROW,
        "handled_at": at("10:10"),
        "fraud_status": "L",
        "phone": "1",
        "agent": "A",
    }
    blocks = [
        {**uncalled_block, "operation_id": "old", "exported_at": at("2023-02-28")},
        {**uncalled_block, "operation_id": "new", **OLDER},
    ]
    register_df = run(jobs.merge_finding_register, blocked_operations=blocks)
    assert collect_sorted_tuples(register_df, "operation_id", "state") == [
        ("new", "open"),
        ("old", "open"),
    ]
    call = {"phone": "1", "agent": "101 A", "started_at": at("10:05"), **NEWER}
    blocks.append({**SLOW_BLOCK_ROW, **NEWER})
    register_df = run(
        jobs.merge_finding_register, blocked_operations=blocks, call_attempts=[call]
    )
    assert collect_sorted_tuples(register_df) == [
        ("missing_first_call", "old", february, february, "resolved", march),
        ("sla_breach", "slow", march, march, "open", None),
    ]


def test_small_batch_shuffle_size_is_independent_of_history_size(crowded_spark, folder):
    card_status = LatestCardStatus(folder)
    batch_ids = count()

    def make_merge_step(start, end):
        string_id = F.col("id").cast("string")
        numeric_id = F.col("id")
        columns = dict.fromkeys(
            ["pan", "changed_at", "new_status", "comment"], string_id
        )
        changes_df = crowded_spark.range(start, end).withColumns(
            {**columns, "src_order": numeric_id}
        )
        return lambda: card_status.merge_changes(next(batch_ids), changes_df)

    steps = [
        make_merge_step(0, 1_000),
        make_merge_step(100, 120),
        make_merge_step(1_000, 10_000),
        make_merge_step(200, 220),
    ]
    _, small_history_shuffle_records, _, large_history_shuffle_records = (
        sum_stage_metric(crowded_spark, "shuffleWriteRecords", step) for step in steps
    )
    assert 0 < small_history_shuffle_records == large_history_shuffle_records <= 5 * 20
