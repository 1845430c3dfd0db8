"""Tests for incremental tables under interruptions, replays and different batch boundaries."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from afterdesk import jobs
from afterdesk.audits.calls import BLOCK_FINDINGS
from afterdesk.plans.incremental.blocks import CurrentBlocks
from afterdesk.plans.incremental.cards import LatestCardStatus
from afterdesk.plans.incremental.register import FindingRegister
from afterdesk.plans.incremental.verdicts import VerdictHistory
from afterdesk.schemas import BLOCKS, CASES, CHANGES
from afterdesk.sources.ledger import get_pending_batches
from afterdesk.sources.tables import read_table
from tests.support.faults import stopped_at
from tests.support.tables import (
    assert_same_rows,
    at,
    collect_dicts,
    run_sql_spec,
    collect_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    ("name", "last_write"),
    [
        ("upsert_latest_card_status", "latest_card_status"),
        ("upsert_current_blocks", "current_blocks"),
        ("merge_case_verdict_history", "verdict_history"),
        ("merge_finding_register", "finding_register"),
        ("refresh_daily_sla", "delays"),
    ],
)
def test_interrupted_job_resumes_and_rerun_is_noop(
    spark, odd_dir, tmp_path, name, last_write
):
    job = getattr(jobs, name)
    with stopped_at(last_write):
        job(spark, odd_dir, tmp_path)
    (success_marker,) = (tmp_path / last_write).rglob("_SUCCESS")
    committed_files = sorted(success_marker.parent.iterdir())

    assert_same_rows(
        collect_dicts(job(spark, odd_dir, tmp_path)), run_sql_spec(odd_dir, name)
    )
    assert sorted(success_marker.parent.iterdir()) == committed_files
    paths_before_rerun = sorted(tmp_path.rglob("*"))
    assert_same_rows(
        collect_dicts(job(spark, odd_dir, tmp_path)), run_sql_spec(odd_dir, name)
    )
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun


@pytest.mark.parametrize(
    ("job", "store", "last_write", "table", "key"),
    [
        (
            jobs.upsert_current_blocks,
            CurrentBlocks,
            "current_blocks",
            BLOCKS,
            "operation_id",
        ),
        (
            jobs.merge_case_verdict_history,
            VerdictHistory,
            "verdict_history",
            CASES,
            "txn_id",
        ),
    ],
)
def test_restart_does_not_duplicate_quarantined_rows(
    spark, odd_dir, folder, job, store, last_write, table, key
):
    with stopped_at(last_write, batch=1):
        job(spark, odd_dir, folder.path, batches=2)
    job(spark, odd_dir, folder.path, batches=1)
    key_is_null = F.col(key).isNull()
    quarantined = store(folder).quarantine.read().where(key_is_null)
    assert (
        quarantined.count()
        == read_table(spark, odd_dir, table).where(key_is_null).count()
    )


def test_each_export_belongs_to_exactly_one_batch(spark, odd_dir):
    blocks = read_table(spark, odd_dir, BLOCKS)
    batches = get_pending_batches({BLOCKS: blocks}, [], 7)
    export_counts = [
        collect_sorted_tuples(b.take(BLOCKS, blocks).groupBy("exported_at").count())
        for b in batches
    ]
    assert sum(export_counts, []) == collect_sorted_tuples(
        blocks.groupBy("exported_at").count()
    )
    assert get_pending_batches({BLOCKS: blocks}, batches, 7) == []


def make_out_of_order_batches(df):
    older, newer = (
        batch.take("any", df) for batch in get_pending_batches({"any": df}, [], 2)
    )
    return enumerate([newer, older, newer])


def test_merge_changes_handles_out_of_order_and_replayed_batches(
    spark, odd_dir, folder
):
    cards = LatestCardStatus(folder)
    for batch in make_out_of_order_batches(read_table(spark, odd_dir, CHANGES)):
        cards.merge_changes(*batch)
    assert_same_rows(
        collect_dicts(cards.read()), run_sql_spec(odd_dir, "upsert_latest_card_status")
    )


def test_merge_blocks_handles_out_of_order_and_replayed_batches(spark, odd_dir, folder):
    current = CurrentBlocks(folder)
    blocks = read_table(spark, odd_dir, BLOCKS)
    for batch in make_out_of_order_batches(blocks):
        current.merge_blocks(*batch)
    assert_same_rows(
        collect_dicts(current.table.read()),
        run_sql_spec(odd_dir, "upsert_current_blocks"),
    )
    null_id_df = blocks.where(F.col("operation_id").isNull())
    assert_same_rows(
        collect_dicts(current.quarantine.read(before=2)), collect_dicts(null_id_df)
    )


def test_cases_with_null_id_or_conflicting_verdicts_are_quarantined(
    spark, tmp_path, folder
):
    cases = [
        {"txn_id": 1, "fraud_flag": "ДА"},
        {"txn_id": 1},
        {"txn_id": 2},
        {"txn_id": 2},
        {},
    ]
    data_dir = write_tables(tmp_path, crm_cases=cases)
    history = jobs.merge_case_verdict_history(spark, data_dir, folder.path)
    assert collect_sorted_tuples(history, "txn_id", "version", "valid_to") == [
        (2, 1, None)
    ]
    assert collect_sorted_tuples(
        VerdictHistory(folder).quarantine.read(), "txn_id"
    ) == [(None,), (1,), (1,)]


def test_finding_is_resolved_and_can_reopen(spark, folder):
    register = FindingRegister(folder)
    run_dates = [date(2023, m, 1) for m in (1, 2, 4, 5)]
    states = []
    for run_date, reported in zip(run_dates, [[("op",)], [], [], [("op",)]]):
        ids = spark.createDataFrame(reported, "operation_id string")
        register.merge_run(run_date, dict.fromkeys(BLOCK_FINDINGS, ids))
        entries = register.table.read()
        states += set(
            collect_sorted_tuples(
                entries, "first_run", "last_run", "state", "resolved_run"
            )
        )
    assert states == [
        (run_dates[0], run_dates[0], "open", None),
        (run_dates[0], run_dates[0], "resolved", run_dates[1]),
        (run_dates[0], run_dates[0], "resolved", run_dates[1]),
        (run_dates[0], run_dates[3], "open", None),
    ]


def test_late_export_overwrites_only_affected_partitions(spark, tmp_path):
    def make_block(day, handled, exported):
        times = {"blocked_at": at(f"{day} 10:00"), "handled_at": at(f"{day} {handled}")}
        return {**times, "exported_at": at(exported)}

    initial_rows = [
        make_block("2023-03-01", "10:10", "2023-03-03"),
        make_block("2023-03-02", "10:20", "2023-03-03"),
    ]
    late_row = make_block("2023-03-01", "11:00", "2023-03-20")
    output_dir = tmp_path / "out"
    jobs.refresh_daily_sla(
        spark, write_tables(tmp_path / "a", blocked_operations=initial_rows), output_dir
    )
    unaffected_partition = output_dir / "daily_sla" / "block_date=2023-03-02"
    files = sorted(unaffected_partition.iterdir())
    updated_dir = write_tables(
        tmp_path / "b", blocked_operations=[*initial_rows, late_row]
    )
    table = jobs.refresh_daily_sla(spark, updated_dir, output_dir)
    assert collect_sorted_tuples(table, "blocks", "breaches", "median_seconds") == [
        (1, 0, 1200),
        (2, 1, 2100),
    ]
    assert sorted(unaffected_partition.iterdir()) == files
