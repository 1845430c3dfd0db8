"""Test streaming monitors with incremental deliveries, restarts and out-of-order inputs."""

from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from afterdesk import jobs
from afterdesk.rules import (
    ACTIVE,
    BLOCKED,
    REASON_NO_CASE,
    REASON_NO_SMS,
    NOT_FRAUD,
    VALID_CARD,
    WARM_CARD,
)
from afterdesk.session import apply_defaults
from afterdesk.sinks.stored import AppendTable
from afterdesk.streaming.callbacks import OpenCallbackMonitor
from afterdesk.streaming.cancellations import CancelledCallMonitor
from afterdesk.streaming.first_calls import FirstCallMonitor
from afterdesk.streaming.messages import MissingSmsMonitor
from afterdesk.streaming.redials import RedialMonitor
from afterdesk.streaming.sla import SlaMonitor
from afterdesk.streaming.statuses import StatusMismatchMonitor
from afterdesk.streaming.uploads import UploadLoader
from tests.support.faults import stopped_at
from tests.support.sessions import count_rows_read
from tests.support.tables import (
    build_arrow_table,
    assert_same_rows,
    at,
    collect_dicts,
    run_sql_spec,
    collect_sorted_tuples,
)


def deliver_exports(monitor, exported_at="2023-03-06", **tables):
    """Write one export per table to the inbox, process them, and return the monitor's result."""
    for table, rows in tables.items():
        table_dir = Path(monitor.inbox.path, table)
        table_dir.mkdir(parents=True, exist_ok=True)
        export_rows = [{"exported_at": at(exported_at), **row} for row in rows]
        pq.write_table(
            build_arrow_table(table, export_rows), table_dir / f"{uuid4()}.parquet"
        )
    monitor.catch_up()
    return monitor.result()


def call(phone, time, **overrides):
    return {
        "phone": phone,
        "agent": "101 A",
        "started_at": time and at(time),
        **overrides,
    }


@pytest.mark.parametrize(
    ("name", "write"),
    [
        ("stream_status_mismatches", "status_mismatches"),
        ("stream_missing_sms", "open_phones"),
        ("stream_missing_sms", "_incoming/sms_messages"),
        ("stream_missing_first_calls", "alerts"),
        ("stream_open_callbacks", "open_callbacks"),
        ("stream_sla_alerts", "breaches_without_id"),
        ("stream_cancelled_call_windows", "windows"),
        ("stream_redial_sessions", "sessions"),
        ("stream_redial_sessions", "_incoming/call_attempts"),
    ],
)
def test_restart_with_different_batch_boundaries_matches_sql_spec(
    crowded_spark, odd_dir, tmp_path, name, write
):
    job = getattr(jobs, name)
    with stopped_at(write):
        job(crowded_spark, odd_dir, tmp_path, deliveries=2)
    assert_same_rows(
        collect_dicts(job(crowded_spark, odd_dir, tmp_path)),
        run_sql_spec(odd_dir, name),
    )


def test_status_mismatch_is_reported_updated_and_cleared(folder):
    def make_status_change(src_order, time, status):
        ordering_fields = {
            "src_order": src_order,
            "changed_at": f"05.03.2023 {time}:00",
        }
        return {"pan": "card", "new_status": status, "comment": "7", **ordering_fields}

    monitor = StatusMismatchMonitor(folder / "inbox", folder)
    active_case = {"txn_id": 7, "card_state": ACTIVE}
    assert deliver_exports(monitor, crm_cases=[active_case]).count() == 0
    mismatches_df = deliver_exports(
        monitor, status_changes=[make_status_change(1, "10:00", WARM_CARD)]
    )
    assert collect_sorted_tuples(mismatches_df, "pan", "cases", "breaking_cases") == [
        ("card", 1, 1)
    ]
    assert collect_sorted_tuples(
        deliver_exports(monitor, crm_cases=[active_case]), "cases", "breaking_cases"
    ) == [(2, 2)]
    assert (
        deliver_exports(
            monitor, status_changes=[make_status_change(2, "11:00", VALID_CARD)]
        ).count()
        == 0
    )


def test_unmatched_phone_is_cleared_when_matching_record_arrives(folder):
    monitor = MissingSmsMonitor(folder / "inbox", folder)
    case_requiring_sms = {"card_state": BLOCKED, "fraud_flag": NOT_FRAUD}
    unmatched_df = deliver_exports(
        monitor, crm_cases=[{**case_requiring_sms, "phone": "1"}], sms_messages=[{}, {}]
    )
    assert collect_sorted_tuples(unmatched_df.drop("open_since")) == [
        (None, REASON_NO_CASE, 2),
        ("1", REASON_NO_SMS, 1),
    ]
    assert deliver_exports(
        monitor,
        "2024-01-01",
        crm_cases=[case_requiring_sms],
        sms_messages=[{"phone": "1"}],
    ).isEmpty()


def test_first_call_alert_waits_for_allowed_lateness(folder):
    def make_block(phone, day="2023-03-05"):
        timestamps = {
            "blocked_at": at(f"{day} 10:00"),
            "handled_at": at(f"{day} 10:30"),
        }
        return {
            "operation_id": "op",
            "phone": phone,
            "agent": "A",
            "fraud_status": "L",
            **timestamps,
        }

    monitor = FirstCallMonitor(folder / "inbox", folder, lateness_hours=48)
    blocks = [
        make_block("called late"),
        *[make_block("uncalled")] * 2,
        make_block("old", "2023-01-01"),
    ]
    assert deliver_exports(
        monitor, blocked_operations=blocks, call_attempts=[call("x", None)]
    ).isEmpty()
    assert deliver_exports(
        monitor, "2023-03-07 11:00", call_attempts=[call("y", "12:00")]
    ).isEmpty()
    alerts_df = deliver_exports(
        monitor,
        "2023-03-07 11:00:01",
        blocked_operations=[make_block("recent", "2023-03-07")],
        call_attempts=[
            call("called late", "11:00", exported_at=at("2023-03-07 11:00")),
            call("uncalled", "11:00"),
        ],
    )
    assert collect_sorted_tuples(alerts_df, "phone") == [("uncalled",)]
    assert collect_sorted_tuples(monitor.blocks_set_aside.read(), "phone") == [("old",)]
    assert collect_sorted_tuples(monitor.calls_set_aside.read(), "phone") == [
        ("uncalled",),
        ("x",),
    ]
    assert collect_sorted_tuples(monitor.finish(), "phone") == [
        ("recent",),
        ("uncalled",),
    ]
    assert (
        deliver_exports(monitor, "2023-04-01", call_attempts=[call("z", None)]).count()
        == 2
    )


def duty(operation_id, phone, **overrides):
    base_fields = {
        "operation_id": operation_id,
        "phone": phone,
        "agent": "A",
        "fraud_status": "L",
    }
    return {
        **base_fields,
        "blocked_at": at("10:00"),
        "handled_at": at("10:30"),
        **overrides,
    }


def test_first_call_monitor_reads_calls_once_without_rescanning_history(spark, folder):
    monitor = FirstCallMonitor(folder / "inbox", folder)
    old_calls = [call(f"7{number}", "2023-01-01") for number in range(1000)]
    long_pending_block = duty("long wait", "1", blocked_at=at("2023-01-01"))
    january_exports = {
        "blocked_operations": [long_pending_block],
        "call_attempts": old_calls,
    }
    march_exports = {
        "blocked_operations": [duty("new", "70")],
        "call_attempts": [call("1", "09:00")],
    }
    assert (
        1000
        <= count_rows_read(
            spark, lambda: deliver_exports(monitor, "2023-01-02", **january_exports)
        )
        < 1100
    )
    assert (
        count_rows_read(spark, lambda: deliver_exports(monitor, **march_exports)) < 100
    )
    assert collect_sorted_tuples(monitor.finish(), "operation_id") == [("new",)]


@pytest.mark.parametrize("stored_with_day", [True, False])
def test_first_call_matches_block_that_arrives_later(spark, folder, stored_with_day):
    monitor = FirstCallMonitor(folder / "inbox", folder)
    attempts = [
        call("1", "10:00"),
        call(None, "11:00", agent=None),
        call("", "09:59:59"),
    ]
    if not stored_with_day:
        schema = "phone string, agent string, started_at timestamp_ntz"
        rows = [
            (row["phone"], row["agent"] and "A", row["started_at"]) for row in attempts
        ]
        AppendTable(monitor.calls.folder, schema).append(
            0, spark.createDataFrame(rows, schema)
        )
    deliver_exports(monitor, call_attempts=attempts)

    restarted_monitor = FirstCallMonitor(folder / "inbox", folder)
    matched_blocks = [duty("op", "1"), duty("op", None, agent=None)]
    unmatched_blocks = [duty("op", ""), duty(None, None), duty(None, None)]
    deliver_exports(
        restarted_monitor,
        "2023-03-12",
        blocked_operations=matched_blocks + unmatched_blocks,
    )
    assert collect_sorted_tuples(
        restarted_monitor.finish(), "operation_id", "phone"
    ) == [(None, None), ("op", "")]


def test_callback_matches_promise_regardless_of_arrival_order(folder):
    def make_callback_promise(phone):
        key_fields = {"operation_id": phone, "phone": phone}
        return {
            **key_fields,
            "handled_at": at("10:00"),
            "comment": "Перезвонить в 14:30",
        }

    monitor = OpenCallbackMonitor(folder / "inbox", folder)
    assert deliver_exports(monitor, call_attempts=[call("before", "14:30")]).isEmpty()
    open_callbacks_df = deliver_exports(
        monitor,
        blocked_operations=map(make_callback_promise, ["before", "after", "never"]),
    )
    assert collect_sorted_tuples(open_callbacks_df, "operation_id", "promise_rows") == [
        ("after", 1),
        ("never", 1),
    ]
    duplicate_promises = map(make_callback_promise, ["before", "after", "never"])
    open_callbacks_df = deliver_exports(
        monitor,
        blocked_operations=duplicate_promises,
        call_attempts=[call("after", "14:40")],
    )
    assert collect_sorted_tuples(open_callbacks_df, "operation_id", "promise_rows") == [
        ("never", 2)
    ]


def test_sla_alert_is_never_duplicated_or_updated(folder):
    def make_breach(operation_id, handled_time):
        return {
            "operation_id": operation_id,
            "blocked_at": at("10:00"),
            "handled_at": at(handled_time),
        }

    monitor = SlaMonitor(folder / "inbox", folder)
    deliver_exports(
        monitor,
        blocked_operations=[make_breach("op", "11:00"), make_breach(None, "11:00")],
    )
    alerts_df = deliver_exports(
        monitor, "2024-01-01", blocked_operations=[make_breach("op", "12:00")]
    )
    assert collect_sorted_tuples(alerts_df) == [("op", at("2023-03-06"), 3600)]
    assert monitor.without_id.read().count() == 1


def test_future_dated_call_does_not_make_other_calls_late(folder):
    monitor = CancelledCallMonitor(folder / "inbox", folder, lateness_hours=24)
    cancelled_flags = {"failed": 1, "cancelled": 1}
    first_batch = [
        call("1", "2099-01-01", **cancelled_flags),
        call("1", "00:10", **cancelled_flags),
    ]
    deliver_exports(monitor, call_attempts=first_batch)
    boundary_call = call("2", "00:00", failed=1)
    late_call = call("3", "2023-03-04 23:59:59", **cancelled_flags)
    windows_df = deliver_exports(
        monitor, call_attempts=[*first_batch, boundary_call, late_call]
    )
    assert collect_sorted_tuples(windows_df.drop("agent")) == [
        (at("2023-03-04 23:30"), 2, 2, 1),
        (at("00:00"), 2, 2, 1),
        (at("2098-12-31 23:30"), 1, 1, 1),
        (at("2099-01-01"), 1, 1, 1),
    ]
    assert collect_sorted_tuples(monitor.set_aside.read(), "phone") == [("3",)]


def test_window_state_store_is_checkpointed_once_per_delivery_and_closed(spark, folder):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf())
    )
    existing_state_stores = set(local_dir.glob("StateStoreId*"))
    original_conf = apply_defaults(spark).conf.getAll
    monitor = CancelledCallMonitor(folder / "inbox", folder, lateness_hours=24)
    days = ["2023-03-01", "2023-03-10", "2023-03-20"]
    for day in days:
        deliver_exports(monitor, day, call_attempts=[call(None, day), call("1", None)])

    checkpoint_dir = Path(folder.path, "_checkpoints", "aggregation")
    assert len(list(checkpoint_dir.glob("commits/[0-9]*"))) == len(days)
    assert (checkpoint_dir / f"state/0/0/{len(days)}.zip").exists()
    assert set(local_dir.glob("StateStoreId*")) <= existing_state_stores
    assert spark.conf.getAll == original_conf
    state_df = (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(str(checkpoint_dir))
    )
    assert collect_sorted_tuples(state_df, "key.started_at") == [
        (at(day),) for day in days[1:]
    ]


def test_calls_are_read_once_for_ingestion_and_once_for_aggregation(spark, folder):
    monitor = CancelledCallMonitor(folder / "inbox", folder)
    null_phone_call = call(None, "10:10", failed=1, cancelled=1)
    edge_cases = [
        null_phone_call,
        null_phone_call,
        null_phone_call | {"agent": None},
        null_phone_call | {"started_at": None},
    ]
    attempts = [*edge_cases, *(call(f"7{number}", "10:10") for number in range(1000))]
    rows_read = count_rows_read(
        spark, lambda: deliver_exports(monitor, call_attempts=attempts)
    )
    assert len(attempts) <= rows_read < 2.1 * len(attempts)
    assert collect_sorted_tuples(monitor.result()) == [
        ("A", at(t), 1001, 1, 1) for t in ("09:30", "10:00")
    ]
    assert collect_sorted_tuples(monitor.set_aside.read(), "started_at") == [(None,)]


def test_window_aggregation_resumes_from_two_source_checkpoint(folder):
    cancelled_call = call("1", "10:10", failed=1, cancelled=1)
    original_monitor = CancelledCallMonitor(folder / "inbox", folder)
    original_monitor._sources_in_checkpoint = lambda: 2
    deliver_exports(original_monitor, call_attempts=[cancelled_call])

    restarted_monitor = CancelledCallMonitor(folder / "inbox", folder)
    assert restarted_monitor._sources_in_checkpoint() == 2
    windows_df = deliver_exports(
        restarted_monitor, call_attempts=[cancelled_call, call("2", "10:10")]
    )
    assert collect_sorted_tuples(windows_df, "calls", "cancelled_calls") == [
        (2, 1),
        (2, 1),
    ]


def test_late_call_merges_two_sessions(folder):
    monitor = RedialMonitor(folder / "inbox", folder)
    separate_session_calls = [
        call("1", "10:00", failed=1, cancelled=1),
        call("1", "10:30", failed=1),
    ]
    assert deliver_exports(monitor, call_attempts=separate_session_calls).count() == 2
    sessions_df = deliver_exports(
        monitor, "2024-01-01", call_attempts=[call("1", "10:15", failed=0)]
    )
    assert collect_sorted_tuples(sessions_df) == [
        ("1", at("10:00"), at("10:30"), 3, 1, True)
    ]


def test_uploads_are_loaded_exactly_once_across_restart(spark, sample_dir, folder):
    with stopped_at("call_attempts"):
        jobs.stream_export_inbox(spark, sample_dir, folder.path)
    ledger_df = jobs.stream_export_inbox(spark, sample_dir, folder.path)
    totals_by_kind = {row.kind: row for row in ledger_df.collect()}

    loader = UploadLoader(folder / "inbox", folder)
    manifest = collect_dicts(jobs.validate_export_files(spark, sample_dir))
    assert set(totals_by_kind) == {file["kind"] for file in manifest}
    for kind, totals in totals_by_kind.items():
        files = [file for file in manifest if file["kind"] == kind]
        usable_files = [file for file in files if file["usable"]]
        unique_file_row_counts = [
            file["data_rows"] for file in usable_files if file["copy_of"] is None
        ]
        assert (totals.files, totals.rejected) == (
            len(files),
            len(files) - len(usable_files),
        )
        assert (totals.loaded, totals.copies) == (
            len(unique_file_row_counts),
            len(usable_files) - len(unique_file_row_counts),
        )
        assert (
            totals.data_rows
            == sum(unique_file_row_counts)
            == loader.loaded[kind].read().count()
        )
    rejected_ids = sorted((file["file_id"],) for file in manifest if not file["usable"])
    assert collect_sorted_tuples(loader.quarantine.read(), "file_id") == rejected_ids
