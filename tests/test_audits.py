"""Tests for the status, SMS and call audits. All cards, phones and names are synthetic."""

import json
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from afterdesk import Rules, StatusRule, jobs
from afterdesk.audits import calls, sms, status
from afterdesk.rules import (
    ACTIVE,
    AUTO_LOCKED_CARD,
    BLOCKED,
    FRAUD,
    REASON_NO_CASE,
    REASON_NO_SMS,
    NOT_FRAUD,
    PICK_UP_CARD,
    VALID_CARD,
    WARM_CARD,
)
from afterdesk.schemas import (
    BLOCKS,
    CALLS,
    CASES,
    CHANGES,
    MESSAGES,
    MissingColumnsError,
)
from afterdesk.sources.tables import read_table
from tests.support.tables import at, collect_sorted_tuples, write_tables


def change(pan, time_of_day, new_status, comment=None):
    comment = f"ref {comment:011}" if isinstance(comment, int) else comment
    changed_at = f"05.03.2023 {time_of_day}:00"
    return {
        "pan": pan,
        "changed_at": changed_at,
        "new_status": new_status,
        "comment": comment,
    }


def case(txn_id=None, card_state=BLOCKED, fraud_flag=NOT_FRAUD, **overrides):
    return {
        "txn_id": txn_id,
        "card_state": card_state,
        "fraud_flag": fraud_flag,
        **overrides,
    }


def block(
    scenario_id, fraud_status, handled="10:10", closed=None, promise=None, **overrides
):
    return {
        "operation_id": f"{scenario_id:02}",
        "phone": f"70005550{scenario_id:03}",
        "agent": "A",
        "fraud_status": fraud_status,
        "blocked_at": at("10:00"),
        "handled_at": handled and at(handled),
        "closed_at": closed and at(closed),
        "comment": promise and f"Перезвонить {promise}",
        **overrides,
    }


def call(scenario_id, start_time, agent="101 A", prefix="8", **overrides):
    phone = f"{prefix}0005550{scenario_id:03}"
    return {"phone": phone, "agent": agent, "started_at": at(start_time), **overrides}


@pytest.fixture(scope="module")
def status_dir(tmp_path_factory):
    changes = [
        change("agrees", "10:00", WARM_CARD, 1),
        change("inherits", "10:00", WARM_CARD, 2),
        change("inherits", "10:30", AUTO_LOCKED_CARD),
        change("inherits", "11:00", VALID_CARD),
        change("two steps", "10:00", WARM_CARD, 3),
        change("two steps", "11:00", VALID_CARD),
        change("two steps", "12:00", PICK_UP_CARD),
        change("no case", "10:00", WARM_CARD, 4),
        change("no key", "10:00", WARM_CARD, "номер уточняется"),
        change("letters", "10:00", WARM_CARD, "ref 12ab5678901"),
        change("null flag", "10:00", WARM_CARD, 5),
        change("tie", "10:00", WARM_CARD, 6),
        change("tie", "10:00", VALID_CARD),
        change("tie", "25:00", PICK_UP_CARD),
        change("null status", "10:00", WARM_CARD, 7),
        change("null status", "11:00", None),
        change(None, "10:00", WARM_CARD, 8),
        change("two cases", "10:00", WARM_CARD, 9),
        change("two cases", "11:00", PICK_UP_CARD),
    ]
    cases = [case(1), case(2), case(3, BLOCKED, FRAUD), case(5, BLOCKED, None), case(6)]
    cases += [
        case(7, ACTIVE, FRAUD),
        case(8),
        case(9, BLOCKED, FRAUD),
        case(9),
        case(None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("status"), status_changes=changes, crm_cases=cases
    )


@pytest.fixture(scope="module")
def sms_dir(tmp_path_factory):
    cases = [
        case(phone="+70005550001", masked_pan="000000***1111"),
        case(phone="+70005550001", masked_pan="***2222"),
        *[case(phone="+70005550002", masked_pan="***3333")] * 2,
        case(phone="+70005550003", outcome="Нет телефона"),
        case(card_state=ACTIVE, phone="+70005550004"),
        case(masked_pan="***6666"),
    ]
    messages = [
        {"phone": "80005550001", "text": "Карта *1111 15.03.2024 10:00:00"},
        {"phone": "80005550001", "text": "Карта *1111 05.03 10:00:00"},
        {"phone": "80005550004", "text": "Карта *5555 29.02 10:00:00"},
        {"phone": "80005550009", "text": "Сумма 250 по карте *9999"},
        {"text": "Позвоните в банк"},
    ]
    return write_tables(
        tmp_path_factory.mktemp("sms"), sms_messages=messages, crm_cases=cases
    )


@pytest.fixture(scope="module")
def call_dir(tmp_path_factory):
    scenarios = [
        (block(1, "L", "10:30"), call(1, "11:00")),
        (block(2, "L", "10:30:01"), call(2, "11:00:02", failed=1, cancelled=0)),
        (block(3, "L"), call(3, "10:05", "102 B", failed=0, cancelled=1)),
        (block(4, "L"), call(4, "10:05", prefix="48", failed=1, cancelled=1)),
        (block(5, "L", None), call(5, "10:05", failed=1)),
        (block(6, "H", promise="в 14:30"), call(6, "14:40:59", "102 B")),
        (block(7, "H", promise="в 14:30"), call(7, "14:19:59")),
        (
            block(8, "H", closed="2023-03-06 01:00", promise="в 23:58"),
            call(8, "2023-03-06 00:02"),
        ),
        (block(9, "H", promise="в 09:00"), call(9, "2023-03-06 09:00")),
        (
            block(10, "H", closed="2023-03-07", promise="в 09:00"),
            call(10, "2023-03-06 09:00"),
        ),
        (block(11, "H", promise="завтра"), call(11, "12:00")),
        (block(12, "L"), call(12, "10:00", failed=1, cancelled=1)),
        (block(13, "L", operation_id="12"), call(13, "09:00")),
        (block(14, "L", agent=None), call(14, "10:05", None)),
        (block(15, "L", operation_id=None), call(15, "10:05")),
        (block(16, "L", operation_id=None), call(16, "09:00")),
    ]
    blocks, attempts = zip(*scenarios)
    data_dir = tmp_path_factory.mktemp("calls")
    return write_tables(data_dir, blocked_operations=blocks, call_attempts=attempts)


def group_scenarios_by_finding(findings_df):
    scenario_ids = {}
    for finding, phone in collect_sorted_tuples(findings_df, "finding", "phone"):
        scenario_ids.setdefault(finding, []).append(int(phone[-3:]))
    return scenario_ids


def test_status_audit(spark, status_dir):
    assert collect_sorted_tuples(
        jobs.audit_statuses(spark, status_dir), "finding", "pan", "txn_id"
    ) == [
        ("case_only", None, None),
        ("case_only", None, 3),
        ("case_only", None, 8),
        ("invalid_key", "letters", None),
        ("invalid_key", "no key", None),
        ("invalid_key", "two steps", None),
        ("status_mismatch", "inherits", 2),
        ("status_mismatch", "null flag", 5),
        ("status_mismatch", "two cases", 9),
        ("status_only", "no case", 4),
    ]


def test_status_rules_and_key_width_are_configurable(spark, status_dir):
    rules = Rules(key_width=7, status_rules=(StatusRule(WARM_CARD, ACTIVE),))
    findings = collect_sorted_tuples(
        jobs.audit_statuses(spark, status_dir, rules=rules), "finding", "pan"
    )
    mismatched_pans = [pan for finding, pan in findings if finding == "status_mismatch"]
    assert mismatched_pans == ["agrees", "null flag", "tie"]
    assert ("status_only", "letters") in findings


def test_strict_audit_raises_on_invalid_timestamp(spark, status_dir):
    with pytest.raises(PySparkException, match="unreadable time: 05.03.2023 25:00:00"):
        jobs.audit_statuses(spark, status_dir, rules=Rules(strict_times=True))


def test_sms_audit(spark, sms_dir, tmp_path):
    report_df = jobs.audit_sms(spark, sms_dir, tmp_path)
    assert collect_sorted_tuples(
        report_df, "reason", "phone", "card_digits", "operation_at"
    ) == [
        (REASON_NO_SMS, "0005550002", "3333", None),
        (REASON_NO_SMS, "0005550002", "3333", None),
        (REASON_NO_CASE, "0005550004", "5555", None),
        (REASON_NO_CASE, "0005550009", "250", None),
    ]
    assert json.loads((tmp_path / "sms_summary.json").read_text()) == {
        "all_clear": False,
        "finding_rows": {"missing_sms": 2, "missing_case": 2},
        "sms_count": 5,
        "case_count": 5,
        "counts_match": True,
    }


def test_sms_default_year_and_null_matching_are_configurable(spark, sms_dir):
    rules = Rules(default_year=2024, match_null_keys=False)
    report_df = jobs.audit_sms(spark, sms_dir, rules=rules)
    findings = set(collect_sorted_tuples(report_df, "reason", "phone", "operation_at"))
    assert (REASON_NO_CASE, "0005550004", at("2024-02-29 10:00")) in findings
    assert {(REASON_NO_SMS, None, None), (REASON_NO_CASE, None, None)} <= findings


def test_call_audit(spark, call_dir):
    assert group_scenarios_by_finding(jobs.audit_calls(spark, call_dir)) == {
        "missing_first_call": [2, 3, 4, 5],
        "missing_callback": [7, 8, 9, 11],
        "sla_breach": [2],
        "cancelled_call": [12],
    }


def test_call_thresholds_and_prefixes_are_configurable(spark, call_dir):
    rules = Rules(
        grace_minutes=0, tolerance_minutes=11, sla_minutes=29, ignored_phone_prefix=""
    )
    assert group_scenarios_by_finding(
        jobs.audit_calls(spark, call_dir, rules=rules)
    ) == {
        "missing_first_call": [1, 2, 3, 5],
        "missing_callback": [8, 9, 11],
        "sla_breach": [1, 2],
        "cancelled_call": [4, 12],
    }
    unstripped_df = jobs.missing_first_calls(
        spark, call_dir, replace(rules, agent_prefix_width=0)
    )
    assert unstripped_df.count() == 9


def test_null_join_keys_do_not_match_when_null_matching_is_disabled(spark, call_dir):
    findings_df = jobs.audit_calls(spark, call_dir, rules=Rules(match_null_keys=False))
    assert group_scenarios_by_finding(findings_df)["missing_first_call"] == [
        2,
        3,
        4,
        5,
        14,
        16,
    ]


def test_written_call_findings_keep_all_columns_unless_projected(
    spark, call_dir, tmp_path
):
    jobs.audit_calls(
        spark, call_dir, tmp_path, columns={"sla_breach": ["operation_id", "amount"]}
    )
    written_columns = {
        name: spark.read.parquet(str(tmp_path / name)).columns
        for name in calls.FINDINGS
    }
    assert written_columns["sla_breach"] == ["operation_id", "amount"]
    assert set(written_columns["missing_callback"]) > set(
        read_table(spark, call_dir, BLOCKS).columns
    )
    assert (
        written_columns["cancelled_call"] == read_table(spark, call_dir, CALLS).columns
    )


@pytest.mark.parametrize(
    ("job", "audit", "datasets"),
    [
        (jobs.audit_statuses, "status", status.FINDINGS),
        (jobs.audit_sms, "sms", ["sms_findings"]),
        (jobs.audit_calls, "call", calls.FINDINGS),
    ],
)
def test_rerun_without_findings_overwrites_previous_output(
    spark, odd_dir, empty_dir, tmp_path, job, audit, datasets
):
    (tmp_path / "unrelated.txt").write_text("stays")
    assert job(spark, odd_dir, tmp_path).count() > 0
    assert job(spark, empty_dir, tmp_path).count() == 0
    for name in datasets:
        written_df = spark.read.parquet(str(tmp_path / name))
        assert written_df.columns and written_df.count() == 0
    assert json.loads((tmp_path / f"{audit}_summary.json").read_text())["all_clear"]
    assert (tmp_path / "unrelated.txt").exists()


@pytest.mark.parametrize(
    ("audit", "tables", "column"),
    [
        (status.audit, (CHANGES, CASES), "src_order"),
        (sms.audit, (MESSAGES, CASES), "masked_pan"),
        (calls.audit, (BLOCKS, CALLS), "cancelled"),
    ],
)
def test_missing_columns_error_includes_column_name(
    spark, empty_dir, audit, tables, column
):
    with pytest.raises(MissingColumnsError, match=column):
        audit(*[read_table(spark, empty_dir, table).drop(column) for table in tables])


def test_additional_calls_never_add_missing_call_findings(spark, odd_dir):
    blocks_df = read_table(spark, odd_dir, BLOCKS)
    attempts_df = read_table(spark, odd_dir, CALLS)
    full_findings = calls.audit(blocks_df.repartition(5), attempts_df.repartition(7))
    subset_findings = calls.audit(blocks_df, attempts_df.where("failed = 0"))
    for name in ("missing_first_call", "missing_callback"):
        assert Counter(collect_sorted_tuples(full_findings[name])) < Counter(
            collect_sorted_tuples(subset_findings[name])
        )


def test_every_audited_card_is_matched_unmatched_or_quarantined(spark, odd_dir):
    outcome_dfs = [
        jobs.match_status_to_cases(spark, odd_dir).select("pan").distinct(),
        jobs.statuses_without_case(spark, odd_dir),
        jobs.quarantine_invalid_keys(spark, odd_dir),
    ]
    audited_pans = set(
        collect_sorted_tuples(jobs.derive_txn_id(spark, odd_dir), "pan")
    ) - {(None,)}
    assert Counter(
        pan for df in outcome_dfs for pan in collect_sorted_tuples(df, "pan")
    ) == Counter(audited_pans)
