"""Boundary and parameter tests for the detailed checks, with hand-computed expected values."""

from hashlib import sha256

import pytest

from afterdesk import jobs
from afterdesk.rules import BLOCKED, DELIVERED, NOT_FRAUD, QUEUED, REJECTED, WARM_CARD
from tests.support.tables import at, collect_sorted_tuples, write_tables

CALL_REQUIRED_FIELDS = {"card_state": BLOCKED, "fraud_flag": NOT_FRAUD}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(
        job, blocks=(), calls=(), cases=(), messages=(), changes=(), **job_kwargs
    ):
        tables = {
            "blocked_operations": blocks,
            "call_attempts": calls,
            "crm_cases": cases,
        }
        data_dir = write_tables(
            tmp_path, sms_messages=messages, status_changes=changes, **tables
        )
        return job(spark, data_dir, **job_kwargs)

    return run_job


def block(phone, handled="10:10", **others):
    times = {"blocked_at": at("10:00"), "handled_at": handled and at(handled)}
    return {"operation_id": phone, "phone": phone, "agent": "A", **times, **others}


def promise(phone, clock="14:30", **others):
    return block(phone, comment=f"Перезвонить в {clock}", **others)


def make_call_rows(times_by_phone, agent="101 A"):
    return [
        {"phone": phone, "agent": agent, "started_at": at(time)}
        for phone in times_by_phone
        for time in times_by_phone[phone]
    ]


def test_callback_matches_selects_best_call_within_window(run):
    times = {
        "edges": ["14:19:59", "14:20:00", "14:40:59", "14:41:00"],
        "minute": ["14:28:50", "14:28:10", "14:28:10", "14:33:00"],
        "later": ["14:27:00", "14:31:59"],
        "opened": ["14:25:10", "14:25:40", "14:25:30"],
        "closed": ["14:25:00", "14:25:01"],
        "midnight": ["2023-03-06 00:00"],
    }
    blocks = [
        *map(promise, ["edges", "minute", "later"]),
        promise("opened", handled="14:25:30"),
        promise("closed", closed_at=at("14:25")),
        promise("midnight", "23:58"),
    ]
    result = run(jobs.callback_matches, blocks, make_call_rows(times))
    assert collect_sorted_tuples(
        result, "phone", "matching_calls", "call_order", "minutes_off"
    ) == [
        ("closed", 1, 14, 5),
        ("edges", 2, 2, 10),
        ("later", 2, 10, 1),
        ("minute", 4, 6, 2),
        ("opened", 2, 13, 5),
    ]


def test_callback_punctuality_at_boundaries_and_across_midnight(run):
    times = {
        "tie": ["14:20", "14:40"],
        "late": ["14:40:01"],
        "night": ["23:58"],
        "none": ["10:09"],
    }
    blocks = [
        *map(promise, ["tie", "late", "none"]),
        promise("night", "00:02"),
        promise("x", "24:00"),
    ]
    result = run(jobs.callback_punctuality, blocks, make_call_rows(times))
    assert collect_sorted_tuples(result, "phone", "offset_seconds", "on_time") == [
        ("late", 601, False),
        ("night", -240, True),
        ("none", None, False),
        ("tie", -600, True),
    ]


def test_classifies_missing_first_call_reasons(run):
    phones = ["colleague", "late", "too late", "called"]
    blocks = [
        *map(block, phones),
        block("extra", extra_phone="2"),
        block("unhandled", None),
    ]
    same_agent_times = {
        "2": ["10:00"],
        "called": ["10:40"],
        "late": ["2023-03-06 10:40"],
    }
    same_agent_times["too late"] = ["09:59:59", "2023-03-06 10:40:01"]
    calls = make_call_rows(same_agent_times) + make_call_rows(
        {"colleague": ["10:40"]}, "102 B"
    )
    result = run(
        jobs.missing_first_call_reasons,
        [{**b, "fraud_status": "L"} for b in blocks],
        calls,
    )
    assert collect_sorted_tuples(result, "phone", "reason", "evidence_at") == [
        ("colleague", "other_agent", at("10:40")),
        ("extra", "extra_phone", at("10:00")),
        ("late", "late", at("2023-03-06 10:40")),
        ("too late", "no_call", None),
        ("unhandled", "no_window", None),
    ]


def test_each_threshold_is_inclusive(run):
    blocks = [promise("1", fraud_status="L")]
    result = run(
        jobs.call_threshold_sweep,
        blocks,
        make_call_rows({"1": ["10:15:01", "14:45:59"]}),
    )
    assert collect_sorted_tuples(
        result.where("finding_rows = 1"), "finding", "threshold_minutes"
    ) == [
        *[("missing_callback", minutes) for minutes in (0, 5, 10)],
        *[("missing_first_call", minutes) for minutes in (0, 5)],
        *[("sla_breach", minutes) for minutes in (0, 5)],
    ]


def test_sms_window_is_configurable(run):
    sent = {"1": ("1234", "12:00"), "2": ("1234", "12:00:01"), "3": ("9999", "10:00")}
    sent["4"] = ("1234", "09:59:59")
    messages = [
        {"phone": p, "text": text, "created_at": at(t)} for p, (text, t) in sent.items()
    ]
    case = {
        **CALL_REQUIRED_FIELDS,
        "masked_pan": "***1234",
        "auth_at": "05.03.2023 10:00:00",
    }
    cases = [{**case, "phone": phone} for phone in [None, *"12345"]]
    result = run(
        jobs.sms_per_case_check, cases=cases, messages=messages, window_hours=2
    )
    verdicts = ["uncheckable", "sent", "other_time", "other_card", "other_time", "none"]
    assert collect_sorted_tuples(result, "phone", "verdict") == list(
        zip([None, *"12345"], verdicts)
    )


def test_only_rejected_messages_count_as_undelivered(run):
    states = {"1": [REJECTED, DELIVERED], "2": [REJECTED] * 2, "3": [REJECTED, QUEUED]}
    states |= {"4": [None], "5": [QUEUED, "?"], "6": []}
    messages = [
        {"phone": p, "gateway_state": state} for p in states for state in states[p]
    ]
    result = run(
        jobs.undelivered_sms,
        cases=[{**CALL_REQUIRED_FIELDS, "phone": p} for p in states],
        messages=messages,
    )
    assert collect_sorted_tuples(
        result, "phone", "rejected", "queued", "unknown", "verdict"
    ) == [
        ("2", 2, 0, 0, "undelivered"),
        ("3", 1, 1, 0, "queued"),
        ("4", 0, 0, 1, "unknown"),
        ("5", 0, 1, 1, "unknown"),
    ]


def test_review_sample_size_and_hash_prefix_are_configurable(run):
    blocks = [*map(block, "aabcd"), block("slow", "11:00")]
    result = run(jobs.review_sample, blocks, sample_size=2, lot_prefix="draw:")
    first, second, *_ = sorted(
        "abcd", key=lambda id_: sha256(f"draw:{id_}".encode()).hexdigest()
    )
    sampled = collect_sorted_tuples(result, "draw_no", "operation_id", "population")
    assert sampled == [(1, first, 4), (2, second, 4)]


def test_ageing_report_date_is_configurable(run):
    changes = [
        {"pan": "1", "new_status": WARM_CARD, "changed_at": "05.03.2023 23:59:59"}
    ]
    result = run(jobs.warm_card_ageing, changes=changes, report_date="2023-03-08")
    assert collect_sorted_tuples(result, "age_days") == [(3,)]


def test_forecast_starts_at_cutoff(run):
    times = [
        "2023-02-26 10:00",
        "2023-03-04 23:59:59",
        "00:00",
        "10:00",
        "10:59:59",
        "2023-03-06",
    ]
    blocks = [block(time, blocked_at=at(time)) for time in times]
    result = run(jobs.block_volume_forecast, blocks, cut_off="2023-03-05", days=1)
    expected = [(at(f"{hour:02}:00"), {0: 1, 10: 2}.get(hour, 0)) for hour in range(24)]
    assert collect_sorted_tuples(result, "hour_start", "actual") == expected
