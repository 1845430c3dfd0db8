"""Test exact and approximate jobs that have no SQL spec against brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from afterdesk import jobs
from tests.support.brute_force import edit_distance, exclusive_assignment
from tests.support.tables import (
    assert_same_rows,
    at,
    query,
    collect_dicts,
    run_sql_spec,
    write_tables,
)


@pytest.fixture(
    params=[("spark", "sample_dir"), ("crowded_spark", "odd_dir")],
    ids=["sample", "odd"],
)
def inputs(request):
    return tuple(map(request.getfixturevalue, request.param))


def test_exclusive_assignment(inputs):
    expected = exclusive_assignment(inputs[1])
    assert {row["verdict"] for row in expected} == {"served", "shared", "no_call"}
    assert_same_rows(
        collect_dicts(jobs.exclusive_first_call_assignment(*inputs)), expected
    )


@pytest.mark.parametrize("calls", [40, 150, 400])
def test_exclusive_assignment_when_hot_key_spans_all_buckets(
    crowded_spark, tmp_path, calls
):
    rng = Random(calls)

    def random_timestamp():
        return at("00:00") + timedelta(minutes=rng.randrange(600))

    base_row = {"phone": "0005550000", "agent": "A", "fraud_status": "L"}
    blocks = [
        {
            **base_row,
            "operation_id": str(n),
            "blocked_at": random_timestamp(),
            "handled_at": random_timestamp(),
        }
        for n in range(250)
    ]
    attempts = [
        {**base_row, "agent": "101 A", "started_at": random_timestamp()}
        for _ in range(calls)
    ]
    data_dir = write_tables(tmp_path, blocked_operations=blocks, call_attempts=attempts)
    result_df = jobs.exclusive_first_call_assignment(crowded_spark, data_dir)
    assert_same_rows(collect_dicts(result_df), exclusive_assignment(data_dir))


def test_agent_name_matches(inputs):
    def read_agents(table):
        return (
            query(inputs[1], f"SELECT agent FROM {table}")["agent"]
            .drop_null()
            .to_pylist()
        )

    def normalize_name(name):
        return name.lower().replace("ё", "е").replace(" ", "").replace(".", "")

    call_agents = {agent[4:] for agent in read_agents("call_attempts")} - {""}
    expected = []
    for name, count in Counter(read_agents("blocked_operations")).items():
        if name not in call_agents:
            distances = {
                candidate: edit_distance(
                    normalize_name(name), normalize_name(candidate)
                )
                for candidate in call_agents
            }
            min_distance = min(distances.values())
            best_matches = [
                candidate
                for candidate in call_agents
                if distances[candidate] == min_distance <= 2
            ]
            expected.append(
                {
                    "block_agent": name,
                    "block_rows": count,
                    "call_agent": min(best_matches, default=None),
                    "distance": min_distance if best_matches else None,
                    "candidates": len(best_matches),
                }
            )
    assert any(row["call_agent"] for row in expected)
    assert_same_rows(collect_dicts(jobs.agent_name_matches(*inputs)), expected)


def test_handling_percentiles_are_within_rank_error(inputs):
    delays_by_group = defaultdict(list)
    for block in run_sql_spec(inputs[1], "handling_delays"):
        if block["delay"] is not None:
            delays_by_group["agent", block["agent"]].append(block["delay"])
            delays_by_group["all", None].append(block["delay"])
    result = collect_dicts(jobs.approx_handling_percentiles(*inputs))
    assert Counter((row["scope"], row["agent"]) for row in result) == Counter(
        list(delays_by_group)
    )
    for row in result:
        delays = sorted(delays_by_group[row["scope"], row["agent"]])
        assert row["handled"] == len(delays)
        for column, quantile in [
            ("p50_seconds", 0.5),
            ("p90_seconds", 0.9),
            ("p99_seconds", 0.99),
        ]:
            assert row[column] in delays
            assert bisect_left(delays, row[column]) <= (quantile + 0.005) * len(delays)
            assert bisect_right(delays, row[column]) >= (quantile - 0.005) * len(delays)


def test_distinct_phone_counts_are_within_five_percent(inputs):
    phones_by_group = defaultdict(list)
    sources = [
        ("call", "exclude_phone_prefix", "started_at"),
        ("sms", "parsed_messages", "created_at"),
    ]
    for medium, spec_name, time_column in sources:
        for row in run_sql_spec(inputs[1], spec_name):
            if row["phone"] is not None and row[time_column] is not None:
                day = row[time_column].date()
                for period in [
                    ("day", day),
                    ("month", day.replace(day=1)),
                    ("all", None),
                ]:
                    phones_by_group[medium, *period].append(row["phone"])
                    phones_by_group["any", *period].append(row["phone"])
    result = collect_dicts(jobs.approx_phones_contacted(*inputs))
    assert len(result) == len(phones_by_group)
    for row in result:
        phones = phones_by_group[row["medium"], row["scope"], row["period_start"]]
        assert row["contacts"] == len(phones)
        assert row["phones"] == pytest.approx(len(set(phones)), rel=0.05, abs=2)


def assert_heavy_hitters(spark, data_dir):
    call_counts = Counter(
        call["phone"] for call in run_sql_spec(data_dir, "exclude_phone_prefix")
    )
    del call_counts[None]
    total_calls = call_counts.total()
    result = collect_dicts(jobs.approx_most_dialled_phones(spark, data_dir))
    reported_phones = {row["phone"] for row in result}
    assert {
        phone for phone, count in call_counts.items() if count > 0.001 * total_calls
    } <= reported_phones
    for row in result:
        assert row["total_calls"] == total_calls
        assert call_counts[row["phone"]] >= 0.0005 * total_calls
        assert (
            abs(row["estimated_calls"] - call_counts[row["phone"]])
            <= 0.0005 * total_calls
        )


def test_most_dialled_phones(inputs):
    assert_heavy_hitters(*inputs)


def test_most_dialled_phones_when_sketch_overflows(spark, tmp_path):
    phones = [f"{n:010}" for n in range(150_000)]
    phones += [f"switch{count}" for count in range(10, 400, 5) for _ in range(count)]
    Random(1).shuffle(phones)
    calls = [{"phone": phone} for phone in phones]
    assert_heavy_hitters(spark, write_tables(tmp_path, call_attempts=calls))
