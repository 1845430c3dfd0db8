"""Tests for the query plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from afterdesk import jobs
from afterdesk.audits.catalog import run_all_audits
from afterdesk.operators.joins import with_match_flag, with_match, without_match
from afterdesk.operators.running import HOT_KEY_ROWS_SETTING, running_count
from afterdesk.operators.temporal import Events, as_of_join
from afterdesk.schemas import BLOCKS, CALLS, DAILY_EXPORTS
from afterdesk.session import apply_defaults
from afterdesk.sources.ledger import get_pending_batches
from afterdesk.sources.tables import read_table
from tests.support.sessions import (
    create_skew_session,
    collect_stage_metrics,
    sum_stage_metric,
)
from tests.support.tables import at, collect_sorted_tuples, write_tables


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def session(spark):
    skew_session = create_skew_session(spark)
    skew_session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return skew_session


def test_defaults_do_not_override_explicit_settings(session):
    apply_defaults(session)
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_job_applies_defaults_to_new_session(spark, empty_dir):
    new_session = spark.newSession()
    jobs.prepare_cases(new_session, empty_dir)
    assert "RocksDB" in new_session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_call_audit_scans_input_at_most_four_times(spark, sample_dir):
    input_rows = sum(
        read_table(spark, sample_dir, table).count() for table in (BLOCKS, CALLS)
    )
    rows_read = sum_stage_metric(
        spark, "inputRecords", lambda: jobs.audit_calls(spark, sample_dir)
    )
    assert input_rows <= rows_read <= 4 * input_rows


@pytest.mark.parametrize(
    ("days", "agents", "scans"),
    [(20, 20, 3), (1, 20, 5), (20, 1, 5)],
    ids=["none", "day", "agent"],
)
def test_check_rescans_calls_only_for_its_own_hot_key(
    session, tmp_path, days, agents, scans
):
    session.conf.set(HOT_KEY_ROWS_SETTING, "1000")
    attempts = [
        {
            "phone": "1",
            "agent": f"101 {n % agents}",
            "started_at": at(f"2023-03-{10 + n % days}"),
        }
        for n in range(4000)
    ]
    call_and_callback_block = {"fraud_status": "L", "comment": "Перезвонить в 14:30"}
    data_dir = write_tables(
        tmp_path, blocked_operations=[call_and_callback_block], call_attempts=attempts
    )
    stages = collect_stage_metrics(
        session, lambda: jobs.findings_workbook_export(session, data_dir)
    )
    # A hot key's materialized slices are also read twice, and here they contain every call.
    expected_scans = scans + 2 * (1 in (days, agents))
    assert (
        sum(stage.inputRecords() for stage in stages) // len(attempts) == expected_scans
    )


@pytest.mark.parametrize("phone", ["1", None])
def test_callbacks_match_per_day_without_wrapping_at_midnight(spark, tmp_path, phone):
    def make_promise(operation_id, promised_time, handled="10:00"):
        times = {"handled_at": handled and at(handled), "closed_at": at("9999-01-01")}
        comment = f"Перезвонить в {promised_time}"
        return {
            "operation_id": operation_id,
            "phone": phone,
            "comment": comment,
            **times,
        }

    matched = [
        make_promise("last moment", "23:55"),
        make_promise("first moment", "00:05"),
    ]
    unmatched = [
        *[make_promise("no wrap", "23:55", "2023-03-07")] * 2,
        make_promise(None, "23:55", None),
    ]
    times = [at("2023-03-06 23:59:59.999999"), at("2023-03-09"), None]
    attempts = [{"phone": phone, "started_at": time} for time in times]
    data_dir = write_tables(
        tmp_path, blocked_operations=matched + unmatched, call_attempts=attempts
    )
    missing = collect_sorted_tuples(
        jobs.missing_callbacks(spark, data_dir), "operation_id"
    )
    assert missing == [(None,), ("no wrap",), ("no wrap",)]


def test_audit_plans_avoid_python_and_non_scalable_operators(session, small_dir):
    tables = {name: read_table(session, small_dir, name) for name in DAILY_EXPORTS}
    forbidden_operators = (
        "Python|MapInArrow|Cartesian|NestedLoop|SinglePartition|Broadcast"
    )
    for name, finding in run_all_audits(tables).items():
        assert not re.search(forbidden_operators, get_executed_plan(finding)), name


@pytest.mark.parametrize("job", [jobs.status_rule_violations, jobs.first_call_matches])
def test_exploded_rows_are_not_broadcast_despite_small_size_estimate(
    spark, small_dir, job
):
    assert "Broadcast" not in get_executed_plan(job(spark, small_dir))


def test_latest_per_key_limits_to_two_rows_per_card_before_single_shuffle(
    session, small_dir
):
    _, before_shuffle = get_executed_plan(
        jobs.latest_per_key(session, small_dir)
    ).split("Exchange")
    assert re.search(r"WindowGroupLimit .*, 2, Partial", before_shuffle)


def test_predicate_pushdown_and_column_pruning(session, small_dir):
    plan = get_executed_plan(jobs.first_call_matches(session, small_dir))
    assert "EqualTo(fraud_status,L)" in plan
    assert not re.search("comment|dialing|exported_at", plan)

    blocks = read_table(session, small_dir, BLOCKS)
    batch_plan = get_executed_plan(
        get_pending_batches({BLOCKS: blocks}, [], 3)[1].take(BLOCKS, blocks)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(exported_at.*LessThan", batch_plan
    )


@pytest.mark.parametrize(
    "join",
    [with_match, without_match, lambda *args: with_match_flag(*args, "known")],
    ids=["semi", "anti", "left"],
)
def test_aqe_splits_skewed_join_partitions(session, join):
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10kb"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10kb")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = session.range(0, 60_000, 1, 8).select(key.alias("key"), F.xxhash64("id"))
    joined = join(df, df.where("key % 2 = 0"), ["key"])
    joined.toArrow()
    assert "skew=true" in get_executed_plan(joined)


def test_as_of_join_splits_hot_key_across_partitions(session):
    session.conf.set("spark.sql.shuffle.partitions", "16")
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = session.range(0, 30_000, 1, 8).select(
        key.alias("key"), F.col("id").alias("time")
    )
    joined = as_of_join(
        df, Events(df, ["key"], "time"), F.col("time"), {"n": running_count()}
    )
    partitions = joined.rdd.glom().collect()
    assert max(map(len, partitions)) < 2_000
    assert all(
        row.n == (1 if row.key else row.time // 3 + 1)
        for partition in partitions
        for row in partition
    )


def test_profiling_parallelism_scales_with_table_size(spark, tmp_path):
    session = spark.newSession()
    data_dir = write_tables(tmp_path)
    row_count = 200_000
    session.conf.set("spark.sql.shuffle.partitions", "1")
    phone = F.sha2(F.col("id").cast("string"), 512).alias("phone")
    calls = session.range(row_count).select(phone, F.lit("IVR").alias("agent"))
    calls.write.mode("overwrite").parquet(f"{data_dir}/{CALLS}.parquet")
    original_conf = apply_defaults(session).conf.getAll
    rows = []
    stages = collect_stage_metrics(
        session,
        lambda: rows.extend(jobs.source_column_profile(session, data_dir).collect()),
    )
    distinct_counts = {
        row.column_name: row.distinct_values
        for row in rows
        if row.source_table == CALLS
    }
    assert distinct_counts == {"phone": row_count, "agent": 1}
    non_empty_stages = [stage for stage in stages if stage.numTasks()]
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in non_empty_stages)
        < row_count / 2
    )
    assert session.conf.getAll == original_conf
