"""Detailed reports on the first call, which the block's agent must make to the customer."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import calls
from afterdesk.concurrency import run_concurrently
from afterdesk.functions.times import next_timestamp, minutes_interval
from afterdesk.operators.assignment import assign_exclusively
from afterdesk.operators.joins import join_on, lookup_join
from afterdesk.operators.shaping import union_exports
from afterdesk.operators.temporal import Events, count_events_within, first_event_within
from afterdesk.plans.inputs import read_cleaned_blocks, read_cleaned_calls
from afterdesk.rules import DEFAULT_RULES, Rules

_BLOCK_COLUMNS = ("operation_id", "phone", "agent", "blocked_at")

# Reasons for a missing first call, in order of precedence.
_MISSING_CALL_REASONS = ("other_agent", "extra_phone", "late")


def first_call_matches(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every pair of a block and an on-time call by its agent, as audit evidence."""
    blocks = read_cleaned_blocks(spark, data_dir, rules)
    pairs = calls.match_first_calls(
        blocks, read_cleaned_calls(spark, data_dir, rules), rules
    )
    return pairs.select(
        *_BLOCK_COLUMNS, "call_deadline", "call_order", "started_at", "failed"
    )


def _build_search_windows(
    requirements: DataFrame, reason: str, phone_column: str, start: Column, end: Column
) -> DataFrame:
    """Return the join keys and time window in which a call supports ``reason``, per requirement."""
    return requirements.select(
        "duty",
        F.lit(_MISSING_CALL_REASONS.index(reason)).alias("excuse"),
        F.col(phone_column).alias("phone"),
        "agent",
        start.alias("start"),
        end.alias("end"),
    )


def missing_first_call_reasons(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    late_hours: int = 24,
) -> DataFrame:
    """Return the reason for each missing first call and the timestamp of the supporting call.

    The ``reason`` is the first match among ``no_window`` (a timestamp is null), ``other_agent``
    (another agent called in time), ``extra_phone`` (the agent called the other number in time),
    ``late`` (the agent called within ``late_hours`` after the deadline) and ``no_call``.
    """
    blocks = read_cleaned_blocks(spark, data_dir, rules)
    attempts = read_cleaned_calls(spark, data_dir, rules)
    requirement_columns = (*calls.FIRST_CALL_REQUIREMENT_COLUMNS, "extra_phone")
    missing = calls.missing_first_calls(blocks, attempts, rules).select(
        "operation_id", *requirement_columns
    )
    missing = scratch.materialize(missing).withColumn(
        "duty", F.struct(*requirement_columns)
    )

    window_start = F.col("blocked_at")
    window_end = F.col("call_deadline")
    with_window = missing.dropna(subset=["blocked_at", "call_deadline"])
    any_agent_windows = _build_search_windows(
        with_window, "other_agent", "phone", window_start, window_end
    )
    late_windows = _build_search_windows(
        with_window,
        "late",
        "phone",
        next_timestamp(window_end),
        window_end + minutes_interval(60 * late_hours),
    )
    with_extra_phone = with_window.where(F.col("extra_phone").isNotNull())
    same_agent_windows = _build_search_windows(
        with_extra_phone, "extra_phone", "extra_phone", window_start, window_end
    ).unionByName(late_windows)

    find_first_call = partial(
        first_event_within, start=F.col("start"), end=F.col("end"), name="evidence_at"
    )
    search_results = run_concurrently(
        spark,
        partial(
            find_first_call,
            any_agent_windows,
            calls.build_call_events(attempts, ["phone"], rules),
        ),
        partial(
            find_first_call,
            same_agent_windows,
            calls.build_call_events(attempts, ["phone", "agent"], rules),
        ),
    )
    best_reasons = (
        union_exports(search_results)
        .where(F.col("evidence_at").isNotNull())
        .groupBy("duty")
        .agg(F.min(F.struct("excuse", "evidence_at")).alias("best"))
    )
    fallback_reason = F.when(
        window_start.isNull() | window_end.isNull(), "no_window"
    ).otherwise("no_call")
    reason = F.coalesce(
        F.get(F.lit(list(_MISSING_CALL_REASONS)), F.col("best.excuse")), fallback_reason
    )
    with_reasons = lookup_join(missing, best_reasons, ["duty"])
    return with_reasons.select(
        *_BLOCK_COLUMNS, reason.alias("reason"), "best.evidence_at"
    )


def unreached_customers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find blocks that pass the first-call check with only unanswered attempts.

    Each row also shows whether the agent tried the customer's other phone in the same window.
    """
    required_blocks = calls.first_call_required(
        read_cleaned_blocks(spark, data_dir, rules), rules
    )
    blocks_by_phone = required_blocks.withColumn(
        "phone", F.explode(F.array("phone", "extra_phone"))
    )
    attempts = read_cleaned_calls(spark, data_dir, rules)
    call_counts = count_events_within(
        blocks_by_phone.dropna(subset=["phone", "agent"]),
        Events(attempts, ["phone", "agent"], "started_at", match_nulls=False),
        "blocked_at",
        "call_deadline",
        {
            "attempts": F.lit(True),
            "failures": F.col("failed") == 1,
            "answers": F.col("failed") == 0,
            "cancelled_attempts": F.col("cancelled") == 1,
        },
    )
    call_counts = scratch.materialize(call_counts.where(F.col("attempts") > 0))
    all_failed = call_counts.where(F.col("failures") == F.col("attempts"))
    window_keys = ["agent", "blocked_at", "call_deadline"]
    extra_phone_counts = call_counts.select(
        F.col("phone").alias("extra_phone"),
        *window_keys,
        F.col("attempts").alias("extra_attempts"),
        (F.col("answers") > 0).alias("extra_answered"),
    )
    unreached = join_on(required_blocks, all_failed, ["phone", *window_keys])
    return (
        lookup_join(unreached, extra_phone_counts, ["extra_phone", *window_keys])
        .select(
            *_BLOCK_COLUMNS,
            "attempts",
            "cancelled_attempts",
            "extra_attempts",
            "extra_answered",
        )
        .fillna({"extra_attempts": 0, "extra_answered": False})
    )


def exclusive_first_call_assignment(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Audit first calls, assigning each call to at most one block.

    Assignment is greedy: in deadline order, each requirement gets the earliest unassigned call.
    The ``verdict`` is ``served``, ``shared`` if all matching calls were already assigned, or
    ``no_call``. Blocks and calls are deduplicated, and those with a null value are dropped.
    """
    required_blocks = calls.first_call_required(
        read_cleaned_blocks(spark, data_dir, rules), rules
    )
    requirements = required_blocks.select(
        "operation_id", *calls.FIRST_CALL_REQUIREMENT_COLUMNS
    ).dropna()
    attempts = read_cleaned_calls(spark, data_dir, rules)
    events = Events(attempts, ["phone", "agent"], "started_at", match_nulls=False)
    assigned = assign_exclusively(
        requirements, events, "blocked_at", "call_deadline", "operation_id"
    )
    verdict = (
        F.when(F.col("taken_at").isNotNull(), "served")
        .when(F.col("had_events"), "shared")
        .otherwise("no_call")
    )
    called_at = F.col("taken_at").alias("called_at")
    return assigned.select(*requirements.columns, called_at, verdict.alias("verdict"))
