"""Audit monitoring: finding trends, false negatives and sampling for manual review."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import calls, sms
from afterdesk.audits.catalog import FINDING_TIME_COLUMNS, run_all_audits
from afterdesk.audits.findings import combine_findings
from afterdesk.concurrency import run_concurrently
from afterdesk.functions.times import week_start
from afterdesk.operators.history import top_n_per_key
from afterdesk.operators.joins import (
    with_match_flag,
    lookup_join,
    with_match,
    without_match,
)
from afterdesk.operators.shaping import union_exports
from afterdesk.plans.inputs import read_cleaned_blocks, read_cleaned_calls
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import BLOCKS, CALLS, CASES, DAILY_EXPORTS, MESSAGES
from afterdesk.sources.tables import read_table


def daily_finding_trend(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count all ten finding types by day, with a 7-day moving average and week-over-week change.

    Days without rows count as 0. Findings without a timestamp are grouped under a null date and
    have null trend metrics.
    """
    tables = {name: read_table(spark, data_dir, name) for name in DAILY_EXPORTS}
    finding_dates = {
        name: df.select(
            F.col(FINDING_TIME_COLUMNS[name]).cast("date").alias("finding_date")
        )
        for name, df in run_all_audits(tables, rules).items()
    }
    day = F.col("finding_date")
    row_count = F.col("finding_rows")
    daily_counts = (
        combine_findings(finding_dates)
        .groupBy("finding", day)
        .agg(F.count("*").alias("finding_rows"))
    )

    # Each window partition is small: at most one row per calendar day.
    date_window = Window.partitionBy("finding").orderBy(F.unix_date(day))
    rolling_7d_sum = F.sum(row_count).over(date_window.rangeBetween(-6, 0))
    count_7d_ago = F.coalesce(
        F.sum(row_count).over(date_window.rangeBetween(-7, -7)), F.lit(0)
    )
    return daily_counts.withColumns(
        {
            "week_average": F.when(day.isNotNull(), rolling_7d_sum / 7),
            "week_change": F.when(day.isNotNull(), row_count - count_7d_ago),
        }
    )


def _find_null_phone_matches(
    left: DataFrame, right: DataFrame, time_col: str, *id_cols: str
) -> DataFrame:
    phone_is_null = F.col("phone").isNull()
    matched = with_match(
        left.where(phone_is_null), right.where(phone_is_null), ["phone"]
    )
    cause = F.lit("null_key").alias("cause")
    return matched.select(cause, "phone", *id_cols, F.col(time_col).alias("event_at"))


def _find_loose_matches(
    required: DataFrame,
    completed: DataFrame,
    join_keys: Sequence[str],
    has_null_key: Column,
) -> DataFrame:
    """Return blocks that pass the audit only through a shared operation id or a null join key."""
    completed = scratch.materialize(completed)
    passed = with_match_flag(
        with_match(required, completed, ["operation_id"]),
        completed,
        join_keys,
        "own_call",
    )
    cause = F.when(~F.col("own_call"), "shared_operation_id").when(
        has_null_key, "null_key"
    )
    return passed.where(cause.isNotNull()).select(
        cause.alias("cause"),
        "phone",
        "operation_id",
        F.col("blocked_at").alias("event_at"),
    )


def _find_hidden_first_calls(
    blocks: DataFrame, attempts: DataFrame, rules: Rules
) -> DataFrame:
    required = calls.first_call_required(blocks, rules)
    completed = calls.first_calls_made(required, attempts, rules)
    has_null_key = F.col("phone").isNull() | F.col("agent").isNull()
    return _find_loose_matches(
        required, completed, calls.FIRST_CALL_REQUIREMENT_COLUMNS, has_null_key
    )


def _find_hidden_callbacks(
    blocks: DataFrame, attempts: DataFrame, rules: Rules
) -> DataFrame:
    required = calls.filter_callback_required(blocks, rules)
    completed = calls.callbacks_made(required, attempts, rules)
    return _find_loose_matches(
        required, completed, calls.CALLBACK_REQUIREMENT_COLUMNS, F.col("phone").isNull()
    )


def findings_hidden_by_loose_matching(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the SMS and call findings that the audits miss because of loose matching.

    ``cause`` is ``null_key`` if a row passes only through a null-safe match on phone or agent, and
    ``shared_operation_id`` if it passes through a call matched to another row with the same id.
    """
    null_safe_rules = replace(rules, match_null_keys=True)
    messages = sms.parse_messages(
        read_table(spark, data_dir, MESSAGES), null_safe_rules
    )
    eligible_cases = sms.filter_eligible_cases(
        read_table(spark, data_dir, CASES), null_safe_rules
    )
    blocks = read_cleaned_blocks(spark, data_dir, null_safe_rules)
    attempts = read_cleaned_calls(spark, data_dir, null_safe_rules)
    first_calls, callbacks = run_concurrently(
        spark,
        partial(_find_hidden_first_calls, blocks, attempts, null_safe_rules),
        partial(_find_hidden_callbacks, blocks, attempts, null_safe_rules),
    )
    hidden_findings = {
        "missing_sms": _find_null_phone_matches(
            eligible_cases, messages, "interaction_at", "txn_id"
        ),
        "missing_case": _find_null_phone_matches(
            messages, eligible_cases, "created_at"
        ),
        "missing_first_call": first_calls,
        "missing_callback": callbacks,
    }
    columns = ("finding", "cause", "phone", "txn_id", "operation_id", "event_at")
    return combine_findings(hidden_findings).select(*columns)


def review_sample(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    sample_size: int = 5,
    salt: str = "review:",
) -> DataFrame:
    """Sample operations that passed the call audit for manual review, stratified by agent and week.

    Selects the smallest SHA-256 hashes of ``salt`` followed by the operation id, so an auditor can
    reproduce the sample with any tool. A different salt gives an independent sample.
    """
    blocks = read_table(spark, data_dir, BLOCKS)
    findings = calls.audit(blocks, read_table(spark, data_dir, CALLS), rules)
    failed_ids = union_exports(
        findings[name].select("operation_id") for name in calls.BLOCK_FINDINGS
    )
    strata_cols = ["agent", "week_start"]
    handled = blocks.select(
        "agent", week_start(F.col("handled_at")).alias("week_start"), "operation_id"
    ).dropna()
    passed = scratch.materialize(
        without_match(handled, failed_ids, ["operation_id"]).distinct()
    )
    sample_hash = F.sha2(F.concat(F.lit(salt), F.col("operation_id")), 256)
    sampled = top_n_per_key(
        passed.withColumn("lot", sample_hash),
        strata_cols,
        ["lot"],
        sample_size,
        "draw_no",
    )
    strata_sizes = passed.groupBy(*strata_cols).agg(F.count("*").alias("population"))
    return lookup_join(sampled, strata_sizes, strata_cols).select(
        *strata_cols, "draw_no", "operation_id", "population"
    )
