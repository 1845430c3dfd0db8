"""Sensitivity of the call findings to the grace period, callback tolerance and SLA limit."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk.audits import calls
from afterdesk.audits.findings import combine_findings
from afterdesk.concurrency import run_concurrently
from afterdesk.functions.times import seconds_between
from afterdesk.operators.running import running_min
from afterdesk.operators.shaping import union_exports
from afterdesk.operators.temporal import as_of_join, first_event_within
from afterdesk.plans.inputs import read_cleaned_blocks, read_cleaned_calls
from afterdesk.rules import DEFAULT_RULES, Rules

THRESHOLD_MINUTES = (0, 5, 10, 15, 30, 45, 60, 120)


def _min_threshold_per_operation(
    block_thresholds: DataFrame, operation_key: Column
) -> DataFrame:
    """Return each operation's row count and the lowest threshold at which any of its blocks passes."""
    min_threshold = F.min("needed_seconds").alias("needed_seconds")
    return block_thresholds.groupBy(operation_key).agg(
        F.sum("rows").alias("rows"), min_threshold
    )


def _compute_required_grace(
    blocks: DataFrame, attempts: DataFrame, rules: Rules
) -> DataFrame:
    required_blocks = calls.first_call_required(blocks, rules)
    requirements = required_blocks.select(
        "operation_id", "handled_at", *calls.FIRST_CALL_REQUIREMENT_COLUMNS
    )
    events = calls.build_call_events(attempts, ["phone", "agent"], rules)
    first_call_agg = {"called_at": running_min(F.col("started_at"))}
    required_seconds = seconds_between(F.col("handled_at"), F.col("called_at"))
    with_first_call = as_of_join(
        requirements, events, F.col("blocked_at"), after=first_call_agg
    )
    block_thresholds = with_first_call.withColumns(
        {"rows": F.lit(1), "needed_seconds": required_seconds}
    )
    return _min_threshold_per_operation(
        block_thresholds,
        calls.resolution_key(calls.FIRST_CALL_REQUIREMENT_COLUMNS, rules),
    )


def _compute_required_tolerance(
    blocks: DataFrame, attempts: DataFrame, rules: Rules, thresholds: Sequence[int]
) -> DataFrame:
    requirements = calls.filter_callback_required(blocks, rules).select(
        "operation_id", *calls.CALLBACK_REQUIREMENT_COLUMNS
    )
    events = calls.build_call_events(attempts, ["phone"], rules)
    candidates = requirements.withColumn(
        "tolerance", F.explode(F.lit(list(thresholds)))
    )
    slots = calls.build_callback_slots(candidates, events, F.col("tolerance"))
    matched_slots = (
        first_event_within(
            slots, events, F.col("slot_start"), F.col("slot_end"), "called_at"
        )
        .where(F.col("called_at").isNotNull())
        .withColumn("needed_seconds", F.col("tolerance") * 60)
    )
    block_thresholds = union_exports(
        [requirements.withColumn("rows", F.lit(1)), matched_slots]
    )
    return _min_threshold_per_operation(
        block_thresholds,
        calls.resolution_key(calls.CALLBACK_REQUIREMENT_COLUMNS, rules),
    )


def _count_failures(min_thresholds: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count checked and failing rows per threshold. A null ``needed_seconds`` always fails."""

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    checked_count = count_rows_where(F.lit(True))
    outcomes = [
        F.struct(
            F.lit(threshold).alias("threshold_minutes"),
            checked_count.alias("checked_rows"),
            (
                checked_count
                - count_rows_where(F.col("needed_seconds") <= 60 * threshold)
            ).alias("finding_rows"),
        )
        for threshold in thresholds
    ]
    return min_thresholds.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def call_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    thresholds: Sequence[int] = THRESHOLD_MINUTES,
) -> DataFrame:
    """Count the findings that each grace period, callback tolerance and SLA limit would produce.

    Each check computes the minimum passing threshold per operation once, which avoids rerunning
    the audit for every threshold.
    """
    blocks = read_cleaned_blocks(spark, data_dir, rules)
    attempts = read_cleaned_calls(spark, data_dir, rules)
    required_grace, required_tolerance = run_concurrently(
        spark,
        partial(_compute_required_grace, blocks, attempts, rules),
        partial(_compute_required_tolerance, blocks, attempts, rules, thresholds),
    )
    # A block with a null delay never breaches the SLA.
    delay = F.coalesce(calls.handling_delay(), F.lit(float("-inf")))
    required_sla_limit = blocks.select(
        F.lit(1).alias("rows"), delay.alias("needed_seconds")
    )
    min_thresholds = zip(
        calls.BLOCK_FINDINGS, (required_grace, required_tolerance, required_sla_limit)
    )
    return combine_findings(
        {name: _count_failures(df, thresholds) for name, df in min_thresholds}
    )
