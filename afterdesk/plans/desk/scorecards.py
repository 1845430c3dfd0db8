"""Scorecards that attribute audit findings to the responsible employees."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import calls, sms, status
from afterdesk.functions.identifiers import normalize_phone
from afterdesk.functions.times import month_start, week_start
from afterdesk.operators.joins import with_match_flag, lookup_join
from afterdesk.operators.running import running_sum, with_running_aggregates
from afterdesk.operators.shaping import union_exports
from afterdesk.plans.inputs import read_cleaned_calls, read_latest_statuses
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import BLOCKS, CALLS, CASES, MESSAGES
from afterdesk.sources.tables import read_table

AGENT_COUNT_COLUMNS = (
    "blocks",
    "calls",
    "first_calls_due",
    "callbacks_due",
    "missing_first_calls",
    "missing_callbacks",
    "sla_breaches",
    "cancelled_calls",
)


def _rank_by_error_rate(user_metrics: DataFrame) -> DataFrame:
    counts_by_rate = user_metrics.groupBy("error_rate").agg(F.count("*").alias("peers"))
    running_aggs = {"as_bad": running_sum(F.col("peers"))}
    ranks = with_running_aggregates(
        counts_by_rate, [], [F.desc("error_rate")], running_aggs
    ).select("error_rate", (F.col("as_bad") - F.col("peers") + 1).alias("error_rank"))
    return lookup_join(user_metrics, ranks, ["error_rate"])


def crm_user_scorecard(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count status and SMS errors per CRM user and rank the users by error rate.

    ``error_rate`` is the fraction of a user's cases with a card status mismatch or a missing SMS.
    Rank 1 has the highest rate, and ties share a rank.
    """
    # Collect only statuses that have a rule, which bounds each set by the size of the rule table.
    status_set = F.collect_set(
        F.when(status.has_rule(rules), F.col("new_status"))
    ).alias("statuses")
    statuses_by_txn = (
        read_latest_statuses(spark, data_dir, rules).groupBy("txn_id").agg(status_set)
    )
    messages = sms.parse_messages(read_table(spark, data_dir, MESSAGES), rules)
    cases = read_table(spark, data_dir, CASES).select(
        "interaction_user",
        "txn_id",
        "card_state",
        "fraud_flag",
        normalize_phone(F.col("phone"), rules.phone_width).alias("phone"),
        sms.is_eligible(rules).alias("owed"),
    )
    enriched_cases = lookup_join(cases, statuses_by_txn, ["txn_id"], match_nulls=False)
    enriched_cases = with_match_flag(
        enriched_cases, messages, ["phone"], "messaged", rules.match_null_keys
    )

    has_status_mismatch = F.arrays_overlap(
        "statuses", status.contradicted_statuses(rules)
    )
    is_sms_missing = F.col("owed") & ~F.col("messaged")
    user_metrics = enriched_cases.groupBy("interaction_user").agg(
        F.count("*").alias("cases"),
        F.count_if(has_status_mismatch).alias("mismatched"),
        F.count_if(F.col("statuses").isNull()).alias("without_status"),
        F.count_if("owed").alias("sms_owed"),
        F.count_if(is_sms_missing).alias("sms_missing"),
        (F.count_if(has_status_mismatch | is_sms_missing) / F.count("*")).alias(
            "error_rate"
        ),
    )
    return _rank_by_error_rate(scratch.materialize(user_metrics))


def _count_by_agent_month(
    df: DataFrame, time_col: str, **conditions: Column
) -> DataFrame:
    """Count the rows that meet each condition, grouped by agent and month of ``time_col``."""
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return df.groupBy("agent", month_start(F.col(time_col)).alias("month_start")).agg(
        *counts
    )


def agent_scorecard(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each agent's monthly workload and counts of the four call finding types."""
    blocks = read_table(spark, data_dir, BLOCKS)
    attempts = read_table(spark, data_dir, CALLS)
    findings = calls.audit(blocks, attempts, rules)
    all_rows = F.lit(True)
    partial_counts = [
        _count_by_agent_month(
            blocks,
            "blocked_at",
            blocks=all_rows,
            first_calls_due=calls.needs_first_call(rules),
            callbacks_due=calls.promises_callback(rules),
            sla_breaches=calls.breaches_sla(rules.sla_minutes),
        ),
        _count_by_agent_month(
            calls.clean_calls(attempts, rules),
            "started_at",
            calls=all_rows,
            cancelled_calls=calls.is_cancelled(),
        ),
        _count_by_agent_month(
            findings["missing_first_call"], "blocked_at", missing_first_calls=all_rows
        ),
        _count_by_agent_month(
            findings["missing_callback"], "blocked_at", missing_callbacks=all_rows
        ),
    ]
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in AGENT_COUNT_COLUMNS
    ]
    return union_exports(partial_counts).groupBy("agent", "month_start").agg(*totals)


def agent_cancel_outliers(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Flag agents who cancel unanswered calls far more often than their peers in the same week.

    ``z_score`` compares an agent's cancellation count to a binomial distribution at the peer rate.
    """
    weekly_counts = (
        read_cleaned_calls(spark, data_dir, rules)
        .where(F.col("failed") == 1)
        .dropna(subset=["agent", "started_at"])
        .groupBy("agent", week_start(F.col("started_at")).alias("week_start"))
        .agg(
            F.count("*").alias("failed_calls"),
            F.count_if(calls.is_cancelled()).alias("cancelled_calls"),
        )
    )
    failed = F.col("failed_calls")
    cancelled = F.col("cancelled_calls")
    rate = F.col("peer_rate")
    desk_totals = weekly_counts.groupBy("week_start").agg(
        F.sum(failed).alias("desk_failed"), F.sum(cancelled).alias("desk_cancelled")
    )
    peer_rate = F.try_divide(
        F.col("desk_cancelled") - cancelled, F.col("desk_failed") - failed
    )
    z_score = F.try_divide(
        cancelled - failed * rate, F.sqrt(failed * rate * (1 - rate))
    )
    return (
        lookup_join(weekly_counts, desk_totals, ["week_start"])
        .select(*weekly_counts.columns, peer_rate.alias("peer_rate"))
        .withColumn("z_score", z_score)
        .withColumn("outlier", (F.col("z_score") > z_threshold).eqNullSafe(True))
    )
