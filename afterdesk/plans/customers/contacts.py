"""Per-phone reports: audit failure ranking and contact timeline."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import calls, sms
from afterdesk.audits.findings import combine_findings
from afterdesk.functions.identifiers import is_full_phone, normalize_phone
from afterdesk.functions.times import seconds_between
from afterdesk.operators.running import (
    find_hot_keys,
    previous,
    running_count,
    with_running_aggregates,
)
from afterdesk.operators.shaping import union_with_label
from afterdesk.plans.inputs import read_cleaned_calls
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import BLOCKS, CALLS, CASES, MESSAGES
from afterdesk.sinks.datasets import write_dataset
from afterdesk.sources.tables import read_table


def most_affected_phones(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, top_n: int = 100
) -> DataFrame:
    """Rank phones by their number of failures across the SMS and call audits.

    Findings are deduplicated, so each case or operation counts once per failure type.
    """
    messages = read_table(spark, data_dir, MESSAGES)
    cases = read_table(spark, data_dir, CASES)
    blocks = read_table(spark, data_dir, BLOCKS)
    attempts = read_table(spark, data_dir, CALLS)
    missing_sms = sms.audit(messages, cases, rules)["missing_sms"]
    call_findings = calls.audit(blocks, attempts, rules)
    operation_id = F.col("operation_id").alias("matter")
    failures = {
        "missing_sms": missing_sms.select(
            "phone", F.col("txn_id").cast("string").alias("matter")
        ),
        "missing_first_calls": call_findings["missing_first_call"].select(
            "phone", operation_id
        ),
        "missing_callbacks": call_findings["missing_callback"].select(
            "phone", operation_id
        ),
        "sla_breaches": call_findings["sla_breach"].select("phone", operation_id),
    }
    counts_by_type = [
        F.count_if(F.col("finding") == name).alias(name) for name in failures
    ]
    rank_order = [F.desc("failures"), F.asc("phone")]
    top_phones = (
        combine_findings(failures)
        .where(
            is_full_phone(F.col("phone"), rules.phone_width)
            & F.col("matter").isNotNull()
        )
        .distinct()
        .groupBy("phone")
        .agg(*counts_by_type, F.count("*").alias("failures"))
        .orderBy(*rank_order)
        .limit(top_n)
    )
    # The unpartitioned window is safe because it runs after the limit.
    return top_phones.select(
        F.row_number().over(Window.orderBy(*rank_order)).alias("rank_no"), "*"
    )


def _to_timeline_events(
    df: DataFrame, time_col: str, reference: str | None = None, actor: str | None = None
) -> DataFrame:
    def string_or_null(column: str | None) -> Column:
        return (F.col(column) if column else F.lit(None)).cast("string")

    return df.select(
        "phone",
        F.col(time_col).alias("event_at"),
        string_or_null(reference).alias("reference"),
        string_or_null(actor).alias("actor"),
    )


def customer_contact_timeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a sequence-numbered timeline of cases, blocks, calls and messages for each phone.

    ``contact_timeline`` is written sorted by phone, so Parquet min/max statistics can skip most of
    the table when a query filters on a single phone to investigate a finding.
    """
    cases = read_table(spark, data_dir, CASES)
    blocks = read_table(spark, data_dir, BLOCKS)
    sources = {
        "case": _to_timeline_events(
            cases, "interaction_at", "txn_id", "interaction_user"
        ),
        "block": _to_timeline_events(blocks, "blocked_at", "operation_id", "agent"),
        "call": _to_timeline_events(
            read_cleaned_calls(spark, data_dir, rules), "started_at", actor="agent"
        ),
        "sms": _to_timeline_events(read_table(spark, data_dir, MESSAGES), "created_at"),
    }
    phone = F.col("phone")
    event_at = F.col("event_at")
    events = (
        union_with_label(sources, "kind")
        .withColumn("phone", normalize_phone(phone, rules.phone_width))
        .where(is_full_phone(phone, rules.phone_width) & event_at.isNotNull())
    )
    numbered_events = with_running_aggregates(
        events.distinct(),
        ["phone"],
        ["event_at", "kind", "reference", "actor"],
        {"step": running_count(), "previous_at": previous(event_at)},
        find_hot_keys(events, ["phone"]),
    )
    gap_seconds = seconds_between(F.col("previous_at"), event_at).alias(
        "seconds_since_previous"
    )
    timeline = numbered_events.select(
        phone, "step", "kind", event_at, "reference", "actor", gap_seconds
    )
    folder = scratch.resolve_output_folder(spark, output_dir)
    return write_dataset(timeline.orderBy(phone, "step"), folder, "contact_timeline")
