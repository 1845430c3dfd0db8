"""SMS eligibility report, plus aggregate and per-case checks that supplement the SMS audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import sms
from afterdesk.functions.identifiers import normalize_phone, phone_digits
from afterdesk.functions.times import minutes_interval
from afterdesk.operators.joins import (
    with_match_flag,
    join_on,
    with_match,
    without_match,
)
from afterdesk.operators.shaping import union_with_label
from afterdesk.operators.temporal import Events, first_event_within
from afterdesk.rules import (
    DEFAULT_RULES,
    DELIVERED,
    REASON_NO_CASE,
    REASON_NO_SMS,
    QUEUED,
    REJECTED,
    Rules,
)
from afterdesk.schemas import CASES, MESSAGES
from afterdesk.sources.tables import read_table

_ELIGIBLE_CASE_COLUMNS = ("txn_id", "phone", "card_digits", "auth_at")


def sms_eligible_cases(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the cases that require an SMS: card blocked, no fraud, and a usable phone number."""
    eligible = sms.filter_eligible_cases(read_table(spark, data_dir, CASES), rules)
    return eligible.select(
        *_ELIGIBLE_CASE_COLUMNS, "outcome", "event_user", "interaction_user"
    )


def sms_count_check(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile message counts with eligible case counts, per export date and overall."""
    messages = read_table(spark, data_dir, MESSAGES)
    cases = read_table(spark, data_dir, CASES)
    daily = (
        sms.union_messages_and_cases(messages, cases, ["exported_at"], rules)
        .groupBy(F.col("exported_at").cast("date").alias("export_date"))
        .agg(*sms.control_totals())
    )
    overall = sms.compare_counts(messages, cases, rules)
    return union_with_label({"day": daily, "all": overall}, "scope")


def sms_per_case_check(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    window_hours: int = 24,
) -> DataFrame:
    """Check each eligible case for a message about its card sent soon after the operation.

    Over a long period, the standard audit lets one old message match all later cases for a phone.
    Here ``verdict`` is ``sent``, ``other_card`` (messages in the window are only for other cards),
    ``other_time`` (only messages outside the window), ``none``, or ``uncheckable`` if the case
    has a null phone or timestamp.
    """
    messages = sms.parse_messages(read_table(spark, data_dir, MESSAGES), rules)
    eligible = sms.filter_eligible_cases(
        read_table(spark, data_dir, CASES), rules
    ).select(*_ELIGIBLE_CASE_COLUMNS)
    start = F.col("auth_at")
    end = start + minutes_interval(60 * window_hours)

    card_events = Events(
        messages, ["phone", "card_digits"], "created_at", match_nulls=False
    )
    phone_events = Events(messages, ["phone"], "created_at", match_nulls=False)
    checked = scratch.materialize(
        first_event_within(eligible, card_events, start, end, "sent_at")
    )
    checked = first_event_within(checked, phone_events, start, end, "timely_at")
    checked = with_match_flag(
        checked, messages, ["phone"], "ever_messaged", match_nulls=False
    )
    verdict = (
        F.when(F.col("phone").isNull() | start.isNull(), "uncheckable")
        .when(F.col("sent_at").isNotNull(), "sent")
        .when(F.col("timely_at").isNotNull(), "other_card")
        .when(F.col("ever_messaged"), "other_time")
        .otherwise("none")
    )
    return checked.select(*_ELIGIBLE_CASE_COLUMNS, verdict.alias("verdict"), "sent_at")


def undelivered_sms(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    delivered: str = DELIVERED,
    rejected: str = REJECTED,
    queued: str = QUEUED,
) -> DataFrame:
    """Find eligible cases that pass the SMS audit but have no confirmed delivery.

    Each row has the phone's ``messages`` count, split into ``rejected``, ``queued`` and ``unknown``
    (any other gateway state, or null). The ``verdict`` is ``undelivered`` only if all messages were
    rejected, ``unknown`` if any may have been delivered, and ``queued`` otherwise.
    """
    state = F.col("gateway_state")
    verdict = (
        F.when(F.col("unknown") > 0, "unknown")
        .when(F.col("queued") > 0, "queued")
        .otherwise("undelivered")
    )
    phones_without_delivery = (
        sms.parse_messages(read_table(spark, data_dir, MESSAGES), rules)
        .groupBy("phone")
        .agg(
            F.count("*").alias("messages"),
            F.max("created_at").alias("last_sent"),
            F.count_if(state == delivered).alias("arrived"),
            F.count_if(state == rejected).alias("rejected"),
            F.count_if(state == queued).alias("queued"),
        )
        .where(F.col("arrived") == 0)
        .withColumn("unknown", F.col("messages") - F.col("rejected") - F.col("queued"))
        .withColumn("verdict", verdict)
        .drop("arrived")
    )
    eligible = sms.filter_eligible_cases(
        read_table(spark, data_dir, CASES), rules
    ).select(*_ELIGIBLE_CASE_COLUMNS)
    return join_on(
        eligible, phones_without_delivery, ["phone"], match_nulls=rules.match_null_keys
    )


def sms_findings_from_phone_format(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find SMS audit false positives that would match if phones were compared by digits only."""
    messages = read_table(spark, data_dir, MESSAGES)
    cases = read_table(spark, data_dir, CASES)
    raw_phone = F.col("raw_phone")
    is_message = F.col("is_message")
    combined = (
        sms.union_messages_and_cases(messages, cases, ["phone"], rules)
        .dropna()
        .withColumnRenamed("phone", "raw_phone")
        .withColumn("phone", normalize_phone(raw_phone, rules.phone_width))
        .withColumn("phone_digits", phone_digits(raw_phone, rules.phone_width))
    )
    counterparts = combined.withColumn("is_message", ~is_message)
    findings = without_match(combined, counterparts, ["is_message", "phone"])
    false_positives = with_match(
        findings, counterparts, ["is_message", "phone_digits"], match_nulls=False
    )
    reason = F.when(is_message, REASON_NO_CASE).otherwise(REASON_NO_SMS).alias("reason")
    return false_positives.groupBy(reason, raw_phone, "phone_digits").agg(
        F.count("*").alias("finding_rows")
    )
