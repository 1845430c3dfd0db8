"""SMS audit: find eligible cases without a message and messages without an eligible case.

Messages and cases are joined on phone only. Card digits and timestamps are extracted solely to
help investigate findings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdesk.audits.findings import Findings
from afterdesk.audits.preparation import prepare_cases
from afterdesk.functions.free_text import (
    card_digits_from_text,
    extract_datetime_text,
    parse_message_time,
)
from afterdesk.functions.identifiers import card_digits_from_mask, normalize_phone
from afterdesk.operators.joins import without_match
from afterdesk.operators.shaping import union_with_label
from afterdesk.rules import DEFAULT_RULES, REASON_NO_CASE, REASON_NO_SMS, Rules
from afterdesk.schemas import CASES, MESSAGES, require_columns

REASONS = {"missing_sms": REASON_NO_SMS, "missing_case": REASON_NO_CASE}
FINDINGS = tuple(REASONS)

MESSAGE_COLUMNS = ("phone", "text")
CASE_COLUMNS = (
    "txn_id",
    "card_state",
    "fraud_flag",
    "outcome",
    "phone",
    "masked_pan",
    "auth_at",
)
REPORT_COLUMNS = (
    "reason",
    "phone",
    "card_digits",
    "operation_at",
    "txn_id",
    "outcome",
    "text",
)


def check_inputs(messages: DataFrame, cases: DataFrame) -> None:
    """Raise an error if either input is missing a required column."""
    require_columns(messages, MESSAGES, MESSAGE_COLUMNS)
    require_columns(cases, CASES, CASE_COLUMNS)


def is_eligible(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a case requires an SMS to the customer. The result is never null."""
    is_unreachable = F.coalesce(
        F.col("outcome").isin(*rules.unreachable_outcomes), F.lit(False)
    )
    return (
        F.col("card_state").eqNullSafe(rules.sms_card_state)
        & F.col("fraud_flag").eqNullSafe(rules.sms_fraud_flag)
        & ~is_unreachable
    )


def filter_eligible_cases(cases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to cases that require an SMS, normalize the phone and add ``card_digits``."""
    return prepare_cases(cases.where(is_eligible(rules)), rules).withColumns(
        {
            "phone": normalize_phone(F.col("phone"), rules.phone_width),
            "card_digits": card_digits_from_mask(F.col("masked_pan")),
        }
    )


def parse_messages(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normalize the phone and extract ``card_digits``, ``time_text`` and ``operation_at``."""
    return messages.withColumns(
        {
            "phone": normalize_phone(F.col("phone"), rules.phone_width),
            "card_digits": card_digits_from_text(F.col("text")),
            "time_text": extract_datetime_text(F.col("text")),
        }
    ).withColumn(
        "operation_at", parse_message_time(F.col("time_text"), rules.default_year)
    )


def find_cases_without_sms(
    eligible_cases: DataFrame,
    parsed_messages: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return eligible cases with no message to the same phone."""
    return without_match(
        eligible_cases, parsed_messages, ["phone", *scope], rules.match_null_keys
    )


def find_sms_without_case(
    parsed_messages: DataFrame,
    eligible_cases: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return messages with no eligible case for the same phone."""
    return without_match(
        parsed_messages, eligible_cases, ["phone", *scope], rules.match_null_keys
    )


def union_messages_and_cases(
    messages: DataFrame,
    cases: DataFrame,
    columns: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Union the raw ``columns`` of all messages and eligible cases, with an ``is_message`` flag."""
    message_df = messages.select(*columns, F.lit(True).alias("is_message"))
    case_df = cases.where(is_eligible(rules)).select(
        *columns, F.lit(False).alias("is_message")
    )
    return message_df.unionByName(case_df)


def control_totals() -> list[Column]:
    """Return the ``sms_count``, ``case_count`` and ``counts_match`` aggregate expressions.

    Apply them to the output of :func:`union_messages_and_cases`.
    """
    n_sms = F.count_if("is_message")
    n_cases = F.count_if(~F.col("is_message"))
    return [
        n_sms.alias("sms_count"),
        n_cases.alias("case_count"),
        (n_sms == n_cases).alias("counts_match"),
    ]


def compare_counts(
    messages: DataFrame, cases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a single row of control totals. Equal counts do not rule out findings."""
    return union_messages_and_cases(messages, cases, [], rules).agg(*control_totals())


def audit(
    messages: DataFrame,
    cases: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> Findings:
    """Run the SMS audit."""
    check_inputs(messages, cases)
    parsed_messages = parse_messages(messages, rules).drop("time_text")
    eligible_cases = filter_eligible_cases(cases, rules).withColumnRenamed(
        "auth_at", "operation_at"
    )
    return {
        "missing_sms": find_cases_without_sms(
            eligible_cases, parsed_messages, rules, scope
        ),
        "missing_case": find_sms_without_case(
            parsed_messages, eligible_cases, rules, scope
        ),
    }


def build_combined_report(findings: Findings) -> DataFrame:
    """Union both findings, labelling each row with the desk's ``reason`` text."""
    return union_with_label(
        {REASONS[name]: df for name, df in findings.items()}, "reason"
    )
