"""Run individual audits on the loaded tables."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import calls, sms, status
from afterdesk.audits.findings import combine_findings, select_report_columns
from afterdesk.concurrency import run_concurrently
from afterdesk.folders import Folder
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import BLOCKS, CALLS, CASES, CHANGES, MESSAGES
from afterdesk.sinks.csv_report import read_csv_report, write_csv_report
from afterdesk.sinks.datasets import write_dataset
from afterdesk.sinks.findings import report_outcome, write_findings
from afterdesk.sources.tables import read_table

logger = logging.getLogger(__name__)

SMS_FINDINGS = "sms_findings"
SMS_CSV_REPORT = "sms_report"

STATUS_COLUMNS = (
    "finding",
    "src_order",
    "pan",
    "changed_at",
    "new_status",
    "comment",
    "txn_id",
    "card_state",
    "fraud_flag",
    "auth_at",
    "event_user",
    "interaction_user",
)
CALL_COLUMNS = (
    "finding",
    "operation_id",
    "phone",
    "agent",
    "fraud_status",
    "blocked_at",
    "handled_at",
    "closed_at",
    "comment",
    "src_order",
    "started_at",
    "dialing",
)


def audit_statuses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Check each card's latest manual status against its CRM case.

    Writes four datasets and returns their union, labelled by ``finding``:
    ``status_mismatch`` (status and verdict contradict each other), ``status_only`` (the status
    references no known case), ``case_only`` (no card's latest status references the case) and
    ``invalid_key`` (the status has no valid transaction id).
    """
    changes = read_table(spark, data_dir, CHANGES)
    cases = read_table(spark, data_dir, CASES)
    findings = status.audit(changes, cases, rules)
    written_findings = write_findings(
        findings, scratch.resolve_output_folder(spark, output_dir), "status"
    )
    return combine_findings(written_findings).select(*STATUS_COLUMNS)


def publish_sms_audit(
    messages: DataFrame, cases: DataFrame, folder: Folder, rules: Rules
) -> DataFrame:
    """Write and return both SMS findings as one labelled dataset, and report the control totals."""
    report = sms.build_combined_report(sms.audit(messages, cases, rules))
    observation = Observation()
    count_metrics = [
        F.count_if(F.col("reason") == reason).alias(name)
        for name, reason in sms.REASONS.items()
    ]
    written_report, totals = run_concurrently(
        folder.spark,
        partial(
            write_dataset,
            report.observe(observation, *count_metrics),
            folder,
            SMS_FINDINGS,
        ),
        sms.compare_counts(messages, cases, rules).first,
    )
    level = logging.INFO if totals.counts_match else logging.WARNING
    logger.log(
        level, "%d messages for %d eligible cases", totals.sms_count, totals.case_count
    )
    report_outcome(folder, "sms", observation.get, **totals.asDict())
    return written_report


def audit_sms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Check that messages were sent to all suspended customers with a phone, and only to them.

    Writes and returns one report of the eligible cases without a message and the messages without
    an eligible case. The two totals are also compared; a mismatch does not fail the audit.
    """
    messages = read_table(spark, data_dir, MESSAGES)
    cases = read_table(spark, data_dir, CASES)
    folder = scratch.resolve_output_folder(spark, output_dir)
    return publish_sms_audit(messages, cases, folder, rules).select(*sms.REPORT_COLUMNS)


def sms_report_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the SMS findings as a Windows-1251 CSV report and return the rows read back from it.

    Characters that cannot be encoded become ``?``, and empty strings become null.
    """
    messages = read_table(spark, data_dir, MESSAGES)
    cases = read_table(spark, data_dir, CASES)
    report = sms.build_combined_report(sms.audit(messages, cases, rules)).select(
        *sms.REPORT_COLUMNS
    )
    folder = scratch.resolve_output_folder(spark, output_dir)
    write_csv_report(report, folder, SMS_CSV_REPORT)
    return read_csv_report(folder, SMS_CSV_REPORT, report.schema)


def publish_call_audit(
    blocks: DataFrame,
    attempts: DataFrame,
    folder: Folder,
    rules: Rules,
    columns: Mapping[str, Sequence[str]] | None,
) -> DataFrame:
    """Write the call findings, projected to ``columns`` if given, and return their unprojected union."""
    findings, columns = calls.audit(blocks, attempts, rules), columns or {}
    unprojected_findings = {
        name: scratch.materialize(findings[name])
        for name in findings
        if name in columns
    }
    written_findings = write_findings(
        select_report_columns(findings | unprojected_findings, columns), folder, "call"
    )
    return combine_findings(written_findings | unprojected_findings)


def audit_calls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Check the calls and handling times for blocked payments.

    Writes four datasets and returns the union of their main columns, labelled by ``finding``:
    ``missing_first_call``, ``missing_callback``, ``sla_breach`` and ``cancelled_call``. Each
    finding is written with all source columns unless ``columns`` specifies a subset for it.
    """
    blocks = read_table(spark, data_dir, BLOCKS)
    attempts = read_table(spark, data_dir, CALLS)
    folder = scratch.resolve_output_folder(spark, output_dir)
    combined = publish_call_audit(blocks, attempts, folder, rules, columns)
    available_columns = set(combined.columns)
    return combined.select(
        *[name for name in CALL_COLUMNS if name in available_columns]
    )
