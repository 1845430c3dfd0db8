"""Run individual audits on uploaded files and write their findings.

``source`` is a folder containing the uploads table, or a mapping from each file kind to its files
or folders, such as ``{"status": "in/statuses", "case": ["in/crm 01.xlsx", "in/crm 02.xlsx"]}``.
Rows from all valid files are unioned; invalid files are listed in the output folder and skipped.
Every finding records its source file and row, and is written with that row's ``further_columns``.
Unparseable timestamps are also listed, or fail the audit if ``Rules.strict_times`` is set.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from afterdesk import scratch
from afterdesk.audits import sms, status
from afterdesk.audits.findings import combine_findings
from afterdesk.operators.shaping import conform_by_name
from afterdesk.plans.control.table_audits import (
    SMS_CSV_REPORT,
    publish_call_audit,
    publish_sms_audit,
)
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.sinks.csv_report import write_csv_report
from afterdesk.sinks.findings import write_findings
from afterdesk.sources.uploads import UploadSource, load_uploads

_LINEAGE_COLUMNS = ("file_id", "row_no")
_STATUS_LINEAGE_COLUMNS = ("status_file_id", "status_row_no")
_CASE_LINEAGE_COLUMNS = ("case_file_id", "case_row_no")


def audit_status_files(
    spark: SparkSession,
    source: UploadSource,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the status audit on uploaded ``status`` CSV files and ``case`` workbooks.

    Timestamp ties are broken by load order: the earlier file, then the earlier row, counts as newer.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    changes, cases = load_uploads(source, ["status", "case"], folder, rules)
    findings = status.audit(
        conform_by_name(
            changes, rename=dict(zip(_LINEAGE_COLUMNS, _STATUS_LINEAGE_COLUMNS))
        ),
        conform_by_name(
            cases, rename=dict(zip(_LINEAGE_COLUMNS, _CASE_LINEAGE_COLUMNS))
        ),
        rules,
        load_order=_STATUS_LINEAGE_COLUMNS,
    )
    return combine_findings(write_findings(findings, folder, "status")).select(
        "finding",
        *_STATUS_LINEAGE_COLUMNS,
        *_CASE_LINEAGE_COLUMNS,
        "pan",
        "changed_at",
        "new_status",
        "txn_id",
        "card_state",
        "fraud_flag",
    )


def audit_sms_files(
    spark: SparkSession,
    source: UploadSource,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the SMS audit on uploaded ``sms`` CSV files and ``case`` workbooks.

    The findings are also exported as a Windows-1251 CSV report. The returned rows are unaffected
    by that encoding.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    messages, cases = load_uploads(source, ["sms", "case"], folder, rules)
    report = publish_sms_audit(messages, cases, folder, rules).select(
        *_LINEAGE_COLUMNS, *sms.REPORT_COLUMNS
    )
    write_csv_report(report, folder, SMS_CSV_REPORT)
    return report


def audit_call_files(
    spark: SparkSession,
    source: UploadSource,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Run the call audit on uploaded ``block`` and ``call`` workbooks.

    Each finding is written with all source columns unless ``columns`` specifies a subset for it.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    blocks, attempts = load_uploads(source, ["block", "call"], folder, rules)
    return publish_call_audit(blocks, attempts, folder, rules, columns).select(
        "finding",
        *_LINEAGE_COLUMNS,
        "operation_id",
        "phone",
        "agent",
        "blocked_at",
        "handled_at",
        "closed_at",
        "comment",
        "started_at",
    )
