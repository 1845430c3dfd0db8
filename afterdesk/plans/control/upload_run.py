"""Run all audits on mixed uploads and publish all ten findings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import calls, sms, status
from afterdesk.concurrency import run_concurrently
from afterdesk.operators.shaping import union_exports
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.sinks.datasets import write_dataset
from afterdesk.sinks.findings import write_findings
from afterdesk.sources.layouts import LAYOUTS
from afterdesk.sources.uploads import EXTRA_COLUMNS, UploadSource, load_uploads

FIRST_CALL_COLUMNS = ("operation_id", "phone", "agent", "blocked_at", "handled_at")
CALLBACK_COLUMNS = (*FIRST_CALL_COLUMNS, "closed_at", "comment")

_LINEAGE_COLUMNS = ("file_id", "row_no")

# Source file kind for each finding.
_SOURCE_KINDS = {
    "status_mismatch": "status",
    "status_only": "status",
    "case_only": "case",
    "invalid_key": "status",
    "missing_sms": "case",
    "missing_case": "sms",
    "missing_first_call": "block",
    "missing_callback": "block",
    "sla_breach": "block",
    "cancelled_call": "call",
}


def _get_source_rows(name: str, finding_df: DataFrame) -> DataFrame:
    """Return a finding's distinct source rows. A mismatch has both a change row and a case row."""

    def select_lineage(kind: str, prefix: str = "") -> DataFrame:
        lineage_columns = [
            F.col(prefix + column).alias(column) for column in _LINEAGE_COLUMNS
        ]
        extra_columns = F.col(prefix + EXTRA_COLUMNS).alias(EXTRA_COLUMNS)
        return finding_df.select(
            F.lit(name).alias("finding"),
            *lineage_columns,
            F.lit(kind).alias("kind"),
            extra_columns
        )

    source_rows = select_lineage(_SOURCE_KINDS[name])
    return (
        source_rows.union(select_lineage("case", "case_")).distinct()
        if name == "status_mismatch"
        else source_rows
    )


def publish_upload_findings(
    spark: SparkSession,
    source: UploadSource,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    first_call_columns: Sequence[str] = FIRST_CALL_COLUMNS,
    callback_columns: Sequence[str] = CALLBACK_COLUMNS,
) -> DataFrame:
    """Run all three audits on uploads of all kinds, preserving extra columns added by offices.

    Writes each finding with the ``further_columns`` of its source rows, a verdict for each audit,
    and ``first_call_list`` and ``callback_list`` with only the specified columns. Invalid files
    and unparseable timestamps are listed. A rerun audits the current contents of the files.

    Returns one row per finding, source row and extra column of the source file. If the file has no
    extra columns, each source row appears once with null ``column_no``, ``header`` and ``value``.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    tables = dict(zip(LAYOUTS, load_uploads(source, None, folder, rules)))
    audits = {
        "status": partial(
            status.audit, tables["status"], tables["case"], load_order=_LINEAGE_COLUMNS
        ),
        "sms": partial(sms.audit, tables["sms"], tables["case"]),
        "call": partial(
            calls.audit, tables["block"].drop("other_columns"), tables["call"]
        ),
    }

    def publish_audit(audit_name: str) -> dict[str, DataFrame]:
        findings = audits[audit_name](rules)
        for name in findings.keys() & sms.REASONS:
            findings[name] = findings[name].withColumn(
                "reason", F.lit(sms.REASONS[name])
            )
        return write_findings(findings, folder, audit_name)

    audit_results = run_concurrently(
        spark, *[partial(publish_audit, audit_name) for audit_name in audits]
    )
    written_findings = {
        name: df for findings in audit_results for name, df in findings.items()
    }
    write_dataset(
        written_findings["missing_first_call"].select(*first_call_columns),
        folder,
        "first_call_list",
    )
    write_dataset(
        written_findings["missing_callback"].select(*callback_columns),
        folder,
        "callback_list",
    )
    source_rows = union_exports(
        _get_source_rows(name, df) for name, df in written_findings.items()
    )
    return source_rows.select(
        "finding", *_LINEAGE_COLUMNS, "kind", F.inline_outer(EXTRA_COLUMNS)
    )
