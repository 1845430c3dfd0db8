"""Export the status and call findings as Excel workbooks for controllers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits.catalog import FINDING_TIME_COLUMNS, Audit, select_audits
from afterdesk.concurrency import run_concurrently
from afterdesk.operators.shaping import union_with_label
from afterdesk.plans.control.table_audits import CALL_COLUMNS, STATUS_COLUMNS
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.sinks.workbooks import MAX_SHEET_ROWS, read_workbooks, write_workbooks
from afterdesk.sources.tables import read_table

# Maps each finding to the sheet name that controllers expect.
SHEETS = {
    "status_mismatch": "Not_Ok_Status",
    "status_only": "OWI_Only",
    "case_only": "CRM_Only",
    "invalid_key": "Error",
    "missing_first_call": "bad_calls_FZ",
    "missing_callback": "bad_second_calls",
    "sla_breach": "bad_sla",
    "cancelled_call": "failed_calls",
}

_DAY_COLUMN = "finding_date"
_COLUMNS_BY_AUDIT = {"status": STATUS_COLUMNS, "call": CALL_COLUMNS}


def findings_workbook_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    max_sheet_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Export the status and call findings as XLSX workbooks and return the rows read back from them.

    Workbooks are written to ``<audit>_workbooks/finding_date=<day>``, with one sheet per finding;
    ``Error`` is omitted when empty. Timestamps lose their fractional seconds and empty strings
    become null. Text over the cell size limit is truncated, and the truncation is reported. A rerun
    overwrites the workbooks.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)

    def export_audit(audit: Audit, columns: Sequence[str]) -> DataFrame:
        findings = audit.run(
            *[read_table(spark, data_dir, table) for table in audit.tables], rules
        )
        findings_by_sheet = {
            SHEETS[name]: df.withColumn(
                _DAY_COLUMN, F.col(FINDING_TIME_COLUMNS[name]).cast("date")
            )
            for name, df in findings.items()
        }
        value_columns = [column for column in columns if column != "finding"]
        report_df = scratch.materialize(
            union_with_label(findings_by_sheet, "sheet").select(
                _DAY_COLUMN, "sheet", *value_columns
            )
        )
        report_name = f"{audit.name}_workbooks"
        optional_sheets = [SHEETS["invalid_key"]]
        write_workbooks(
            report_df,
            folder,
            report_name,
            _DAY_COLUMN,
            list(findings_by_sheet),
            optional_sheets,
            max_sheet_rows,
        )
        return read_workbooks(
            folder, report_name, _DAY_COLUMN, report_df.select(*value_columns).dtypes
        )

    export_tasks = [
        partial(export_audit, audit, _COLUMNS_BY_AUDIT[audit.name])
        for audit in select_audits(_COLUMNS_BY_AUDIT)
    ]
    return union_with_label(
        dict(zip(_COLUMNS_BY_AUDIT, run_concurrently(spark, *export_tasks))), "audit"
    )
