"""Write audit findings and their summary."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from afterdesk.concurrency import run_concurrently
from afterdesk.folders import Folder
from afterdesk.sinks.datasets import write_counted

logger = logging.getLogger(__name__)


def summary_file_name(audit: str) -> str:
    """Return the name of the JSON file that marks an audit's output as complete."""
    return f"{audit}_summary.json"


def report_outcome(
    folder: Folder, audit: str, finding_rows: Mapping[str, int], **details: object
) -> None:
    """Write the audit summary alongside its findings and log whether the audit passed."""
    all_clear = not any(finding_rows.values())
    summary = {"all_clear": all_clear, "finding_rows": dict(finding_rows), **details}
    folder.write_note(summary_file_name(audit), summary)
    if all_clear:
        logger.info("The %s audit is all clear", audit)
    else:
        logger.info("The %s audit found %s", audit, summary["finding_rows"])


def write_findings(
    findings: Mapping[str, DataFrame], folder: Folder, audit: str, **details: object
) -> dict[str, DataFrame]:
    """Write each finding to its own dataset, even if empty, and return the written DataFrames.

    The summary, including any ``details``, is written last.
    """
    write_tasks = [
        partial(write_counted, df, folder, name) for name, df in findings.items()
    ]
    results = dict(zip(findings, run_concurrently(folder.spark, *write_tasks)))
    report_outcome(
        folder, audit, {name: count for name, (_, count) in results.items()}, **details
    )
    return {name: df for name, (df, _) in results.items()}
