"""Helpers to union, project and count findings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterdesk.operators.shaping import union_with_label

Findings = dict[str, DataFrame]


def combine_findings(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Union all findings with a ``finding`` label column. Missing columns are filled with null."""
    return union_with_label(findings, "finding")


def select_report_columns(
    findings: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]
) -> Findings:
    """Select the given columns for each finding. Unlisted findings keep all their columns."""
    unknown = sorted(set(columns) - set(findings))
    if unknown:
        raise ValueError(f"unknown findings: {', '.join(unknown)}")
    return {name: df.select(*columns.get(name, ["*"])) for name, df in findings.items()}


def summarize_findings(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Return each finding's row count as ``finding_rows``, including zero counts."""
    count = F.count("*").alias("finding_rows")
    return combine_findings({name: df.agg(count) for name, df in findings.items()})
