"""Steps that span several audits or sources."""

from pyspark.sql import DataFrame, SparkSession

from afterdesk import scratch
from afterdesk.audits import findings
from afterdesk.audits.catalog import run_all_audits
from afterdesk.operators.shaping import union_with_label
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import BLOCKS, DAILY_EXPORTS
from afterdesk.sinks.datasets import write_dataset
from afterdesk.sources.tables import read_table
from afterdesk.sources.uploads import EXTRA_COLUMNS, load_uploads


def summarize_findings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count rows for all ten findings without publishing them, as a dry run for rule changes."""
    tables = {name: read_table(spark, data_dir, name) for name in DAILY_EXPORTS}
    return findings.summarize_findings(run_all_audits(tables, rules))


def union_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Union the blocks table with blocks uploaded by branch offices, for a bank-wide audit.

    ``origin`` is ``table`` or ``upload``. Columns missing from one source are filled with nulls.
    The job writes ``all_blocks`` and lists any skipped workbooks.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    (uploaded_df,) = load_uploads(data_dir, ["block"], folder, rules)
    blocks_by_origin = {
        "table": read_table(spark, data_dir, BLOCKS),
        "upload": uploaded_df,
    }
    combined_df = union_with_label(blocks_by_origin, "origin").drop(
        EXTRA_COLUMNS, "other_columns"
    )
    return write_dataset(combined_df, folder, "all_blocks")
