"""Strict validation of timestamps that are exported as strings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.concurrency import run_concurrently
from afterdesk.folders import Folder
from afterdesk.functions.times import parse_timestamp_lenient
from afterdesk.operators.shaping import union_exports
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import CASES, CHANGES
from afterdesk.sinks.datasets import write_counted
from afterdesk.sources.tables import read_table

TIME_TEXT_COLUMNS = {CHANGES: "changed_at", CASES: "auth_at"}


class TimestampValidationError(ValueError):
    """Raised when strict validation finds unparseable timestamps."""


def _quarantine_invalid_times(
    data_dir: str, table: str, folder: Folder, layouts: Sequence[str]
) -> tuple[DataFrame, int]:
    raw_text = F.col(TIME_TEXT_COLUMNS[table])
    is_invalid = (
        raw_text.isNotNull() & parse_timestamp_lenient(raw_text, layouts).isNull()
    )
    df = read_table(folder.spark, data_dir, table)
    invalid_df, count = write_counted(
        df.where(is_invalid), folder, f"unreadable_{table}"
    )
    source_table = F.lit(table).alias("source_table")
    return (
        invalid_df.select(source_table, raw_text.alias("raw_text"), "exported_at"),
        count,
    )


def validate_time_texts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Report unparseable timestamps in changes and cases, which can affect which status is latest.

    Invalid rows are quarantined in one dataset per table. ``rules.time_layouts`` lists the accepted
    formats. With ``strict``, any invalid row raises :class:`TimestampValidationError` after the
    quarantine datasets are written.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    quarantine = partial(
        _quarantine_invalid_times, data_dir, folder=folder, layouts=rules.time_layouts
    )
    invalid_dfs, counts = zip(
        *run_concurrently(spark, *[partial(quarantine, t) for t in TIME_TEXT_COLUMNS])
    )
    if strict and any(counts):
        raise TimestampValidationError(
            f"{sum(counts)} rows have unreadable times, see {folder.path}"
        )
    return (
        union_exports(invalid_dfs)
        .groupBy("source_table", "raw_text")
        .agg(
            F.count("*").alias("bad_rows"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
        )
    )
