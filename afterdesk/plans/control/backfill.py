"""Daily backfill of the audits over historical exports."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits.catalog import run_all_audits
from afterdesk.concurrency import run_concurrently
from afterdesk.folders import Folder
from afterdesk.functions.times import (
    MINUTES_PER_DAY,
    minutes_interval,
    timestamp_ntz_literal,
)
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import DAILY_EXPORTS
from afterdesk.sinks.datasets import overwrite_day_partitions
from afterdesk.sinks.stored import KeyedTable
from afterdesk.sources.tables import period_fingerprints, read_table

_DAY_COLUMN = "export_date"
_COUNTS_SCHEMA = (
    f"{_DAY_COLUMN} date, finding string, finding_rows bigint, inputs string"
)


def _in_date_range(
    time_column: str, first_day: date | str, last_day: date | str
) -> Column:
    """Build a plain range filter on ``time_column``, which allows predicate pushdown."""
    end = timestamp_ntz_literal(last_day) + minutes_interval(MINUTES_PER_DAY)
    return (F.col(time_column) >= timestamp_ntz_literal(first_day)) & (
        F.col(time_column) < end
    )


def _write_finding(
    name: str, rows: DataFrame, days: Sequence[date], folder: Folder
) -> list[dict]:
    """Overwrite one finding's partitions for ``days`` and return its row count per day."""
    materialized = scratch.materialize(rows)
    counts_by_day = dict(materialized.groupBy(_DAY_COLUMN).count().collect())
    overwrite_day_partitions(
        materialized, folder, name, _DAY_COLUMN, emptied=set(days) - set(counts_by_day)
    )
    return [
        {_DAY_COLUMN: day, "finding": name, "finding_rows": counts_by_day.get(day, 0)}
        for day in days
    ]


def _audit_days(
    tables: Mapping[str, DataFrame], days: Sequence[date], folder: Folder, rules: Rules
) -> list[dict]:
    day_filter = _in_date_range("exported_at", days[0], days[-1]) & F.col(
        _DAY_COLUMN
    ).isin(*days)
    inputs = {name: df.where(day_filter) for name, df in tables.items()}
    findings = run_all_audits(inputs, rules, scope=[_DAY_COLUMN])
    write_tasks = [
        partial(_write_finding, *finding, days, folder) for finding in findings.items()
    ]
    return [
        row for rows in run_concurrently(folder.spark, *write_tasks) for row in rows
    ]


def backfill_daily_audits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    first_day: date | str = date.min,
    last_day: date | str = date.max,
    redo: bool = False,
    days_per_pass: int = 100,
) -> DataFrame:
    """Audit each export day independently and return the daily row counts of all ten findings.

    The day is an additional join key, so ``days_per_pass`` days share one pass over the data. Each
    finding is partitioned by ``export_date``. A day is complete once its counts are stored, and is
    then skipped until its rows or the rules change. ``redo`` reprocesses all days in range.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    counts_table = KeyedTable(
        folder / "daily_counts", _COUNTS_SCHEMA, [_DAY_COLUMN, "finding"]
    )
    in_range = _in_date_range(_DAY_COLUMN, first_day, last_day)
    tables = {
        name: read_table(spark, data_dir, name)
        .where(_in_date_range("exported_at", first_day, last_day))
        .withColumn(_DAY_COLUMN, F.col("exported_at").cast("date"))
        for name in DAILY_EXPORTS
    }
    fingerprints = period_fingerprints(tables, F.col(_DAY_COLUMN), rules)
    stored_counts = counts_table.read().where(in_range)
    stored_fingerprints = dict(
        stored_counts.select(_DAY_COLUMN, "inputs").distinct().collect()
    )
    changed_days = {
        day for day in fingerprints if stored_fingerprints.get(day) != fingerprints[day]
    }
    days = sorted({*fingerprints, *stored_fingerprints} if redo else changed_days)
    if stale_days := [day for day in days if day in stored_fingerprints]:
        counts_to_delete = stored_counts.where(F.col(_DAY_COLUMN).isin(stale_days))
        counts_table.upsert(
            counts_table.next_batch_id(),
            stored_counts.where(F.lit(False)),
            counts_to_delete,
        )
    for start in range(0, len(days), days_per_pass):
        batch_counts = _audit_days(
            tables, days[start : start + days_per_pass], folder, rules
        )
        rows = [
            {**row, "inputs": fingerprints.get(row[_DAY_COLUMN], "")}
            for row in batch_counts
        ]
        counts_table.upsert(
            counts_table.next_batch_id(),
            spark.createDataFrame(pa.Table.from_pylist(rows)),
        )
    return counts_table.read().where(in_range).drop("inputs")
