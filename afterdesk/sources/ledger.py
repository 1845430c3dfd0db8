"""Split tables into batches of complete exports and track which ones a job has applied.

An export is the set of rows in one table that share an ``exported_at``. Exports arrive daily, so
the ledger grows with the number of days rather than with data volume.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from afterdesk.folders import Folder
from afterdesk.functions.times import from_micros, to_micros
from afterdesk.operators.shaping import union_with_label

# Checksums are opt-in because they require scanning all columns of all exports on every run.
VERIFY_SETTING = "spark.afterdesk.verifyExports"


class ExportConflictError(ValueError):
    """Raised when an export conflicts with those that a job has already applied."""


@dataclass(frozen=True)
class ExportBatch:
    """A batch of complete exports, each as (table, time in microseconds, row count, checksum)."""

    id: int
    exports: Sequence[tuple[str, int, int, int | None]]

    def take(self, table: str, df: DataFrame) -> DataFrame:
        """Filter a table to this batch's rows. The time range is pushed down to the scan."""
        export_times = [
            export_time for name, export_time, *_ in self.exports if name == table
        ]
        if not export_times:
            return df.where(F.lit(False))
        exported_at = F.col("exported_at")
        in_range = exported_at.between(
            from_micros(min(export_times)), from_micros(max(export_times))
        )
        return df.where(in_range).where(to_micros(exported_at).isin(export_times))


def _build_conflict_error(
    table: str, export_time: int, reason: str
) -> ExportConflictError:
    exported_at = datetime(1970, 1, 1) + timedelta(microseconds=export_time)
    return ExportConflictError(
        f"the {table} export of {exported_at} {reason}; use a new folder"
    )


def _collect_export_stats(tables: Mapping[str, DataFrame]) -> list[Row]:
    """Collect each export's table, time, row count and, if ``VERIFY_SETTING`` is on, checksum."""

    def hash_rows(df: DataFrame) -> DataFrame:
        verify_enabled = (
            df.sparkSession.conf.get(VERIFY_SETTING, "false").lower() == "true"
        )
        row_hash = (
            F.hash(F.to_json(F.struct("*")))
            if verify_enabled
            else F.lit(None).cast("int")
        )
        return df.select("exported_at", row_hash.alias("hash"))

    hashed_df = union_with_label(
        {name: hash_rows(df) for name, df in tables.items()}, "table"
    )
    aggregations = [F.count("*").alias("rows"), F.sum("hash").alias("checksum")]
    stats_df = hashed_df.groupBy("table", "exported_at").agg(*aggregations)
    return stats_df.withColumn("exported_at", to_micros(F.col("exported_at"))).collect()


def get_pending_batches(
    tables: Mapping[str, DataFrame],
    applied_batches: Sequence[ExportBatch],
    num_batches: int,
    oldest_first: bool = False,
) -> list[ExportBatch]:
    """Split all unapplied exports, however old, into at most ``num_batches`` batches by time.

    Raises ``ExportConflictError`` if an applied export's row count has changed, or if its values
    have changed and ``VERIFY_SETTING`` was enabled in both runs. With ``oldest_first``, also raises
    if a new export is older than an applied export of the same table.
    """
    if num_batches < 1:
        raise ValueError("the number of batches must be at least 1")
    applied_stats = {
        (table, export_time): stats
        for batch in applied_batches
        for table, export_time, *stats in batch.exports
    }
    latest_time_by_table = dict(sorted(applied_stats))
    pending_exports = []
    for table, export_time, row_count, checksum in _collect_export_stats(tables):
        if (table, export_time) not in applied_stats:
            if oldest_first and export_time < latest_time_by_table.get(
                table, export_time
            ):
                raise _build_conflict_error(
                    table, export_time, "is older than one that was already applied"
                )
            pending_exports.append((table, export_time, row_count, checksum))
            continue
        applied_row_count, *applied_checksums = applied_stats[table, export_time]
        if applied_row_count != row_count:
            raise _build_conflict_error(
                table,
                export_time,
                f"had {applied_row_count} rows and now has {row_count}",
            )
        if len({checksum, *applied_checksums} - {None}) > 1:
            raise _build_conflict_error(
                table, export_time, "holds other values than when it was applied"
            )
    export_times = sorted({export_time for _, export_time, *_ in pending_exports})
    num_batches = min(num_batches, len(export_times))
    batch_index_by_time = {
        export_time: rank * num_batches // len(export_times)
        for rank, export_time in enumerate(export_times)
    }
    return [
        ExportBatch(
            len(applied_batches) + index,
            sorted(e for e in pending_exports if batch_index_by_time[e[1]] == index),
        )
        for index in range(num_batches)
    ]


@dataclass(frozen=True)
class ExportLedger:
    """Logs each batch's start and commit, so an interrupted batch reruns with the same exports."""

    folder: Folder
    oldest_first: bool = False

    def apply(
        self,
        tables: Mapping[str, DataFrame],
        num_batches: int,
        merge_fn: Callable[..., None],
    ) -> None:
        """Call ``merge_fn(batch_id, *table_dfs)`` for each batch of exports not yet committed."""

        def merge_and_commit(batch: ExportBatch) -> None:
            merge_fn(batch.id, *[batch.take(table, df) for table, df in tables.items()])
            self.folder.write_note(f"finished-{batch.id}.json", True)

        ledger_files = set(self.folder.children())
        started_batches = []
        while f"begun-{len(started_batches)}.json" in ledger_files:
            started_batches.append(
                ExportBatch(
                    **self.folder.read_note(f"begun-{len(started_batches)}.json")
                )
            )
        pending_batches = get_pending_batches(
            tables, started_batches, num_batches, self.oldest_first
        )
        if (
            started_batches
            and f"finished-{started_batches[-1].id}.json" not in ledger_files
        ):
            merge_and_commit(started_batches[-1])
        for batch in pending_batches:
            self.folder.publish_note(f"begun-{batch.id}.json", asdict(batch))
            merge_and_commit(batch)
