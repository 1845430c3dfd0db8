"""Base class for streaming jobs: inbox ingestion, checkpointing and replay of past exports."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.concurrency import run_concurrently
from afterdesk.folders import Folder
from afterdesk.functions.times import minutes_interval
from afterdesk.operators.shaping import union_exports
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import get_schema_ddl
from afterdesk.session import apply_defaults
from afterdesk.sinks.stored import AppendTable
from afterdesk.sources.ledger import ExportLedger
from afterdesk.sources.tables import read_table

BATCH_BYTES_SETTING = "spark.afterdesk.microBatchBytes"
DEFAULT_BATCH_BYTES = 64 * 2**30
DEFAULT_DELIVERIES = 3
DEFAULT_LATENESS_HOURS = 7 * 24


def is_within_allowed_lateness(event_time_col: str, lateness_hours: int) -> Column:
    """Check that a row has a non-null event time and was exported within the allowed lateness."""
    cutoff = F.col("exported_at") - minutes_interval(60 * lateness_hours)
    return (F.col(event_time_col) >= cutoff).eqNullSafe(True)


class StreamingMonitor(ABC):
    """A Structured Streaming job that reads exports from an inbox folder.

    Exports must land as complete Parquet files, anywhere under ``<inbox>/<table>``.
    Each :meth:`catch_up` processes the files added since the previous run and then stops, which
    suits daily deliveries better than a long-running query that holds executors. Checkpoints and
    results are stored in ``folder``, so a new process resumes without losing or duplicating rows.

    Attributes:
        tables: The monitor's input tables.
        oldest_first: Whether emitted results are final, which requires each table's exports to
            arrive in order and never be split across micro-batches. Other monitors process a
            backlog in size-limited micro-batches.
    """

    tables: ClassVar[tuple[str, ...]]
    oldest_first: ClassVar[bool] = False

    def __init__(self, inbox: Folder, folder: Folder, rules: Rules = DEFAULT_RULES):
        self.spark = apply_defaults(folder.spark)
        self.inbox = inbox
        self.folder = folder
        self.rules = rules

    @abstractmethod
    def catch_up(self) -> None:
        """Process all new files in the inbox."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def finish(self) -> DataFrame:
        """Signal the end of the input streams and return the final result."""
        return self.result()

    def replay(self, data_dir: str, deliveries: int = DEFAULT_DELIVERIES) -> Self:
        """Replay stored exports through the inbox in arrival order.

        Use this to backfill a monitor. Previously delivered exports are skipped and all others are
        delivered. If ``oldest_first`` is set, an out-of-order export raises an error.
        """

        def process_delivery(batch_id: int, *exports: DataFrame) -> None:
            writes = [
                partial(self._deliver, batch_id, *pair)
                for pair in zip(self.tables, exports)
            ]
            run_concurrently(self.spark, *writes)
            self.catch_up()

        self._pin_settings()
        sources = {
            table: read_table(self.spark, data_dir, table) for table in self.tables
        }
        ExportLedger(self.inbox / "_ledger", self.oldest_first).apply(
            sources, deliveries, process_delivery
        )
        return self

    def _pin_settings(self) -> None:
        int_attrs = {
            name: value for name, value in vars(self).items() if isinstance(value, int)
        }
        self.folder.pin_settings(
            type(self).__name__, {**asdict(self.rules), **int_attrs}
        )

    def _drop(self, table: str) -> AppendTable:
        return AppendTable(self.inbox / table, get_schema_ddl(table))

    def _deliver(self, batch_id: int, table: str, df: DataFrame) -> None:
        """Stage a delivery, then move it into the inbox so streams never see a partial write."""
        inbox_table = self._drop(table)
        if not inbox_table.has_batch(batch_id):
            staging_table = AppendTable(
                self.inbox / "_incoming" / table, inbox_table.schema
            )
            staging_table.append(batch_id, df)
            staging_table.move_batch(batch_id, inbox_table)

    def _stream(self, table: str) -> DataFrame:
        return self._stream_folder(self.inbox / table, get_schema_ddl(table))

    def _stream_folder(self, folder: Folder, schema: str) -> DataFrame:
        folder.create()
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        if not self.oldest_first:
            max_bytes = self.spark.conf.get(
                BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
            )
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return reader.parquet(folder.path)

    def _run(
        self, streams: Mapping[str, DataFrame], merge: Callable[..., None]
    ) -> None:
        """Call ``merge(batch_id, **dfs)`` on each micro-batch, with one keyword per stream name.

        The streams are unioned into one query so that they share batch IDs and a checkpoint.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                dfs = {
                    n: batch_df.where(F.col(n).isNotNull()).select(f"{n}.*")
                    for n in streams
                }
                merge(batch_id, **dfs)
            finally:
                batch_df.unpersist()

        tagged = [
            stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
        ]
        self._await(union_exports(tagged), "arrivals", "append", process_batch)

    def _run_aggregation(
        self, aggregated_df: DataFrame, merge: Callable[[int, DataFrame], None]
    ) -> None:
        """Call ``merge(batch_id, updated_df)`` with the groups updated by each micro-batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark commits aggregation state when the batch is consumed, so evaluate it only once.
            updated_df, count = scratch.materialize_with_count(batch_df)
            if count:
                merge(batch_id, updated_df)

        self._await(aggregated_df, "aggregation", "update", process_batch)

    def _await(
        self,
        stream: DataFrame,
        name: str,
        output_mode: str,
        sink: Callable[[DataFrame, int], None],
    ) -> None:
        self._pin_settings()
        query = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", (self.folder / "_checkpoints" / name).path)
            .foreachBatch(sink)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
