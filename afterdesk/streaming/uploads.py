"""Streaming ingestion of uploaded files."""

from functools import partial
from math import ceil
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.concurrency import run_concurrently
from afterdesk.folders import Folder
from afterdesk.operators.joins import lookup_join
from afterdesk.operators.running import with_global_row_number
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import UPLOADS, get_schema_ddl
from afterdesk.sinks.stored import MAX_BROADCAST_KEYS, AppendTable
from afterdesk.sources.layouts import LAYOUTS
from afterdesk.sources.tables import read_table
from afterdesk.sources.uploads import decode_uploads
from afterdesk.streaming.monitor import DEFAULT_DELIVERIES, StreamingMonitor

_CONTENT_KEY = ("kind", "digest")
_LEDGER_SCHEMA = (
    "file_id bigint, kind string, file_name string, uploaded_at timestamp_ntz, digest string, "
    "original_id bigint, outcome string, data_rows bigint, problem string"
)


class UploadLoader(StreamingMonitor):
    """Deduplicates uploads by content and appends their rows to the table for their kind.

    Every file is recorded in a ledger, where ``outcome`` is ``loaded``, ``copy`` or ``rejected``,
    and ``original_id`` identifies the file whose rows were loaded for that content.
    """

    tables = (UPLOADS,)

    def __init__(self, inbox: Folder, folder: Folder, rules: Rules = DEFAULT_RULES):
        super().__init__(inbox, folder, rules)
        self.ledger = AppendTable(folder / "ledger", _LEDGER_SCHEMA)
        quarantine_schema = f"{get_schema_ddl(UPLOADS)}, problem string"
        self.quarantine = AppendTable(folder / "quarantine", quarantine_schema)
        self.loaded = {
            kind: AppendTable(folder / layout.table, layout.schema)
            for kind, layout in LAYOUTS.items()
        }

    def catch_up(self) -> None:
        self._await(self._stream(UPLOADS), "arrivals", "append", self._load)

    def replay(self, data_dir: str, deliveries: int = DEFAULT_DELIVERIES) -> Self:
        """Replay stored uploads whose ``file_id`` is not yet in the inbox, regardless of age."""
        if deliveries < 1:
            raise ValueError("the number of deliveries must be at least 1")
        inbox_table = self._drop(UPLOADS)
        file_id = F.col("file_id")
        uploads = read_table(self.spark, data_dir, UPLOADS)
        delivered_ids = inbox_table.read().select(file_id)
        if inbox_table.batch_ids():
            # An earlier replay may have stopped after writing a batch but before processing it.
            self.catch_up()
        pending_ids = uploads.select(file_id).join(delivered_ids, "file_id", "anti")
        pending_ids = with_global_row_number(pending_ids, ["file_id"], "place")
        pending_count = pending_ids.count()
        # Cap the batch size so its IDs can be broadcast and file contents are never shuffled.
        batch_size = min(max(ceil(pending_count / deliveries), 1), MAX_BROADCAST_KEYS)
        for start in range(1, pending_count + 1, batch_size):
            file_ids = pending_ids.where(
                F.col("place").between(start, start + batch_size - 1)
            ).select(file_id)
            min_id, max_id = file_ids.agg(F.min(file_id), F.max(file_id)).first()
            uploads_in_range = uploads.where(file_id.between(min_id, max_id))
            batch_df = uploads_in_range.join(F.broadcast(file_ids), "file_id", "semi")
            self._deliver(len(inbox_table.batch_ids()), UPLOADS, batch_df)
            self.catch_up()
        return self

    def _load(self, uploads: DataFrame, batch_id: int) -> None:
        is_original = F.col("file_id") == F.col("original_id")
        is_rejected = F.col("problem").isNotNull()
        decoded = decode_uploads(uploads)
        files = decoded.verdicts().drop("content")
        known_originals = self.ledger.read_matching(
            files, _CONTENT_KEY, before=batch_id
        ).where(is_original)
        originals = (
            files.unionByName(
                known_originals.select(*_CONTENT_KEY, "original_id"),
                allowMissingColumns=True,
            )
            .groupBy(*_CONTENT_KEY)
            .agg(
                F.coalesce(F.min("original_id"), F.min("file_id")).alias("original_id")
            )
        )
        outcome = (
            F.when(is_rejected, "rejected")
            .when(is_original, "loaded")
            .otherwise("copy")
        )
        ledger_entries = lookup_join(files, originals, _CONTENT_KEY).withColumn(
            "outcome", outcome
        )
        duplicate_ids = (
            self.ledger.append(batch_id, ledger_entries)
            .where("outcome = 'copy'")
            .select("file_id")
        )

        def append_rows(kind: str) -> None:
            parsed_df = decoded.rows(kind, self.rules.time_layouts)
            self.loaded[kind].append(
                batch_id, parsed_df.join(duplicate_ids, "file_id", "anti")
            )

        run_concurrently(
            self.spark,
            partial(
                self.quarantine.append, batch_id, decoded.verdicts().where(is_rejected)
            ),
            *[partial(append_rows, kind) for kind in self.loaded],
        )

    def result(self) -> DataFrame:
        outcome = F.col("outcome")
        loaded_row_count = F.when(outcome == "loaded", F.col("data_rows")).otherwise(0)
        by_kind = self.ledger.read().groupBy("kind")
        return by_kind.agg(
            F.count("*").alias("files"),
            F.count_if(outcome == "rejected").alias("rejected"),
            F.count_if(outcome == "loaded").alias("loaded"),
            F.count_if(outcome == "copy").alias("copies"),
            F.sum(loaded_row_count).alias("data_rows"),
        )


def stream_export_inbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Ingest uploads as they arrive, deduplicated by content, and return a summary per kind."""
    folder = scratch.resolve_output_folder(spark, output_dir)
    monitor = UploadLoader(folder / "inbox", folder, rules)
    return monitor.replay(data_dir, deliveries).finish()
