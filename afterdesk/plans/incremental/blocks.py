"""Incrementally maintained table of the current state of each blocked operation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.folders import Folder
from afterdesk.operators.joins import join_on
from afterdesk.schemas import BLOCKS, COLUMN_TYPES, get_schema_ddl
from afterdesk.sinks.stored import AppendTable, KeyedTable
from afterdesk.sources.ledger import ExportLedger
from afterdesk.sources.tables import read_table

_COLUMNS = tuple(COLUMN_TYPES[BLOCKS])


class CurrentBlocks:
    """Stores each operation's deduplicated rows from the latest export that contains it."""

    def __init__(self, folder: Folder):
        schema = f"{get_schema_ddl(BLOCKS)}, first_exported_at timestamp_ntz"
        self.table = KeyedTable(folder / "current_blocks", schema, _COLUMNS)
        self.quarantine = AppendTable(
            folder / "blocks_without_id", get_schema_ddl(BLOCKS)
        )

    def merge_blocks(self, batch_id: int, blocks: DataFrame) -> None:
        """Merge a batch of complete exports, which may arrive out of order."""
        has_id = F.col("operation_id").isNotNull()
        self.quarantine.append(batch_id, blocks.where(~has_id))
        first_exported_at = F.col("exported_at").alias("first_exported_at")
        incoming = blocks.where(has_id).select(*_COLUMNS, first_exported_at)
        existing = self.table.read_matching(incoming, ["operation_id"], before=batch_id)
        existing = scratch.materialize(existing)
        versions = incoming.unionByName(existing)
        export_ranges = versions.groupBy("operation_id").agg(
            F.max("exported_at").alias("exported_at"),
            F.min("first_exported_at").alias("first_exported_at"),
        )
        deduplicated = versions.drop("first_exported_at").distinct()
        current = join_on(deduplicated, export_ranges, ["operation_id", "exported_at"])
        self.table.upsert(batch_id, current, withdrawn=existing)


def upsert_current_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert overlapping block exports so that each operation reflects its latest exported state.

    Rows without an operation id cannot be merged and are quarantined in ``blocks_without_id``.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    current_blocks = CurrentBlocks(folder)
    ledger = ExportLedger(folder / "current_blocks_ledger")
    ledger.apply(
        {BLOCKS: read_table(spark, data_dir, BLOCKS)},
        batches,
        current_blocks.merge_blocks,
    )
    return current_blocks.table.read()
