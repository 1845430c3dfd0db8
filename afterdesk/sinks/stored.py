"""Parquet tables that incremental and streaming jobs update one batch at a time.

Each batch is written to its own folder and is committed once Spark writes the ``_SUCCESS`` marker.
Partial writes are therefore invisible to readers, and replayed batches are skipped. A job that
updates several tables reads their state from *before* its batch, so it can be safely retried
after a failure between any two writes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.folders import Folder
from afterdesk.operators.history import top_n_per_key
from afterdesk.operators.joins import join_on
from afterdesk.sinks.datasets import read_parquet

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

MAX_BROADCAST_KEYS = 1_000_000

_BATCH_PREFIX = "batch-"


def _filter_to_batch_keys(
    history_df: DataFrame, batch_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Semi-join ``history_df`` to the keys of ``batch_df``.

    The first column must be a string or numeric; its min/max range is used for data skipping. The
    keys are counted and broadcast if there are at most ``MAX_BROADCAST_KEYS``, so a small batch
    never shuffles the history.
    """
    if not history_df.inputFiles():
        return history_df
    leading_key = F.col(columns[0])
    observation = Observation()
    keys_df = batch_df.select(*columns).distinct()
    keys_df = keys_df.observe(
        observation,
        F.count("*").alias("keys"),
        (F.count_if(leading_key.isNull()) > 0).alias("has_null"),
        F.min(leading_key).alias("least"),
        F.max(leading_key).alias("greatest"),
    )
    keys_df = scratch.materialize(keys_df)
    key_stats = observation.get
    if key_stats["keys"] <= MAX_BROADCAST_KEYS:
        keys_df = F.broadcast(keys_df)
    in_range = leading_key.between(key_stats["least"], key_stats["greatest"])
    candidates_df = history_df.where(
        in_range | (leading_key.isNull() & F.lit(key_stats["has_null"]))
    )
    return join_on(candidates_df, keys_df, columns, "left_semi")


@dataclass(frozen=True)
class AppendTable:
    """An append-only table stored as one folder per batch."""

    folder: Folder
    schema: str

    def has_batch(self, batch_id: int) -> bool:
        return (self._batch_folder(batch_id) / "_SUCCESS").exists()

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return committed batch ids in ascending order, optionally only those below ``before``."""
        names = set(self.folder.children())
        all_ids = sorted(
            int(n.removeprefix(_BATCH_PREFIX))
            for n in names
            if n.startswith(_BATCH_PREFIX)
        )
        candidate_ids = [id_ for id_ in all_ids if before is None or id_ < before]
        return [
            id_
            for id_ in candidate_ids
            if f"_finished-{id_}" in names or self.has_batch(id_)
        ]

    def last_batch_id(self, before: int | None = None) -> int | None:
        return max(self.batch_ids(before), default=None)

    def read_batches(self, *batch_ids: int) -> DataFrame:
        paths = [self._batch_folder(batch_id).path for batch_id in batch_ids]
        return read_parquet(self.folder.spark, paths, self.schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, optionally only those with an id below ``before``."""
        return self.read_batches(*self.batch_ids(before))

    def read_matching(
        self, lookup_df: DataFrame, columns: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Read the rows that match ``lookup_df`` on ``columns``."""
        return _filter_to_batch_keys(self.read(before), lookup_df, columns)

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return the stored batch."""
        if not self.has_batch(batch_id):
            projected_df = df.select(*self.read_batches().columns)
            writer = projected_df.write.mode("overwrite").option(
                SUCCESS_MARKER_OPTION, True
            )
            writer.parquet(self._batch_folder(batch_id).path)
            # A table-level commit marker saves readers from checking _SUCCESS in each batch folder.
            (self.folder / f"_finished-{batch_id}").create()
        return self.read_batches(batch_id)

    def move_batch(self, batch_id: int, target: "AppendTable") -> None:
        """Move a committed batch to ``target``, where its files become visible atomically."""
        target.folder.create()
        self._batch_folder(batch_id).move_to(target._batch_folder(batch_id))

    def _batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"{_BATCH_PREFIX}{batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key that supports batch upserts and deletes.

    A batch writes only changed rows, and reads resolve the latest version of each key. Every
    ``compact_every`` batches the current rows are compacted into a snapshot, after which older
    folders are no longer read. This bounds the number of versions per key and prevents hot keys.
    """

    def __init__(
        self, folder: Folder, schema: str, keys: Sequence[str], compact_every: int = 16
    ):
        versioned_schema = f"{schema}, _batch bigint, _withdrawn boolean"
        self._changes = AppendTable(folder / "changes", versioned_schema)
        self._snapshots = AppendTable(folder / "snapshots", versioned_schema)
        self._keys = list(keys)
        self._compact_every = compact_every

    def last_batch_id(self) -> int | None:
        return self._changes.last_batch_id()

    def next_batch_id(self) -> int:
        return max(self._changes.batch_ids(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table state prior to batch ``before``."""
        return self._current(self._versions(before))

    def read_matching(
        self,
        lookup_df: DataFrame,
        columns: Sequence[str],
        before: int | None = None,
        key_filter: Column | None = None,
    ) -> DataFrame:
        """Read the rows that match ``lookup_df`` on ``columns``, which must be key columns.

        Versions are filtered before deduplication, so only matching rows are shuffled.
        ``key_filter``, a predicate on the key columns, is pushed down to the scan.
        """
        versions_df = self._versions(before)
        if key_filter is not None:
            versions_df = versions_df.where(key_filter)
        return self._current(_filter_to_batch_keys(versions_df, lookup_df, columns))

    def keys_ever_matching(
        self, lookup_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Return a superset of the keys whose current row matches ``lookup_df`` on ``columns``."""
        return _filter_to_batch_keys(self._versions(None), lookup_df, columns).select(
            *self._keys
        )

    def upsert(
        self, batch_id: int, df: DataFrame, withdrawn: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``withdrawn``, then upsert ``df``, in a single batch.

        Batch ids must be increasing. Replaying a committed batch is a no-op.
        """
        changes_df = df.withColumn("_withdrawn", F.lit(False))
        if withdrawn is not None:
            tombstones_df = withdrawn.select(
                *self._keys, F.lit(True).alias("_withdrawn")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._apply(batch_id, changes_df)

    def revise(self, batch_id: int, df: DataFrame, condition: Column) -> None:
        """Upsert the rows of ``df`` that satisfy ``condition`` and delete its others, in one batch."""
        self._apply(batch_id, df.withColumn("_withdrawn", ~condition.eqNullSafe(True)))

    def _apply(self, batch_id: int, changes_df: DataFrame) -> None:
        committed_ids = self._changes.batch_ids()
        if batch_id in committed_ids:
            return
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"batch {batch_id} is older than the last applied, {committed_ids[-1]}"
            )
        batch_id_col = F.lit(batch_id).cast("bigint")
        self._changes.append(batch_id, changes_df.withColumn("_batch", batch_id_col))
        if (len(committed_ids) + 1) % self._compact_every == 0:
            snapshot_df = self.read().withColumns(
                {"_batch": batch_id_col, "_withdrawn": F.lit(False)}
            )
            self._snapshots.append(batch_id, snapshot_df)

    def _versions(self, before: int | None) -> DataFrame:
        batch_ids = self._changes.batch_ids(before)
        snapshot_id = self._snapshots.last_batch_id(before)
        if snapshot_id is None:
            return self._changes.read_batches(*batch_ids)
        changes_since_snapshot = self._changes.read_batches(
            *[id_ for id_ in batch_ids if id_ > snapshot_id]
        )
        return self._snapshots.read_batches(snapshot_id).unionByName(
            changes_since_snapshot
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        latest_df = top_n_per_key(
            versions_df, self._keys, [F.desc("_batch"), "_withdrawn"], 1, "_rank"
        )
        return latest_df.where(~F.col("_withdrawn")).drop(
            "_batch", "_withdrawn", "_rank"
        )
