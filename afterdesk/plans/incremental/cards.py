"""Incrementally maintained table of the latest manual status of each card."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import status
from afterdesk.folders import Folder
from afterdesk.functions.identifiers import parse_txn_id
from afterdesk.operators.history import latest_per_key, top_n_per_key
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import CHANGES
from afterdesk.sinks.stored import KeyedTable
from afterdesk.sources.ledger import ExportLedger
from afterdesk.sources.tables import read_table

_CHANGE_COLUMNS = ("src_order", "changed_at", "new_status", "txn_key")
_CHANGE_SCHEMA = (
    "src_order bigint, changed_at timestamp_ntz, new_status string, txn_key string"
)
_SCHEMA = f"pan string, {_CHANGE_SCHEMA}, txn_id bigint, newest_two array<struct<{_CHANGE_SCHEMA}>>"


class LatestCardStatus:
    """Stores one row per card with its two latest changes, enough to merge late-arriving data."""

    def __init__(self, folder: Folder, rules: Rules = DEFAULT_RULES):
        self.table = KeyedTable(folder / "latest_card_status", _SCHEMA, ["pan"])
        self._rules = rules

    def merge_changes(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert the cards affected by a batch of raw status changes."""
        incoming = status.prepare_manual_changes(changes, self._rules).select(
            "pan", *_CHANGE_COLUMNS
        )
        existing = (
            self.table.read_matching(incoming, ["pan"], before=batch_id)
            .select("pan", F.inline("newest_two"))
            .dropna(subset=["src_order"])
        )
        # A replayed change duplicates its stored copy, so keep four rows to get two distinct ones.
        order = status.latest_first_order()
        candidates = top_n_per_key(
            incoming.unionByName(existing), ["pan"], order, 4, "rank"
        )
        change_struct = F.struct(*_CHANGE_COLUMNS)
        latest = latest_per_key(
            candidates.drop("rank").distinct(), ["pan"], order, runner_up=change_struct
        )
        self.table.upsert(
            batch_id,
            latest.withColumn("newest_two", F.array(change_struct, "runner_up"))
            .withColumn("txn_key", F.coalesce("txn_key", "runner_up.txn_key"))
            .withColumn("txn_id", parse_txn_id(F.col("txn_key"))),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("newest_two")


def upsert_latest_card_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    batches: int = 3,
) -> DataFrame:
    """Upsert each card's latest manual status and transaction id into a persisted table.

    A late-arriving change never overwrites a newer one, but it can become the second-latest
    change, whose ``txn_key`` is used when the latest change has none.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    folder.pin_settings("latest_card_status", asdict(rules))
    card_status = LatestCardStatus(folder, rules)
    ledger = ExportLedger(folder / "card_status_ledger")
    ledger.apply(
        {CHANGES: read_table(spark, data_dir, CHANGES)},
        batches,
        card_status.merge_changes,
    )
    return card_status.read()
