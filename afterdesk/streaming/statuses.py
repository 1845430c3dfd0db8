"""Streaming version of the status audit that maintains the current set of mismatches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import status
from afterdesk.concurrency import run_concurrently
from afterdesk.folders import Folder
from afterdesk.operators.joins import lookup_join
from afterdesk.plans.incremental.cards import LatestCardStatus
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import CASES, CHANGES
from afterdesk.sinks.stored import AppendTable, KeyedTable
from afterdesk.streaming.monitor import DEFAULT_DELIVERIES, StreamingMonitor

_VERDICT_COLUMNS = ("txn_id", "card_state", "fraud_flag")
_VERDICTS_SCHEMA = "txn_id bigint, card_state string, fraud_flag string, cases bigint"
_MISMATCH_SCHEMA = (
    "pan string, src_order bigint, changed_at timestamp_ntz, new_status string, txn_id bigint, "
    "cases bigint, breaking_cases bigint"
)


class StatusMismatchMonitor(StreamingMonitor):
    """Re-evaluates a card whenever it changes or a case with its transaction ID arrives."""

    tables = (CHANGES, CASES)

    def __init__(self, inbox: Folder, folder: Folder, rules: Rules = DEFAULT_RULES):
        super().__init__(inbox, folder, rules)
        self.cards = LatestCardStatus(folder, rules)
        self.verdicts = AppendTable(folder / "case_verdicts", _VERDICTS_SCHEMA)
        self.mismatches = KeyedTable(
            folder / "status_mismatches", _MISMATCH_SCHEMA, ["pan"]
        )

    def catch_up(self) -> None:
        changes = self._stream(CHANGES).select("src_order", *status.CHANGE_COLUMNS)
        cases = (
            self._stream(CASES)
            .select(*_VERDICT_COLUMNS)
            .where(F.col("txn_id").isNotNull())
        )
        self._run({"changes": changes, "cases": cases}, self._merge)

    def _merge(self, batch_id: int, changes: DataFrame, cases: DataFrame) -> None:
        verdict_counts = cases.groupBy(*_VERDICT_COLUMNS).agg(
            F.count("*").alias("cases")
        )
        _, new_verdicts = run_concurrently(
            self.spark,
            partial(self.cards.merge_changes, batch_id, changes),
            partial(self.verdicts.append, batch_id, verdict_counts),
        )
        matched_pans = self.cards.table.keys_ever_matching(new_verdicts, ["txn_id"])
        affected_cards = self.cards.table.read_matching(
            changes.select("pan").union(matched_pans), ["pan"]
        )
        affected_cards = scratch.materialize(affected_cards.drop("newest_two"))
        case_totals = self._case_totals(
            self.verdicts.read_matching(affected_cards, ["txn_id"])
        )
        cards_with_totals = lookup_join(
            affected_cards, case_totals, ["txn_id"], match_nulls=False
        )
        conflict_count = F.try_element_at("breaking_by_status", "new_status")
        self.mismatches.revise(
            batch_id,
            cards_with_totals.withColumn("breaking_cases", conflict_count),
            F.col("breaking_cases") > 0,
        )

    def _case_totals(self, verdicts: DataFrame) -> DataFrame:
        """Count the cases per transaction, and how many of them contradict each status."""
        contradicted_statuses = status.contradicted_statuses(self.rules)
        rule_statuses = sorted({rule.status for rule in self.rules.status_rules})
        conflict_counts = [
            F.sum(F.when(F.array_contains(contradicted_statuses, s), F.col("cases")))
            for s in rule_statuses
        ]
        conflicts_by_status = F.map_from_arrays(
            F.lit(rule_statuses), F.array(*conflict_counts)
        )
        return verdicts.groupBy("txn_id").agg(
            F.sum("cases").alias("cases"),
            conflicts_by_status.alias("breaking_by_status"),
        )

    def result(self) -> DataFrame:
        return self.mismatches.read()


def stream_status_mismatches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Maintain a table of the cards whose latest status contradicts one of their cases.

    Late-arriving rows are never dropped. A card is removed from the table when a later change
    resolves the mismatch or leaves the card with no matching case.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    monitor = StatusMismatchMonitor(folder / "inbox", folder, rules)
    return monitor.replay(data_dir, deliveries).finish()
