"""Streaming job that emits alerts for operations that breach the handling SLA."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits.calls import handling_delay, sla_breaches
from afterdesk.concurrency import run_concurrently
from afterdesk.folders import Folder
from afterdesk.operators.joins import without_match
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import BLOCKS, get_schema_ddl
from afterdesk.sinks.stored import AppendTable
from afterdesk.streaming.monitor import DEFAULT_DELIVERIES, StreamingMonitor

_ALERT_SCHEMA = "operation_id string, alerted_at timestamp_ntz, delay_seconds double"


class SlaMonitor(StreamingMonitor):
    """Appends an alert for each operation that breaches the SLA and has no existing alert."""

    tables = (BLOCKS,)
    oldest_first = True

    def __init__(self, inbox: Folder, folder: Folder, rules: Rules = DEFAULT_RULES):
        super().__init__(inbox, folder, rules)
        self.alerts = AppendTable(folder / "alerts", _ALERT_SCHEMA)
        self.without_id = AppendTable(
            folder / "breaches_without_id", get_schema_ddl(BLOCKS)
        )

    def catch_up(self) -> None:
        self._run(
            {"breaches": sla_breaches(self._stream(BLOCKS), self.rules)}, self._alert
        )

    def _alert(self, batch_id: int, breaches: DataFrame) -> None:
        has_id = F.col("operation_id").isNotNull()
        sort_key = F.struct("exported_at", -handling_delay())
        first_breaches = (
            breaches.where(has_id)
            .groupBy("operation_id")
            .agg(
                F.min("exported_at").alias("alerted_at"),
                F.min_by(handling_delay(), sort_key).alias("delay_seconds"),
            )
        )
        existing = self.alerts.read_matching(
            first_breaches, ["operation_id"], before=batch_id
        )
        new_alerts = without_match(first_breaches, existing, ["operation_id"])
        run_concurrently(
            self.spark,
            partial(self.alerts.append, batch_id, new_alerts),
            partial(self.without_id.append, batch_id, breaches.where(~has_id)),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_sla_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Emit one alert per operation that breaches the handling SLA, deduplicated across exports.

    Each alert records the time of the first export with a breach and the operation's longest delay
    in that export.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    monitor = SlaMonitor(folder / "inbox", folder, rules)
    return monitor.replay(data_dir, deliveries).finish()
