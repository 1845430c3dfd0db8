"""Streaming job that emits final alerts for missing first calls."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import calls
from afterdesk.concurrency import run_concurrently
from afterdesk.folders import Folder
from afterdesk.functions.times import minutes_interval, timestamp_ntz_literal
from afterdesk.operators.joins import without_match
from afterdesk.operators.temporal import epoch_day, first_event_within
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import BLOCKS, CALLS, get_schema_ddl
from afterdesk.sinks.stored import AppendTable
from afterdesk.streaming.monitor import (
    DEFAULT_DELIVERIES,
    DEFAULT_LATENESS_HOURS,
    StreamingMonitor,
    is_within_allowed_lateness,
)

_DUTY_COLUMNS = ("operation_id", *calls.FIRST_CALL_REQUIREMENT_COLUMNS)
_DUTY_SCHEMA = (
    "operation_id string, phone string, agent string, blocked_at timestamp_ntz, "
    "call_deadline timestamp_ntz"
)
# Spark can push filters down to Parquet on an integer day, but not on a timestamp_ntz.
_CALL_SCHEMA = "phone string, agent string, started_at timestamp_ntz, day int"


class FirstCallMonitor(StreamingMonitor):
    """Buffers each uncalled block until a matching call can no longer arrive on time.

    A stream-stream join does not work here: it needs a fixed bound on the length of a block's
    window, and it would pair every block for a hot key, such as a switchboard number, with every
    call to it. Pending blocks are stored in a table instead, and the allowed lateness bounds that
    state just as a watermark would.
    """

    tables = (BLOCKS, CALLS)
    oldest_first = True

    def __init__(
        self,
        inbox: Folder,
        folder: Folder,
        rules: Rules = DEFAULT_RULES,
        lateness_hours: int = DEFAULT_LATENESS_HOURS,
    ):
        super().__init__(inbox, folder, rules)
        self.lateness_hours = lateness_hours
        self.blocks_set_aside = AppendTable(
            folder / "blocks_set_aside", get_schema_ddl(BLOCKS)
        )
        self.calls_set_aside = AppendTable(
            folder / "calls_set_aside", get_schema_ddl(CALLS)
        )
        self.calls = AppendTable(folder / "calls", _CALL_SCHEMA)
        # Each batch is a full snapshot of the uncalled blocks, so only the latest one is read.
        self.uncalled = AppendTable(
            folder / "uncalled", f"{_DUTY_SCHEMA}, overdue boolean"
        )
        # Micro-batch n appends with ID 2n, reserving 2n + 1 for a subsequent finish().
        self.alerts = AppendTable(folder / "alerts", _DUTY_SCHEMA)

    def catch_up(self) -> None:
        self._run(
            {"blocks": self._stream(BLOCKS), "attempts": self._stream(CALLS)},
            self._merge,
        )

    def _merge(self, batch_id: int, blocks: DataFrame, attempts: DataFrame) -> None:
        block_on_time = is_within_allowed_lateness("blocked_at", self.lateness_hours)
        call_on_time = is_within_allowed_lateness("started_at", self.lateness_hours)
        new_calls = calls.clean_calls(attempts.where(call_on_time), self.rules).select(
            "phone", "agent", "started_at", epoch_day(F.col("started_at")).alias("day")
        )
        new_blocks = calls.clean_blocks(blocks.where(block_on_time), self.rules)
        pending_blocks = self._waiting(self.uncalled.last_batch_id(before=batch_id))
        required_calls = (
            calls.first_call_required(new_blocks, self.rules)
            .where(F.col("call_deadline").isNotNull())
            .select(*_DUTY_COLUMNS, F.col("blocked_at").alias("new_block_at"))
            .unionByName(pending_blocks, allowMissingColumns=True)
        )
        # Write first to populate the batch cache, or each concurrent job would scan the exports.
        self.calls.append(batch_id, new_calls)
        (min_blocked_at, min_new_blocked_at), (max_exported_at,), *_ = run_concurrently(
            self.spark,
            required_calls.agg(F.min("blocked_at"), F.min("new_block_at")).first,
            attempts.agg(F.max("exported_at")).first,
            partial(
                self.blocks_set_aside.append, batch_id, blocks.where(~block_on_time)
            ),
            partial(
                self.calls_set_aside.append, batch_id, attempts.where(~call_on_time)
            ),
        )
        # Pending blocks were already checked against earlier calls; only new ones need a lookback.
        candidate_calls = new_calls.unionByName(
            self._earlier_calls(batch_id, min_new_blocked_at)
        )
        unmatched = self._judge(
            required_calls.select(*_DUTY_COLUMNS),
            candidate_calls,
            min_blocked_at,
            max_exported_at,
        )
        self._alert(
            2 * batch_id, self.uncalled.append(batch_id, unmatched).where("overdue")
        )

    def _earlier_calls(self, batch_id: int, since: datetime | None) -> DataFrame:
        """Read earlier batches' calls from ``since`` onward, including rows with a null ``day``."""
        day = F.col("day")
        start = timestamp_ntz_literal(since)
        pruned = self.calls.read(before=batch_id).where(
            day.isNull() | (day >= epoch_day(start))
        )
        return pruned.where(F.col("started_at") >= start)

    def _judge(
        self,
        required_calls: DataFrame,
        candidate_calls: DataFrame,
        min_blocked_at: datetime | None,
        max_exported_at: datetime | None,
    ) -> DataFrame:
        """Return unmatched blocks, flagged ``overdue`` if any future match would be too late."""
        recent_calls = candidate_calls.where(
            F.col("started_at") >= timestamp_ntz_literal(min_blocked_at)
        )
        events = calls.build_call_events(recent_calls, ["phone", "agent"], self.rules)
        deadline = F.col("call_deadline")
        is_overdue = deadline + minutes_interval(
            60 * self.lateness_hours
        ) < timestamp_ntz_literal(max_exported_at)
        return (
            first_event_within(
                required_calls, events, F.col("blocked_at"), deadline, "called_at"
            )
            .where(F.col("called_at").isNull())
            .select(*_DUTY_COLUMNS, is_overdue.eqNullSafe(True).alias("overdue"))
            .distinct()
        )

    def _waiting(self, batch_id: int | None) -> DataFrame:
        uncalled = self.uncalled.read_batches(*([] if batch_id is None else [batch_id]))
        return uncalled.where(~F.col("overdue")).drop("overdue")

    def _alert(self, alert_batch_id: int, missing_calls: DataFrame) -> None:
        existing = self.alerts.read_matching(
            missing_calls, _DUTY_COLUMNS, before=alert_batch_id
        )
        self.alerts.append(
            alert_batch_id, without_match(missing_calls, existing, _DUTY_COLUMNS)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def finish(self) -> DataFrame:
        """Flush pending blocks as alerts, since no more calls will arrive."""
        last_id = self.uncalled.last_batch_id()
        if last_id is not None:
            self._alert(2 * last_id + 1, self._waiting(last_id))
        return self.result()


def stream_missing_first_calls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    deliveries: int = DEFAULT_DELIVERIES,
    lateness_hours: int = DEFAULT_LATENESS_HOURS,
) -> DataFrame:
    """Emit one final alert for each block that is still uncalled after the allowed lateness.

    Blocks and calls exported more than ``lateness_hours`` after their event time are quarantined.
    Each block is evaluated independently: a call for one does not clear others with the same
    operation ID.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    monitor = FirstCallMonitor(folder / "inbox", folder, rules, lateness_hours)
    return monitor.replay(data_dir, deliveries).finish()
