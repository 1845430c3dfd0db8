"""Streaming job that tracks promised callbacks that are still open."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import calls
from afterdesk.concurrency import run_concurrently
from afterdesk.folders import Folder
from afterdesk.functions.times import timestamp_ntz_literal
from afterdesk.operators.joins import without_match
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import BLOCKS, CALLS
from afterdesk.sinks.stored import AppendTable, KeyedTable
from afterdesk.streaming.monitor import DEFAULT_DELIVERIES, StreamingMonitor

_OPERATION_KEY = ("operation_id",)
_PROMISE_SCHEMA = (
    "operation_id string, phone string, handled_at timestamp_ntz, closed_at timestamp_ntz, "
    "promised_minute int"
)
_OUTPUT_SCHEMA = (
    "operation_id string, promise_rows bigint, promised_since timestamp_ntz"
)


class OpenCallbackMonitor(StreamingMonitor):
    """Matches new promises and calls against each other and against earlier rows, by phone."""

    tables = (BLOCKS, CALLS)

    def __init__(self, inbox: Folder, folder: Folder, rules: Rules = DEFAULT_RULES):
        super().__init__(inbox, folder, rules)
        self.promises = AppendTable(folder / "promises", _PROMISE_SCHEMA)
        self.calls = AppendTable(
            folder / "calls", "phone string, started_at timestamp_ntz"
        )
        self.met = AppendTable(folder / "met_operations", "operation_id string")
        self.open_callbacks = KeyedTable(
            folder / "open_callbacks", _OUTPUT_SCHEMA, _OPERATION_KEY
        )

    def catch_up(self) -> None:
        blocks = calls.clean_blocks(self._stream(BLOCKS), self.rules)
        promises = (
            calls.filter_callback_required(blocks, self.rules)
            .where(F.col("operation_id").isNotNull())
            .select(*_OPERATION_KEY, *calls.CALLBACK_REQUIREMENT_COLUMNS)
        )
        attempts = calls.clean_calls(self._stream(CALLS), self.rules).select(
            "phone", "started_at"
        )
        self._run({"promises": promises, "attempts": attempts}, self._merge)

    def _merge(self, batch_id: int, promises: DataFrame, attempts: DataFrame) -> None:
        new_promises, new_calls, (min_handled_at,), (min_started_at,) = (
            run_concurrently(
                self.spark,
                partial(self.promises.append, batch_id, promises),
                partial(self.calls.append, batch_id, attempts),
                promises.agg(F.min("handled_at")).first,
                attempts.agg(F.min("started_at")).first,
            )
        )
        old_promises, old_calls, same_operation_promises, already_fulfilled = (
            run_concurrently(
                self.spark,
                partial(self.promises.read_matching, new_calls, ["phone"], batch_id),
                partial(self.calls.read_matching, new_promises, ["phone"], batch_id),
                partial(
                    self.promises.read_matching, new_promises, _OPERATION_KEY, batch_id
                ),
                partial(self.met.read_matching, new_promises, _OPERATION_KEY, batch_id),
            )
        )
        active_promises = old_promises.where(
            F.col("closed_at") >= timestamp_ntz_literal(min_started_at)
        )
        recent_calls = old_calls.where(
            F.col("started_at") >= timestamp_ntz_literal(min_handled_at)
        )
        fulfilled = calls.callbacks_made(
            new_promises.unionByName(active_promises),
            new_calls.unionByName(recent_calls),
            self.rules,
        )
        newly_fulfilled = self.met.append(
            batch_id, fulfilled.select(*_OPERATION_KEY).distinct()
        )

        operations = (
            new_promises.unionByName(same_operation_promises)
            .groupBy(*_OPERATION_KEY)
            .agg(
                F.count("*").alias("promise_rows"),
                F.min("handled_at").alias("promised_since"),
            )
        )
        still_open = without_match(
            operations, newly_fulfilled.union(already_fulfilled), _OPERATION_KEY
        )
        self.open_callbacks.upsert(batch_id, still_open, withdrawn=newly_fulfilled)

    def result(self) -> DataFrame:
        return self.open_callbacks.read()


def stream_open_callbacks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Maintain a table of operations that have promised callbacks, none of them fulfilled.

    Late rows are never dropped, and a call may arrive before the promise it fulfills.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    monitor = OpenCallbackMonitor(folder / "inbox", folder, rules)
    return monitor.replay(data_dir, deliveries).finish()
