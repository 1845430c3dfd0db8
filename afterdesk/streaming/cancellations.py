"""Streaming job that counts cancelled calls per agent in sliding windows."""

from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits.calls import CALL_COLUMNS, exclude_phone_prefix, is_cancelled
from afterdesk.folders import Folder
from afterdesk.functions.identifiers import strip_agent_prefix
from afterdesk.functions.times import from_micros, to_micros
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import CALLS, get_schema_ddl
from afterdesk.session import new_session_with_defaults
from afterdesk.sinks.stored import AppendTable, KeyedTable
from afterdesk.streaming.monitor import (
    DEFAULT_DELIVERIES,
    DEFAULT_LATENESS_HOURS,
    StreamingMonitor,
    is_within_allowed_lateness,
)

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "30 minutes"

_WINDOWS_SCHEMA = (
    "agent string, window_start timestamp_ntz, calls bigint, failed_calls bigint, "
    "cancelled_calls bigint"
)

# Each catch_up() runs a single micro-batch, and the next run reopens the state stores.
_CATCH_UP_DEFAULTS = {
    # A no-data micro-batch would only evict expired state, which the next delivery does anyway.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Snapshot and unload each store on commit, so it is neither left open nor rebuilt from deltas.
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": "1",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def _event_time(column: str) -> Column:
    """Interpret a ``timestamp_ntz`` column as UTC, since watermarks require ``timestamp``."""
    return F.timestamp_micros(to_micros(F.col(column)))


class CancelledCallMonitor(StreamingMonitor):
    """Filters calls in one query, then deduplicates and counts them under a watermark in another.

    The first query also removes duplicates within a micro-batch using map-side aggregation.
    Streaming deduplication has no such step, so a heavily duplicated row would overload one task.
    """

    tables = (CALLS,)
    oldest_first = True

    def __init__(
        self,
        inbox: Folder,
        folder: Folder,
        rules: Rules = DEFAULT_RULES,
        lateness_hours: int = DEFAULT_LATENESS_HOURS,
    ):
        super().__init__(inbox, folder, rules)
        self.spark = new_session_with_defaults(self.spark, _CATCH_UP_DEFAULTS)
        # A stream can define two watermarks only if all operators use the global (minimum) one.
        self.spark.conf.set(
            "spark.sql.streaming.statefulOperator.allowMultiple", "false"
        )
        self.lateness_hours = lateness_hours
        self.set_aside = AppendTable(folder / "calls_set_aside", get_schema_ddl(CALLS))
        self.admitted = AppendTable(folder / "admitted_calls", get_schema_ddl(CALLS))
        self.windows = KeyedTable(
            folder / "windows", _WINDOWS_SCHEMA, ["agent", "window_start"]
        )

    def catch_up(self) -> None:
        self._run({"attempts": self._stream(CALLS)}, self._admit)
        self._run_aggregation(self._window_counts(), self.windows.upsert)

    def _admit(self, batch_id: int, attempts: DataFrame) -> None:
        is_on_time = is_within_allowed_lateness("started_at", self.lateness_hours)
        valid_calls = (
            exclude_phone_prefix(attempts, self.rules)
            .where(is_on_time & F.col("agent").isNotNull())
            .groupBy(*CALL_COLUMNS)
            .agg(
                F.min("src_order").alias("src_order"),
                F.max("exported_at").alias("exported_at"),
            )
        )
        # The first write populates the batch cache. Concurrent writes would both scan the exports.
        self.set_aside.append(batch_id, attempts.where(~is_on_time))
        self.admitted.append(batch_id, valid_calls)

    def _sources_in_checkpoint(self) -> int:
        """Return the number of file sources in the window query's last micro-batch, or 0."""
        offsets_dir = self.folder / "_checkpoints/aggregation/offsets"
        last_batch = max(
            filter(str.isdigit, offsets_dir.children()), key=int, default=None
        )
        if last_batch is None:
            return 0
        with closing(
            offsets_dir.file_system().open((offsets_dir / last_batch).hadoop_path())
        ) as f:
            return bytes(f.readAllBytes()).count(b'"logOffset"')

    def _window_counts(self) -> DataFrame:
        valid_calls = self._stream_folder(self.admitted.folder, self.admitted.schema)
        # A checkpoint that lists the source twice needs both to resume. The second adds no rows.
        if self._sources_in_checkpoint() == 2:
            valid_calls = valid_calls.union(valid_calls.where(F.col("agent").isNull()))
        # Add a second: a watermark drops rows exactly on the boundary, but _admit accepts them.
        watermark_delay = f"{self.lateness_hours} hours 1 second"
        # Spark uses the minimum watermark of a query. The first one caps it by export time, so a
        # single future-dated call cannot cause other calls to be dropped as late.
        watermarked = (
            valid_calls.withColumn("export_time", _event_time("exported_at"))
            .withWatermark("export_time", watermark_delay)
            .withColumn("event_time", _event_time("started_at"))
            .withWatermark("event_time", watermark_delay)
        )
        agent = strip_agent_prefix(F.col("agent"), self.rules.agent_prefix_width).alias(
            "agent"
        )
        return (
            watermarked.dropDuplicates([*CALL_COLUMNS, "event_time"])
            .groupBy(agent, F.window("event_time", WINDOW_LENGTH, WINDOW_SLIDE))
            .agg(
                F.count("*").alias("calls"),
                F.count_if(F.col("failed") == 1).alias("failed_calls"),
                F.count_if(is_cancelled()).alias("cancelled_calls"),
            )
            .where(F.col("cancelled_calls") > 0)
            .withColumn("window_start", from_micros(F.unix_micros("window.start")))
            .drop("window")
        )

    def result(self) -> DataFrame:
        return self.windows.read()


def stream_cancelled_call_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    deliveries: int = DEFAULT_DELIVERIES,
    lateness_hours: int = DEFAULT_LATENESS_HOURS,
) -> DataFrame:
    """Count each agent's hang-ups on unanswered calls in one-hour windows sliding by 30 minutes.

    Calls are deduplicated. Those exported more than ``lateness_hours`` late are quarantined.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    monitor = CancelledCallMonitor(folder / "inbox", folder, rules, lateness_hours)
    return monitor.replay(data_dir, deliveries).finish()
