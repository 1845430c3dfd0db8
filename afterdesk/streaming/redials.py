"""Streaming job that groups call attempts into redial sessions per phone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits.calls import clean_calls, is_cancelled
from afterdesk.folders import Folder
from afterdesk.functions.times import minutes_interval, timestamp_ntz_literal
from afterdesk.operators.temporal import merge_sessions
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import CALLS
from afterdesk.sinks.stored import KeyedTable
from afterdesk.streaming.monitor import DEFAULT_DELIVERIES, StreamingMonitor

DEFAULT_GAP_MINUTES = 15

_SESSION_COLUMNS = ("phone", "first_at", "last_at")
_SESSIONS_SCHEMA = (
    "phone string, first_at timestamp_ntz, last_at timestamp_ntz, attempts bigint, "
    "cancelled_calls bigint, answers bigint"
)


class RedialMonitor(StreamingMonitor):
    """Merges new calls into the stored sessions for each phone.

    ``session_window`` would need either a watermark, which drops late calls, or complete output
    mode, which rewrites every session in every batch. It also sends all calls for a hot key, such
    as a switchboard number, to a single task.
    """

    tables = (CALLS,)

    def __init__(
        self,
        inbox: Folder,
        folder: Folder,
        rules: Rules = DEFAULT_RULES,
        gap_minutes: int = DEFAULT_GAP_MINUTES,
    ):
        super().__init__(inbox, folder, rules)
        self.gap_minutes = gap_minutes
        self.sessions = KeyedTable(
            folder / "sessions", _SESSIONS_SCHEMA, _SESSION_COLUMNS
        )

    def catch_up(self) -> None:
        attempts = clean_calls(self._stream(CALLS), self.rules)
        single_call_sessions = attempts.dropna(subset=["phone", "started_at"]).select(
            "phone",
            F.col("started_at").alias("first_at"),
            F.col("started_at").alias("last_at"),
            F.lit(1).alias("attempts"),
            F.when(is_cancelled(), 1).otherwise(0).alias("cancelled_calls"),
            F.when(F.col("failed") == 0, 1).otherwise(0).alias("answers"),
        )
        self._run({"arrived": single_call_sessions}, self._merge)

    def _merge(self, batch_id: int, arrived: DataFrame) -> None:
        (min_first_at,) = arrived.agg(F.min("first_at")).first()
        is_recent = F.col("last_at") >= timestamp_ntz_literal(
            min_first_at
        ) - minutes_interval(self.gap_minutes)
        existing = self.sessions.read_matching(
            arrived, ["phone"], batch_id, key_filter=is_recent
        )
        existing = scratch.materialize(existing)
        sessions = existing.unionByName(arrived)
        merged = merge_sessions(
            sessions, ["phone"], "first_at", "last_at", self.gap_minutes
        )
        self.sessions.upsert(batch_id, merged, withdrawn=existing)

    def result(self) -> DataFrame:
        return (
            self.sessions.read()
            .withColumn("reached", F.col("answers") > 0)
            .drop("answers")
        )


def stream_redial_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    deliveries: int = DEFAULT_DELIVERIES,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """Sessionize calls by phone and flag whether each session had an answered call.

    A gap of more than ``gap_minutes`` starts a new session. Late calls are never dropped, so one
    can merge two existing sessions.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    monitor = RedialMonitor(folder / "inbox", folder, rules, gap_minutes)
    return monitor.replay(data_dir, deliveries).finish()
