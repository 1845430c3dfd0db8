"""Streaming SMS audit that tracks phones with a missing message or case."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import sms
from afterdesk.folders import Folder
from afterdesk.functions.identifiers import normalize_phone
from afterdesk.rules import DEFAULT_RULES, REASON_NO_CASE, REASON_NO_SMS, Rules
from afterdesk.schemas import CASES, MESSAGES
from afterdesk.sinks.stored import KeyedTable
from afterdesk.streaming.monitor import DEFAULT_DELIVERIES, StreamingMonitor

_OUTPUT_SCHEMA = (
    "phone string, reason string, open_rows bigint, open_since timestamp_ntz"
)


class MissingSmsMonitor(StreamingMonitor):
    """Counts messages and cases per phone in Spark's state store.

    There is no watermark, because a message or case can match a counterpart of any age.
    """

    tables = (CASES, MESSAGES)

    def __init__(self, inbox: Folder, folder: Folder, rules: Rules = DEFAULT_RULES):
        super().__init__(inbox, folder, rules)
        self.open_phones = KeyedTable(folder / "open_phones", _OUTPUT_SCHEMA, ["phone"])

    def catch_up(self) -> None:
        messages = self._stream(MESSAGES)
        cases = self._stream(CASES)
        phone_counts = (
            sms.union_messages_and_cases(
                messages, cases, ["phone", "exported_at"], self.rules
            )
            .groupBy(
                normalize_phone(F.col("phone"), self.rules.phone_width).alias("phone")
            )
            .agg(*sms.control_totals(), F.min("exported_at").alias("open_since"))
        )
        self._run_aggregation(phone_counts, self._merge)

    def _merge(self, batch_id: int, phone_counts: DataFrame) -> None:
        sms_count = F.col("sms_count")
        case_count = F.col("case_count")
        reason = F.when(sms_count == 0, REASON_NO_SMS).when(
            case_count == 0, REASON_NO_CASE
        )
        updates = phone_counts.withColumns(
            {"reason": reason, "open_rows": sms_count + case_count}
        )
        self.open_phones.revise(batch_id, updates, F.col("reason").isNotNull())

    def result(self) -> DataFrame:
        return self.open_phones.read()


def stream_missing_sms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Maintain a table of phones with an eligible case but no message, or vice versa.

    A phone is removed when the matching record arrives. All null phones are grouped under one key.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    monitor = MissingSmsMonitor(folder / "inbox", folder, rules)
    return monitor.replay(data_dir, deliveries).finish()
