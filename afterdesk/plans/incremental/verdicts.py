"""Track the history of CRM case verdicts as a type 2 slowly changing dimension."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.folders import Folder
from afterdesk.operators.joins import join_on
from afterdesk.schemas import CASES, get_schema_ddl
from afterdesk.sinks.stored import AppendTable, KeyedTable
from afterdesk.sources.ledger import ExportLedger
from afterdesk.sources.tables import read_table

_SCHEMA = (
    "txn_id bigint, version int, card_state string, fraud_flag string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)
_VERDICT_KEY_COLUMNS = ("txn_id", "exported_at")


class VerdictHistory:
    """SCD type 2 table with one row per period in which a case's verdict is unchanged."""

    def __init__(self, folder: Folder):
        self.table = KeyedTable(
            folder / "verdict_history", _SCHEMA, ["txn_id", "version"]
        )
        quarantine_schema = f"{get_schema_ddl(CASES)}, problem string"
        self.quarantine = AppendTable(folder / "unusable_cases", quarantine_schema)

    def merge_cases(self, batch_id: int, cases: DataFrame) -> None:
        """Merge a batch of complete exports, which must be newer than any already merged."""
        verdict = F.struct("card_state", "fraud_flag")
        problem = F.when(F.col("txn_id").isNull(), "no transaction id").when(
            F.min(verdict) != F.max(verdict), "contradicting verdicts in one export"
        )
        export_verdicts = scratch.materialize(
            cases.groupBy(*_VERDICT_KEY_COLUMNS).agg(
                F.min(verdict).alias("said"), problem.alias("problem")
            )
        )
        invalid = export_verdicts.where(F.col("problem").isNotNull())
        self.quarantine.append(batch_id, join_on(cases, invalid, _VERDICT_KEY_COLUMNS))

        incoming = export_verdicts.where(F.col("problem").isNull()).select(
            "txn_id", "said.*", F.col("exported_at").alias("valid_from")
        )
        existing = self.table.read_matching(incoming, ["txn_id"], before=batch_id)
        current = existing.where(F.col("valid_to").isNull())

        # Each case has at most one row per export here, sorted after its current version, if any.
        case_window = Window.partitionBy("txn_id").orderBy("valid_from")
        first_version = F.coalesce(F.first("version").over(case_window), F.lit(1))
        versions = (
            current.unionByName(incoming, allowMissingColumns=True)
            .withColumn(
                "unchanged", verdict.eqNullSafe(F.lag(verdict).over(case_window))
            )
            .where(~F.col("unchanged"))
            .withColumns(
                {
                    "is_new": F.col("version").isNull(),
                    "version": first_version + F.row_number().over(case_window) - 1,
                    "valid_to": F.lead("valid_from").over(case_window),
                }
            )
        )
        self.table.upsert(
            batch_id, versions.where(F.col("is_new") | F.col("valid_to").isNotNull())
        )


def merge_case_verdict_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally merge CRM exports into the verdict history of each case.

    A version is valid from the export that introduced it until the export that changed it. Cases
    with a null ID or conflicting verdicts within one export are quarantined in ``unusable_cases``.
    An export older than one already merged is rejected.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    history = VerdictHistory(folder)
    ledger = ExportLedger(folder / "verdict_history_ledger", oldest_first=True)
    ledger.apply(
        {CASES: read_table(spark, data_dir, CASES)}, batches, history.merge_cases
    )
    return history.table.read()
