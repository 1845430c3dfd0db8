"""Open and resolved state of call findings across monthly audit runs."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import calls
from afterdesk.audits.findings import Findings, combine_findings
from afterdesk.concurrency import run_concurrently
from afterdesk.folders import Folder
from afterdesk.functions.times import timestamp_ntz_literal, month_start
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import BLOCKS, CALLS
from afterdesk.sinks.stored import KeyedTable
from afterdesk.sources.tables import period_fingerprints, read_table

_KEY_COLUMNS = ("finding", "operation_id")
_SCHEMA = (
    "finding string, operation_id string, first_run date, last_run date, "
    "state string, resolved_run date"
)


class FindingRegister:
    """Stores one row per finding type and operation reported by any run."""

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder / "finding_register", _SCHEMA, _KEY_COLUMNS)
        self._notes = folder / "register_runs"

    def runs(self) -> list[dict]:
        """Return each completed run's ``month``, ``inputs`` fingerprint and ``batch`` id."""
        metadata_files = [
            name for name in self._notes.children() if name.startswith("runs-")
        ]
        return self._notes.read_note(metadata_files[-1]) if metadata_files else []

    def outdated(self, fingerprints: dict[date, str]) -> list[date]:
        """Return all months from the first whose run is incomplete or whose fingerprint changed."""
        runs, months = self.runs(), sorted(fingerprints)
        if not runs or runs[-1]["batch"] != self.table.last_batch_id():
            runs = runs[:-1]
        stored_fingerprints = {run["month"]: run["inputs"] for run in runs}
        stale_months = [
            month
            for month in months
            if stored_fingerprints.get(str(month)) != fingerprints[month]
        ]
        return [month for month in months if stale_months and month >= stale_months[0]]

    def merge_run(
        self, run_month: date, findings: Findings, fingerprint: str = ""
    ) -> None:
        """Upsert the findings of a call audit run as open and mark all other entries resolved.

        Reprocessing a run starts from the register's state before that run and rolls back all
        later runs.
        """
        prior_runs = [run for run in self.runs() if run["month"] < str(run_month)]
        base_id = prior_runs[-1]["batch"] + 1 if prior_runs else 0
        batch_id = self.table.next_batch_id()
        current_run = F.lit(run_month)
        ids_by_finding = {
            name: findings[name].select("operation_id") for name in calls.BLOCK_FINDINGS
        }
        reported = combine_findings(ids_by_finding).dropna()
        entries = (
            reported.withColumns({"first_run": current_run, "last_run": current_run})
            .unionByName(self.table.read(before=base_id), allowMissingColumns=True)
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.min("first_run").alias("first_run"),
                F.max("last_run").alias("last_run"),
                F.max("resolved_run").alias("resolved_before"),
            )
        )
        is_open = F.col("last_run") == current_run
        entries = entries.withColumns(
            {
                "state": F.when(is_open, "open").otherwise("resolved"),
                "resolved_run": F.when(
                    ~is_open, F.coalesce("resolved_before", current_run)
                ),
            }
        )
        if batch_id == base_id:
            self.table.upsert(
                batch_id, entries.where(is_open | F.col("resolved_before").isNull())
            )
        else:
            self.table.upsert(batch_id, entries, withdrawn=self.table.read())
        run_metadata = {
            "month": str(run_month),
            "inputs": fingerprint,
            "batch": batch_id,
        }
        self._notes.publish_note(
            f"runs-{batch_id:09}.json", [*prior_runs, run_metadata]
        )


def _compute_finding_lifetimes(
    blocks: DataFrame, attempts: DataFrame, rules: Rules
) -> Findings:
    """Return the first export months in which each operation's requirement was ``due`` and ``met``.

    Exports are append-only, so a finding is open from ``due`` (inclusive) to ``met`` (exclusive).
    Each requirement is checked once per export month whose call time range overlaps its window.
    """
    export_month = month_start(F.col("exported_at"))
    blocks = calls.clean_blocks(blocks, rules).withColumn("due", export_month)
    attempts = calls.clean_calls(attempts, rules).withColumn("call_month", export_month)
    call_ranges = (
        attempts.groupBy("call_month")
        .agg(F.min("started_at"), F.max("started_at"))
        .collect()
    )

    def check_requirements(
        required: DataFrame, match_calls: Callable, window_cols: Sequence[str]
    ) -> DataFrame:
        start, end = map(F.col, window_cols)
        overlapping_months = [
            F.when(
                (start <= timestamp_ntz_literal(max_ts))
                & (end >= timestamp_ntz_literal(min_ts)),
                month,
            )
            for month, min_ts, max_ts in call_ranges
        ]
        required_by_month = (
            required.withColumn(
                "call_month",
                F.explode(F.array(*overlapping_months).cast("array<date>")),
            )
            .where(F.col("call_month").isNotNull())
            .withColumn("operation_id", F.struct("operation_id", "due"))
        )
        completed = match_calls(
            required_by_month, attempts, rules, ["call_month"]
        ).select("operation_id.*", "call_month")
        met_months = completed.select(
            "operation_id", "due", F.greatest("due", "call_month").alias("met")
        )
        return required.select("operation_id", "due").unionByName(
            met_months, allowMissingColumns=True
        )

    def materialize_earliest_months(df: DataFrame) -> DataFrame:
        min_months = [F.min(name).alias(name) for name in ("due", "met")]
        return scratch.materialize(df.groupBy("operation_id").agg(*min_months))

    first_calls = calls.first_call_required(blocks, rules)
    callbacks = calls.filter_callback_required(blocks, rules)
    check_results = (
        check_requirements(
            first_calls, calls.first_calls_made, ("blocked_at", "call_deadline")
        ),
        check_requirements(
            callbacks, calls.callbacks_made, ("handled_at", "closed_at")
        ),
        calls.sla_breaches(blocks, rules).withColumn("met", F.lit(None).cast("date")),
    )
    lifetimes = run_concurrently(
        blocks.sparkSession,
        *[partial(materialize_earliest_months, df) for df in check_results],
    )
    return dict(zip(calls.BLOCK_FINDINGS, lifetimes))


def merge_finding_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Track which call findings are still open and which were resolved by later exports.

    There is one run per export month, identified by the month's first day and covering all data
    exported up to month end. The history is audited once for all runs. If the rules or an already
    merged month's exports have changed, that run and all later runs are reprocessed.
    """
    register = FindingRegister(scratch.resolve_output_folder(spark, output_dir))
    tables = {name: read_table(spark, data_dir, name) for name in (BLOCKS, CALLS)}
    fingerprints = period_fingerprints(tables, month_start(F.col("exported_at")), rules)
    if pending_months := register.outdated(fingerprints):
        lifetimes = _compute_finding_lifetimes(tables[BLOCKS], tables[CALLS], rules)
        for run_month in pending_months:
            is_open = (F.col("due") <= run_month) & ~(
                F.col("met") <= run_month
            ).eqNullSafe(True)
            findings = {name: df.where(is_open) for name, df in lifetimes.items()}
            register.merge_run(run_month, findings, fingerprints[run_month])
    return register.table.read()
