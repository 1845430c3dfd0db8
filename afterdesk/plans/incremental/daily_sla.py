"""Incrementally maintained SLA metrics by block date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits.calls import handling_delay
from afterdesk.folders import Folder
from afterdesk.operators.quantiles import exact_quantiles
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import BLOCKS
from afterdesk.sinks.datasets import read_dataset, overwrite_day_partitions
from afterdesk.sinks.stored import AppendTable
from afterdesk.sources.ledger import ExportLedger
from afterdesk.sources.tables import read_table

_DAY_COLUMN = "block_date"
_TABLE = "daily_sla"
_SCHEMA = (
    "blocks bigint, handled bigint, breaches bigint, breach_rate double, "
    f"median_seconds double, p95_seconds double, {_DAY_COLUMN} date"
)
_QUANTILES = {"median_seconds": 0.5, "p95_seconds": 0.95}


class DailySla:
    """SLA table partitioned by day, backed by a delay histogram that keeps quantiles exact."""

    def __init__(self, folder: Folder, rules: Rules = DEFAULT_RULES):
        self.delays = AppendTable(
            folder / "delays", f"{_DAY_COLUMN} date, delay double, blocks bigint"
        )
        self._folder = folder
        self._rules = rules

    def merge_blocks(self, batch_id: int, blocks: DataFrame) -> None:
        """Overwrite the affected day partitions, then append the histogram to commit the batch."""
        if self.delays.has_batch(batch_id):
            return
        incoming = scratch.materialize(
            blocks.where(F.col("blocked_at").isNotNull())
            .groupBy(
                F.col("blocked_at").cast("date").alias(_DAY_COLUMN),
                handling_delay().alias("delay"),
            )
            .agg(F.count("*").alias("blocks"))
        )
        affected_days = [
            day for (day,) in incoming.select(_DAY_COLUMN).distinct().collect()
        ]
        existing = self.delays.read().where(F.col(_DAY_COLUMN).isin(affected_days))
        overwrite_day_partitions(
            self._figures(existing.unionByName(incoming)),
            self._folder,
            _TABLE,
            _DAY_COLUMN,
        )
        self.delays.append(batch_id, incoming.sortWithinPartitions(_DAY_COLUMN))

    def read(self) -> DataFrame:
        table = read_dataset(self._folder, _TABLE, _SCHEMA)
        return table.select(_DAY_COLUMN, *table.drop(_DAY_COLUMN).columns)

    def _figures(self, histogram: DataFrame) -> DataFrame:
        def count_blocks_if(condition: Column) -> Column:
            return F.sum(F.when(condition, F.col("blocks")).otherwise(0))

        handled_count = count_blocks_if(F.col("delay").isNotNull())
        breach_count = count_blocks_if(F.col("delay") > 60 * self._rules.sla_minutes)
        counts = histogram.groupBy(_DAY_COLUMN).agg(
            F.sum("blocks").alias("blocks"),
            handled_count.alias("handled"),
            breach_count.alias("breaches"),
            F.try_divide(breach_count, handled_count).alias("breach_rate"),
        )
        quantiles = exact_quantiles(
            histogram, [_DAY_COLUMN], "delay", "blocks", _QUANTILES
        )
        return counts.join(quantiles, _DAY_COLUMN, "left")


def refresh_daily_sla(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    batches: int = 3,
) -> DataFrame:
    """Refresh the daily SLA table, overwriting only partitions affected by new or late exports."""
    folder = scratch.resolve_output_folder(spark, output_dir)
    folder.pin_settings(_TABLE, {"sla_minutes": rules.sla_minutes})
    daily_sla = DailySla(folder, rules)
    ledger = ExportLedger(folder / "daily_sla_ledger")
    ledger.apply(
        {BLOCKS: read_table(spark, data_dir, BLOCKS)}, batches, daily_sla.merge_blocks
    )
    return daily_sla.read()
