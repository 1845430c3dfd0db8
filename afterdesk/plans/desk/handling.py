"""SLA, backlog and latency reports for the first handling of blocked payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits.calls import breaches_sla, handling_delay
from afterdesk.functions.times import hour_start, month_start
from afterdesk.operators.running import running_sum, with_running_aggregates
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import BLOCKS
from afterdesk.sources.tables import read_table

_PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def sla_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate SLA metrics by month, channel and fraud status, with subtotals.

    ``depth`` is the number of grouping columns for a row, which distinguishes subtotals from null
    values in the data. ``unhandled`` counts blocks with no ``handled_at``, which the audit never
    treats as breaches.
    """
    dimensions = ["month_start", "channel", "fraud_status"]
    blocks = read_table(spark, data_dir, BLOCKS).withColumns(
        {"month_start": month_start(F.col("blocked_at")), "delay": handling_delay()}
    )
    breach_count = F.count_if(breaches_sla(rules.sla_minutes))
    report = blocks.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("blocks"),
        F.count_if(F.col("handled_at").isNull()).alias("unhandled"),
        breach_count.alias("breaches"),
        F.avg("delay").alias("mean_seconds"),
        F.try_divide(breach_count, F.count("delay")).alias("breach_rate"),
    )
    return report.select("depth", *report.drop("depth").columns)


def operation_arrivals(blocks: DataFrame) -> DataFrame:
    """Return one row per operation with its earliest ``arrived_at`` and ``handled_at``."""
    return (
        blocks.where(F.col("operation_id").isNotNull())
        .groupBy("operation_id")
        .agg(
            F.min("blocked_at").alias("arrived_at"),
            F.min("handled_at").alias("handled_at"),
        )
        .where(F.col("arrived_at").isNotNull())
    )


def handling_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's closing and peak backlog of operations awaiting first handling.

    Unhandled operations stay in the backlog indefinitely. Operations with ``handled_at`` before
    ``arrived_at`` never add to it.
    """
    arrived_at = F.col("arrived_at")
    handled_at = F.col("handled_at")
    dequeued_at = F.when(handled_at.isNotNull(), F.greatest(arrived_at, handled_at))
    queue_events = F.array(
        F.struct(arrived_at.alias("at"), F.lit(True).alias("arrives")),
        F.struct(dequeued_at.alias("at"), F.lit(False).alias("arrives")),
    )
    event_at = F.col("at")
    is_arrival = F.col("arrives")
    event_counts = scratch.materialize(
        operation_arrivals(read_table(spark, data_dir, BLOCKS))
        .select(F.inline(queue_events))
        .where(event_at.isNotNull())
        .groupBy(event_at)
        .agg(
            F.count_if(is_arrival).alias("arrived"),
            F.count_if(~is_arrival).alias("handled"),
        )
    )
    net_change = F.col("arrived") - F.col("handled")
    backlog = F.col("waiting")
    # The backlog just before an event counts toward that hour, unless the event is on the hour.
    previous_backlog = F.when(event_at > hour_start(event_at), backlog - net_change)
    return (
        with_running_aggregates(
            event_counts, [], [event_at], {"waiting": running_sum(net_change)}
        )
        .groupBy(hour_start(event_at).alias("hour_start"))
        .agg(
            F.sum("arrived").alias("arrived"),
            F.sum("handled").alias("handled"),
            F.max_by(backlog, event_at).alias("waiting_at_end"),
            F.max(F.greatest(backlog, previous_backlog)).alias("peak_waiting"),
        )
    )


def approx_handling_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of handling time, per agent and overall.

    Each estimate is an observed delay with a relative rank error of at most ``rank_error``.
    Only small mergeable summaries are shuffled, not the raw delays.
    """
    delays = read_table(spark, data_dir, BLOCKS).select(
        "agent", handling_delay().alias("delay")
    )
    estimates = F.percentile_approx(
        "delay", list(_PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        delays.dropna(subset=["delay"])
        .rollup("agent")
        .agg(
            F.when(F.grouping("agent") == 0, "agent").otherwise("all").alias("scope"),
            F.count("*").alias("handled"),
            *[estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)],
        )
        .select("scope", "agent", "handled", *_PERCENTILES)
    )
