"""Reports on the calls required for each block and on calls with no matching block."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk.audits import calls
from afterdesk.functions.free_text import parse_callback_time
from afterdesk.functions.times import add_grace
from afterdesk.operators.running import running_max
from afterdesk.operators.temporal import Events, as_of_join
from afterdesk.plans.inputs import read_cleaned_blocks, read_cleaned_calls
from afterdesk.rules import DEFAULT_RULES, Rules


def _duty_struct(name: str, start: str, end: Column, promised_minute: Column) -> Column:
    return F.struct(
        F.lit(name).alias("duty"),
        F.col(start).alias("window_start"),
        end.alias("window_end"),
        promised_minute.cast("int").alias("promised_minute"),
    )


def block_duties(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per first call or callback required for a block, with its time window."""
    deadline = add_grace(F.col("handled_at"), rules.grace_minutes)
    promised_minute = parse_callback_time(F.col("comment"), rules.callback_marker)
    first_call = _duty_struct("first_call", "blocked_at", deadline, F.lit(None))
    callback = _duty_struct(
        "callback", "handled_at", F.col("closed_at"), promised_minute
    )
    requirements = F.array(
        F.when(calls.needs_first_call(rules), first_call),
        F.when(calls.promises_callback(rules), callback),
    )
    return (
        read_cleaned_blocks(spark, data_dir, rules)
        .select("*", F.inline(requirements))
        .where(F.col("duty").isNotNull())
        .select(
            "operation_id",
            "duty",
            "phone",
            "extra_phone",
            "agent",
            "window_start",
            "window_end",
            "promised_minute",
        )
    )


def calls_without_block(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return calls to customers that are not covered by an open block.

    A block covers both of its phones from ``blocked_at`` until the later of its first-call deadline
    and ``closed_at``, or indefinitely if both are null. A call is covered if any block for its
    phone starts at or before the call and ends at or after it.
    """
    deadline = add_grace(F.col("handled_at"), rules.grace_minutes)
    coverage_windows = read_cleaned_blocks(spark, data_dir, rules).select(
        F.explode(F.array("phone", "extra_phone")).alias("phone"),
        "blocked_at",
        F.greatest(deadline, F.col("closed_at")).alias("cover_end"),
    )
    call_attempts = (
        read_cleaned_calls(spark, data_dir, rules)
        .select("src_order", "phone", "agent", "started_at")
        .dropna(subset=["phone", "started_at"])
    )
    coverage_aggs = {
        "covered_until": running_max(F.col("cover_end")),
        "covered_for_ever": running_max(F.col("cover_end").isNull()),
    }
    block_events = Events(coverage_windows, ["phone"], "blocked_at", match_nulls=False)
    is_covered = F.col("covered_for_ever") | (
        F.col("covered_until") >= F.col("started_at")
    )
    return (
        as_of_join(
            call_attempts, block_events, F.col("started_at"), before=coverage_aggs
        )
        .where(~is_covered.eqNullSafe(True))
        .select(*call_attempts.columns)
    )
