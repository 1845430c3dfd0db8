"""Match and punctuality reports for promised callbacks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk.audits import calls
from afterdesk.functions.free_text import extract_callback_time
from afterdesk.functions.times import (
    MINUTES_PER_DAY,
    minute_of_day_distance,
    day_start,
    next_timestamp,
    minutes_interval,
    seconds_between,
    to_micros,
)
from afterdesk.operators.joins import join_on
from afterdesk.operators.running import running_count, running_max, running_min
from afterdesk.operators.temporal import Events, as_of_join
from afterdesk.plans.inputs import read_cleaned_blocks, read_cleaned_calls
from afterdesk.rules import DEFAULT_RULES, Rules


def _build_slot_probes(slots: DataFrame) -> DataFrame:
    """Probe each slot at its start, the point nearest the promised time, and just after its end."""
    start = F.col("slot_start")
    end = F.col("slot_end")
    promised_at = day_start(start) + minutes_interval(F.col("promised_minute"))
    probe_times = F.array(
        start, F.least(F.greatest(promised_at, start), end), next_timestamp(end)
    )
    return slots.withColumn("mark", F.explode(F.array_distinct(probe_times)))


def callback_matches(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the number of matching calls and the best match for each fulfilled callback.

    The best match is the call closest to the promised minute, with ties going to the earliest. It
    is adjacent to one of three probe times, and counts are differences of running counts, so the
    cost per callback is independent of both the phone's call volume and the tolerance.
    """
    callbacks = calls.filter_callback_required(
        read_cleaned_blocks(spark, data_dir, rules), rules
    )
    events = calls.build_call_events(
        read_cleaned_calls(spark, data_dir, rules), ["phone"], rules
    )
    requirements = callbacks.select(*calls.CALLBACK_REQUIREMENT_COLUMNS).distinct()
    probes = _build_slot_probes(
        calls.build_callback_slots(requirements, events, rules.tolerance_minutes)
    )
    call = F.struct(
        "started_at",
        F.col("src_order").alias("call_order"),
        F.col("agent").alias("call_agent"),
    )
    after_aggs = {"next_call": running_min(call), "calls_ahead": running_count()}
    micros = to_micros(F.col("started_at"))
    minute_start = micros - F.pmod(micros, F.lit(60_000_000))
    first_call_in_latest_minute = F.struct(
        minute_start, -micros, F.bitwise_not("src_order"), call.alias("call")
    )
    before_aggs = {"last": running_max(first_call_in_latest_minute)}

    def build_candidate(call_col: str) -> Column:
        started_at = F.col(f"{call_col}.started_at")
        minutes_off = minute_of_day_distance(
            started_at, F.col("promised_minute")
        ).alias("minutes_off")
        in_slot = started_at.between(F.col("slot_start"), F.col("slot_end"))
        return F.when(in_slot, F.struct(minutes_off, f"{call_col}.*"))

    probe_time = F.col("mark")
    sign = F.when(probe_time == F.col("slot_start"), 1).when(
        probe_time > F.col("slot_end"), -1
    )
    matches = (
        as_of_join(probes, events, probe_time, before=before_aggs, after=after_aggs)
        .groupBy(*calls.CALLBACK_REQUIREMENT_COLUMNS)
        .agg(
            F.sum(sign * F.col("calls_ahead")).alias("matching_calls"),
            F.min(
                F.least(build_candidate("next_call"), build_candidate("last.call"))
            ).alias("best"),
        )
        .where(F.col("best").isNotNull())
    )
    return join_on(callbacks, matches, calls.CALLBACK_REQUIREMENT_COLUMNS).select(
        "operation_id",
        "phone",
        "handled_at",
        "promised_minute",
        "matching_calls",
        "best.call_order",
        "best.started_at",
        "best.minutes_off",
        "best.call_agent",
    )


def callback_punctuality(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure how early or late each promised callback was made.

    The audit compares minutes of the day and so misclassifies callbacks around midnight. Here a
    callback is due at the first occurrence of its promised time at or after handling, and is
    compared with the nearest call since handling, at any distance. Invalid times are excluded.
    """
    handled_at = F.col("handled_at")
    due_at = F.col("due_at")
    hour, minute = extract_callback_time(F.col("comment"), rules.callback_marker)
    same_day_due = day_start(handled_at) + minutes_interval(F.col("promised_minute"))
    due_at_expr = F.when(same_day_due >= handled_at, same_day_due).otherwise(
        same_day_due + minutes_interval(MINUTES_PER_DAY)
    )
    callbacks = (
        calls.filter_callback_required(
            read_cleaned_blocks(spark, data_dir, rules), rules
        )
        .where(handled_at.isNotNull() & (hour < 24) & (minute < 60))
        .select("operation_id", "phone", "handled_at", due_at_expr.alias("due_at"))
    )
    call_attempts = read_cleaned_calls(spark, data_dir, rules)
    adjacent_calls = as_of_join(
        callbacks,
        Events(call_attempts, ["phone"], "started_at", match_nulls=False),
        due_at,
        before={"earlier": running_max(F.col("started_at"))},
        after={"later": running_min(F.col("started_at"))},
    )
    prev_call_at = F.when(F.col("earlier") >= handled_at, F.col("earlier"))
    next_call_at = F.col("later")
    nearest_call_at = F.when(
        next_call_at - due_at < due_at - prev_call_at, next_call_at
    ).otherwise(F.coalesce(prev_call_at, next_call_at))
    within_tolerance = F.abs("offset_seconds") <= 60 * rules.tolerance_minutes
    return (
        adjacent_calls.select(*callbacks.columns, nearest_call_at.alias("called_at"))
        .withColumn("offset_seconds", seconds_between(due_at, F.col("called_at")))
        .withColumn("on_time", within_tolerance.eqNullSafe(True))
    )
