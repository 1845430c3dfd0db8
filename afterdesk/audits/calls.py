"""Call audit: detect missing first calls, missing callbacks, SLA breaches and cancelled calls.

Except for ``audit`` and the cleaning steps, these functions expect cleaned blocks and calls.
Failed attempts count as calls.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits.findings import Findings
from afterdesk.functions.free_text import parse_callback_time
from afterdesk.functions.identifiers import normalize_phone, strip_agent_prefix
from afterdesk.functions.times import (
    MINUTES_PER_DAY,
    add_grace,
    day_start,
    default_close_time,
    just_before,
    minutes_interval,
    seconds_between,
)
from afterdesk.operators.joins import without_match
from afterdesk.operators.running import find_hot_keys_in_sample, get_sample_fraction
from afterdesk.operators.temporal import (
    Events,
    epoch_day,
    first_event_within,
    interval_join,
    explode_by_day,
)
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import BLOCKS, CALLS, require_columns

BLOCK_FINDINGS = ("missing_first_call", "missing_callback", "sla_breach")
FINDINGS = (*BLOCK_FINDINGS, "cancelled_call")

BLOCK_COLUMNS = (
    "operation_id",
    "phone",
    "extra_phone",
    "agent",
    "fraud_status",
    "blocked_at",
    "handled_at",
    "closed_at",
    "comment",
)
CALL_COLUMNS = ("phone", "agent", "started_at", "dialing", "failed", "cancelled")

# Columns that determine whether a requirement was met; blocks with equal values get the same result.
FIRST_CALL_REQUIREMENT_COLUMNS = ("phone", "agent", "blocked_at", "call_deadline")
CALLBACK_REQUIREMENT_COLUMNS = ("phone", "handled_at", "closed_at", "promised_minute")

# Join keys between requirements and calls. Callback slots never cross midnight, so the day can be
# part of the key, which reduces skew by splitting a switchboard's calls into one group per day.
_DAY = "_call_day"
_FIRST_CALL_KEYS = ("phone", "agent")
_CALLBACK_KEYS = ("phone", _DAY)


class CallProfile(NamedTuple):
    """Precomputed statistics for ``Events``. Fields left as None are computed on demand."""

    hot_keys: Sequence[int] | None = None
    days: Sequence[int] | None = None


def check_inputs(blocks: DataFrame, calls: DataFrame) -> None:
    """Raise an error if either input is missing a required column."""
    require_columns(blocks, BLOCKS, BLOCK_COLUMNS)
    require_columns(calls, CALLS, CALL_COLUMNS)


def clean_blocks(blocks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normalize phone numbers and fill in a default ``closed_at`` for unclosed blocks."""
    return blocks.withColumns(
        {
            "phone": normalize_phone(F.col("phone"), rules.phone_width),
            "extra_phone": normalize_phone(F.col("extra_phone"), rules.phone_width),
            "closed_at": default_close_time(F.col("closed_at"), F.col("handled_at")),
        }
    )


def exclude_phone_prefix(calls: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop non-desk calls, identified by the raw dialled number's prefix. Null phones are kept."""
    if not rules.ignored_phone_prefix:
        return calls
    phone = F.col("phone")
    return calls.where(phone.isNull() | ~phone.startswith(rules.ignored_phone_prefix))


def clean_calls(calls: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to the desk's calls and normalize phone and agent to the format used in blocks."""
    return exclude_phone_prefix(calls, rules).withColumns(
        {
            "phone": normalize_phone(F.col("phone"), rules.phone_width),
            "agent": strip_agent_prefix(F.col("agent"), rules.agent_prefix_width),
        }
    )


def needs_first_call(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a block's agent must call the customer."""
    return F.col("fraud_status") == rules.first_call_status


def promises_callback(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a block's comment starts with the callback marker (case-sensitive)."""
    return F.col("comment").startswith(rules.callback_marker)


def handling_delay() -> Column:
    """Return the seconds from blocking to first handling, or null if never handled."""
    return seconds_between(F.col("blocked_at"), F.col("handled_at"))


def breaches_sla(limit_minutes: Column | int) -> Column:
    """Return whether the handling delay exceeds the limit, or null if either timestamp is null."""
    return F.col("handled_at") > F.col("blocked_at") + minutes_interval(limit_minutes)


def is_cancelled() -> Column:
    """Return whether the agent hung up before the call was answered."""
    return (F.col("failed") == 1) & (F.col("cancelled") == 1)


def first_call_required(blocks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to blocks that require a first call and add ``call_deadline``."""
    deadline = add_grace(F.col("handled_at"), rules.grace_minutes)
    return blocks.where(needs_first_call(rules)).withColumn("call_deadline", deadline)


def filter_callback_required(
    blocks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter to blocks that promise a callback and add ``promised_minute`` (minute of the day).

    The minute is null if the promised time cannot be parsed.
    """
    promised = parse_callback_time(F.col("comment"), rules.callback_marker)
    return blocks.where(promises_callback(rules)).withColumn(
        "promised_minute", promised
    )


def build_call_events(
    calls: DataFrame, keys: Sequence[str], rules: Rules = DEFAULT_RULES
) -> Events:
    """Wrap calls as ``Events`` for a temporal join on ``keys``."""
    return Events(calls, keys, "started_at", rules.match_null_keys)


def build_callback_slots(
    promises: DataFrame, calls: Events, tolerance: Column | int
) -> DataFrame:
    """Build the ``slot_start`` to ``slot_end`` intervals in which a call counts as the callback.

    A promised callback has a time but no date, so it gets one slot per day that its block is open.
    Slots are clipped at midnight rather than wrapping. Unparseable times produce no slots.
    """
    handled = F.col("handled_at")
    closed = F.col("closed_at")
    promised = F.col("promised_minute")
    midnight = day_start(F.col("_slot_day"))
    start = midnight + minutes_interval(F.greatest(promised - tolerance, F.lit(0)))
    end = midnight + minutes_interval(
        F.least(promised + tolerance + 1, F.lit(MINUTES_PER_DAY))
    )
    return (
        explode_by_day(
            promises.where(promised.isNotNull()), calls, handled, closed, "_slot_day"
        )
        .withColumn("slot_start", F.greatest(start, handled))
        .withColumn("slot_end", F.least(just_before(end), closed))
        .where(F.col("slot_start") <= F.col("slot_end"))
        .drop("_slot_day")
    )


def first_calls_made(
    due: DataFrame,
    calls: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
    profile: CallProfile = CallProfile(),
) -> DataFrame:
    """Return the operation id and requirement columns of blocks whose own agent called in time."""
    requirements = due.select("operation_id", *FIRST_CALL_REQUIREMENT_COLUMNS, *scope)
    events = replace(
        build_call_events(calls, [*_FIRST_CALL_KEYS, *scope], rules),
        **profile._asdict()
    )
    start = F.col("blocked_at")
    end = F.col("call_deadline")
    joined = first_event_within(
        requirements.where(start <= end), events, start, end, "called_at"
    )
    return joined.where(F.col("called_at").isNotNull())


def callbacks_made(
    promises: DataFrame,
    calls: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
    profile: CallProfile = CallProfile(),
) -> DataFrame:
    """Return the operation id and requirement columns of callbacks fulfilled by any agent.

    The result has one row per promised callback and day with a matching call.
    """
    calls = calls.withColumn(_DAY, epoch_day(F.col("started_at")))
    events = replace(
        build_call_events(calls, [*_CALLBACK_KEYS, *scope], rules), **profile._asdict()
    )
    requirements = promises.select(
        "operation_id", *CALLBACK_REQUIREMENT_COLUMNS, *scope
    )
    start = F.col("slot_start")
    end = F.col("slot_end")
    slots = build_callback_slots(requirements, events, rules.tolerance_minutes)
    slots = slots.withColumn(_DAY, epoch_day(start))
    joined = first_event_within(slots, events, start, end, "called_at")
    return joined.where(F.col("called_at").isNotNull()).drop(
        _DAY, "slot_start", "slot_end"
    )


def resolution_key(
    requirement_columns: Sequence[str], rules: Rules = DEFAULT_RULES
) -> Column:
    """Return the join key that lets one fulfilled block resolve all blocks of its operation.

    If null keys do not match, blocks without an operation id are keyed by ``requirement_columns``.
    """
    operation_id = F.col("operation_id")
    if rules.match_null_keys:
        return operation_id
    return F.struct(
        operation_id,
        F.when(operation_id.isNull(), F.struct(*requirement_columns)).alias("duty"),
    )


def _find_unfulfilled(
    due: DataFrame,
    fulfilled: DataFrame,
    requirement_columns: Sequence[str],
    rules: Rules,
    scope: Sequence[str],
) -> DataFrame:
    key = {"_cleared_with": resolution_key(requirement_columns, rules)}
    return without_match(
        due.withColumns(key), fulfilled.withColumns(key), [*key, *scope]
    ).drop(*key)


def missing_first_calls(
    blocks: DataFrame,
    calls: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
    profile: CallProfile = CallProfile(),
) -> DataFrame:
    """Return blocks that require a first call and whose operation had no on-time call."""
    due = first_call_required(blocks, rules)
    fulfilled = first_calls_made(due, calls, rules, scope, profile)
    return _find_unfulfilled(
        due, fulfilled, FIRST_CALL_REQUIREMENT_COLUMNS, rules, scope
    )


def missing_callbacks(
    blocks: DataFrame,
    calls: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
    profile: CallProfile = CallProfile(),
) -> DataFrame:
    """Return blocks that promise a callback and whose operation had no fulfilled callback."""
    promises = filter_callback_required(blocks, rules)
    fulfilled = callbacks_made(promises, calls, rules, scope, profile)
    return _find_unfulfilled(
        promises, fulfilled, CALLBACK_REQUIREMENT_COLUMNS, rules, scope
    )


def match_first_calls(
    blocks: DataFrame, calls: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each block that requires a first call to all on-time calls by its agent."""
    call_order = F.col("src_order").alias("call_order")
    call_details = calls.select("phone", "agent", call_order, "started_at", "failed")
    events = build_call_events(call_details, ["phone", "agent"], rules)
    due = first_call_required(blocks, rules)
    return interval_join(due, events, F.col("blocked_at"), F.col("call_deadline"))


def sla_breaches(blocks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return blocks handled after the SLA limit. Blocks that were never handled are excluded."""
    return blocks.where(breaches_sla(rules.sla_minutes))


def cancelled_calls(calls: DataFrame) -> DataFrame:
    """Return unanswered calls that the agent cancelled."""
    return calls.where(is_cancelled())


def _profile_calls(
    blocks: DataFrame, calls: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, list[CallProfile]]:
    """Compute cancelled calls and the first-call and callback profiles in one scan of ``calls``.

    Hot keys are detected per check, since any hot key costs a check two extra scans of its inputs.
    """
    fraction = get_sample_fraction(calls.sparkSession)
    observation = Observation()
    sampled_or_cancelled = scratch.materialize(
        calls.observe(
            observation, F.collect_set(epoch_day(F.col("started_at"))).alias("days")
        )
        .withColumn("_sampled", F.rand(seed=0) < fraction)
        .where(F.col("_sampled") | is_cancelled())
    )
    columns = ["phone", "agent", *scope]
    call_day = epoch_day(F.col("started_at"))
    block_day = epoch_day(F.col("handled_at"))
    sample = scratch.materialize(
        sampled_or_cancelled.where("_sampled")
        .select(*columns, call_day.alias(_DAY))
        .union(blocks.select(*columns, block_day).sample(fraction, seed=0))
    )
    profiles = [
        CallProfile(
            find_hot_keys_in_sample(sample, [*keys, *scope]), observation.get["days"]
        )
        for keys in (_FIRST_CALL_KEYS, _CALLBACK_KEYS)
    ]
    return cancelled_calls(sampled_or_cancelled.drop("_sampled")), profiles


def audit(
    blocks: DataFrame,
    calls: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> Findings:
    """Run the call audit on raw blocks and calls. Findings retain all source columns."""
    check_inputs(blocks, calls)
    blocks = clean_blocks(blocks, rules)
    calls = clean_calls(calls, rules)
    cancelled, (first_call_profile, callback_profile) = _profile_calls(
        blocks, calls, scope
    )
    return {
        "missing_first_call": missing_first_calls(
            blocks, calls, rules, scope, first_call_profile
        ),
        "missing_callback": missing_callbacks(
            blocks, calls, rules, scope, callback_profile
        ),
        "sla_breach": sla_breaches(blocks, rules),
        "cancelled_call": cancelled,
    }
