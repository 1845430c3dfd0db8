"""Temporal joins that match rows to events by key and time.

Joining on the key and filtering on time compares every row of a key with every event of that key,
which is infeasible for a hot key such as a switchboard number. These operators union rows and
events into one timeline per key and use running aggregates, so their cost is that of a sort.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterdesk.functions.times import (
    just_before,
    minutes_interval,
    timestamp_ntz_literal,
    seconds_between,
)
from afterdesk.operators.joins import join_on, never_broadcast
from afterdesk.operators.running import (
    RunningAggregate,
    find_hot_keys,
    running_min,
    running_sum,
    with_running_aggregates,
)

_EVENT_TIME = "_at"
_IS_PROBE = "_probe"
_LONG_WINDOW_DAYS = 7


@dataclass(frozen=True)
class Events:
    """Keyed, timestamped events for a temporal join. Events with a null timestamp never match.

    Attributes:
        rows: One row per event.
        keys: Join key columns, which must have the same names on both sides.
        time: Name of the event timestamp column.
        match_nulls: Whether a null key matches a null key.
        hot_keys: Optional precomputed ``find_hot_keys`` result for events and rows combined.
        days: Optional precomputed :func:`epoch_day` of every day with an event.
    """

    rows: DataFrame
    keys: Sequence[str]
    time: str
    match_nulls: bool = True
    hot_keys: Sequence[int] | None = None
    days: Sequence[int] | None = None

    def matchable(self) -> DataFrame:
        required_cols = [self.time] if self.match_nulls else [self.time, *self.keys]
        return self.rows.dropna(subset=required_cols)


def as_of_join(
    rows: DataFrame,
    events: Events,
    as_of: Column,
    before: Mapping[str, RunningAggregate] | None = None,
    after: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the events of each row's key before or after its ``as_of`` time.

    ``before`` and ``after`` map new column names to aggregates over the events, and both include
    events exactly at ``as_of``. The columns are null if there is no such event or ``as_of`` is
    null. The key columns of both inputs are read twice, so materialize expensive inputs first.
    """
    before, after = before or {}, after or {}
    keys = events.keys
    aggregates = {**before, **after}
    non_key_cols = [name for name in rows.columns if name not in keys]
    probes = rows.select(
        *keys, as_of.alias(_EVENT_TIME), F.struct(*non_key_cols).alias(_IS_PROBE)
    )
    values = [spec.value.alias(name) for name, spec in aggregates.items()]
    event_rows = events.matchable().select(
        *keys, F.col(events.time).alias(_EVENT_TIME), *values
    )
    timeline = probes.unionByName(event_rows, allowMissingColumns=True)

    is_probe = F.col(_IS_PROBE).isNotNull()
    hot_keys = (
        find_hot_keys(timeline, keys) if events.hot_keys is None else events.hot_keys
    )
    for specs, direction in ((before, F.asc_nulls_first), (after, F.desc_nulls_first)):
        if specs:
            columns = {
                name: replace(spec, value=F.col(name)) for name, spec in specs.items()
            }
            timeline = with_running_aggregates(
                timeline, keys, [direction(_EVENT_TIME), is_probe], columns, hot_keys
            )
    return timeline.where(is_probe).select(*keys, f"{_IS_PROBE}.*", *aggregates)


def first_event_within(
    rows: DataFrame, events: Events, start: Column, end: Column, name: str
) -> DataFrame:
    """Add the time of the key's first event from ``start`` to ``end`` inclusive, or null."""
    joined = as_of_join(
        rows, events, start, after={name: running_min(F.col(events.time))}
    )
    return joined.withColumn(name, F.when(F.col(name) <= end, F.col(name)))


def count_events_within(
    rows: DataFrame,
    events: Events,
    start: str,
    end: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Count the events that meet each condition, with one row per key and non-empty time window.

    Each count is the difference between the running counts at the window's two boundaries.
    """
    boundaries = F.array(
        F.struct(
            just_before(F.col(start)).alias("_edge"), F.lit(False).alias("_closes")
        ),
        F.struct(F.col(end).alias("_edge"), F.lit(True).alias("_closes")),
    )
    probes = rows.where(F.col(start) <= F.col(end)).select(
        *events.keys, start, end, F.inline(boundaries)
    )
    running_counts = {
        name: running_sum(F.when(condition, 1))
        for name, condition in conditions.items()
    }

    def count_at(name: str, is_boundary: Column) -> Column:
        return F.coalesce(F.max(F.when(is_boundary, F.col(name))), F.lit(0))

    is_end = F.col("_closes")
    return (
        as_of_join(probes, events, F.col("_edge"), before=running_counts)
        .groupBy(*events.keys, start, end)
        .agg(
            *[
                (count_at(name, is_end) - count_at(name, ~is_end)).alias(name)
                for name in conditions
            ]
        )
    )


def epoch_day(timestamp: Column) -> Column:
    """Return the number of days from 1970-01-01 to ``timestamp``."""
    return F.unix_date(timestamp.cast("date"))


def explode_by_day(
    rows: DataFrame, events: Events, start: Column, end: Column, name: str
) -> DataFrame:
    """Explode each row into the dates from ``start`` to ``end`` on which it could match an event.

    Long windows expand only to dates with at least one event, so a sentinel end date such as the
    year 9999 stays cheap. This requires collecting one integer per event date to the driver.
    """
    event_days = events.days
    if event_days is None:
        (event_days,) = events.rows.agg(
            F.collect_set(epoch_day(F.col(events.time)))
        ).first()
    event_day_array = np.array(event_days, dtype=np.int32)
    first_day = F.col("_first_day")
    last_day = F.col("_last_day")
    days = F.when(
        last_day - first_day < _LONG_WINDOW_DAYS, F.sequence(first_day, last_day)
    ).otherwise(
        F.filter(F.lit(event_day_array), lambda day: day.between(first_day, last_day))
    )
    return (
        rows.where(start <= end)
        .withColumns({"_first_day": epoch_day(start), "_last_day": epoch_day(end)})
        .withColumn(name, F.explode(days))
        .withColumn(name, F.date_from_unix_date(name))
        .drop("_first_day", "_last_day")
    )


def interval_join(
    rows: DataFrame, events: Events, start: Column, end: Column
) -> DataFrame:
    """Join each row to every event with the same key from ``start`` to ``end`` inclusive.

    The date and hour are part of the join key, so a row is compared only with events in the hourly
    buckets that its window overlaps, and a hot key is spread across tasks by hour.
    """
    day = F.col("_day")
    event_time = F.col(events.time)
    first_hour = F.when(day == start.cast("date"), F.hour(start)).otherwise(0)
    last_hour = F.when(day == end.cast("date"), F.hour(end)).otherwise(23)
    daily_rows = explode_by_day(rows, events, start, end, "_day")
    hourly_rows = daily_rows.withColumn(
        "_hour", F.explode(F.sequence(first_hour, last_hour))
    )
    hourly_events = events.matchable().withColumns(
        {"_day": event_time.cast("date"), "_hour": F.hour(event_time)}
    )
    pairs = join_on(
        never_broadcast(hourly_rows), hourly_events, [*events.keys, "_day", "_hour"]
    )
    return pairs.where(event_time.between(start, end)).drop("_day", "_hour")


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, gap_minutes: int
) -> DataFrame:
    """Sessionize each key's intervals at most ``gap_minutes`` apart, summing all other columns.

    Intervals that start in the same ``gap_minutes``-wide time bucket always share a session and are
    pre-aggregated before the shuffle. The subsequent window therefore sees at most one row per key
    and bucket, however many intervals the key has.
    """
    if gap_minutes < 1:
        raise ValueError("gap_minutes must be at least 1")
    sum_cols = [name for name in intervals.columns if name not in (*keys, start, end)]
    agg_exprs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
    bucket = F.floor(
        seconds_between(timestamp_ntz_literal("1970-01-01"), F.col(start))
        / (gap_minutes * 60)
    )
    buckets = intervals.groupBy(*keys, bucket.alias("_cell")).agg(*agg_exprs)

    window = Window.partitionBy(*keys).orderBy("_cell")
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_opens", F.col(start) > previous_max_end + minutes_interval(gap_minutes)
        )
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
