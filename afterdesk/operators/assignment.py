"""One-to-one assignment of events to time windows."""

import heapq
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from afterdesk import scratch
from afterdesk.functions.times import from_micros, to_micros
from afterdesk.operators.joins import join_on
from afterdesk.operators.running import (
    SLICE,
    assign_range_slices,
    find_hot_keys,
    repartition_by_slice,
    split_hot_rows,
)
from afterdesk.operators.temporal import Events

# Pickle this module by value so that executors can run the sweep without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUTCOMES_PER_BATCH = 10_000


def _assign_timeline(rows: Iterable[dict]) -> Iterator[dict]:
    """Scan one timeline, assigning each event to the open claim with the earliest end time.

    Each claim is yielded as soon as it is resolved. ``_taken`` holds the time of its assigned
    event, and ``_fitted`` is whether any event fell within its window. The first unassigned event
    is also yielded.
    """
    new_claims = []
    open_claims = []
    all_events_assigned = True
    for index, row in enumerate(rows):
        timestamp = row["_at"]
        if not row["_is_event"]:
            row["_fitted"] = False
            new_claims.append(row)
            heapq.heappush(open_claims, (row["_end"], index, row))
            continue
        while new_claims:
            claim = new_claims.pop()
            claim["_fitted"] = claim["_end"] >= timestamp
        while open_claims and open_claims[0][0] < timestamp:
            yield heapq.heappop(open_claims)[-1]
        if open_claims:
            yield {**heapq.heappop(open_claims)[-1], "_taken": timestamp}
        elif all_events_assigned:
            all_events_assigned = False
            yield row
    yield from (claim for _, _, claim in open_claims)


def _sweep_partition(
    batches: Iterator[pa.RecordBatch], cell: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Process each timeline of a sorted partition, keeping only unresolved claims as state."""
    rows = (row for batch in batches for row in batch.to_pylist())
    timelines = groupby(rows, key=itemgetter(*cell))
    outcomes = (
        outcome for _, timeline in timelines for outcome in _assign_timeline(timeline)
    )
    while chunk := list(islice(outcomes, _OUTCOMES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _sweep(
    timeline: DataFrame, cell: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    schema = (
        timeline.schema.toNullable().add("_taken", "long").add("_fitted", "boolean")
    )
    partitioned = (
        repartition_by_slice(timeline) if SLICE in cell else timeline.repartition(*cell)
    )
    sweep_fn = partial(
        _sweep_partition, cell=list(cell), schema=to_arrow_schema(schema)
    )
    return partitioned.sortWithinPartitions(*cell, *order_by).mapInArrow(
        sweep_fn, schema
    )


def _summarize_slice_availability(
    outcomes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Collect the event availability of each key's slices into a ``_slices`` array.

    The array stays small because a key has at most one slice per partition.
    """
    first_free = F.min(F.when(F.col("_is_event"), F.col("_at")))
    slices = outcomes.groupBy(*keys, SLICE).agg(
        first_free.alias("first_free"),
        F.least(first_free, F.min("_taken")).alias("first_event"),
        F.max(F.when(F.col("_taken").isNotNull(), F.col("_end"))).alias("latest_end"),
    )
    availability = F.struct(SLICE, "first_free", "first_event", "latest_end")
    return slices.groupBy(*keys).agg(F.collect_list(availability).alias("_slices"))


def _find_next_slice(condition: Callable[[Column], Column]) -> Column:
    """Return the next slice that has an event in the claim's window and satisfies ``condition``."""

    def is_candidate(offer: Column) -> Column:
        in_window = (offer[SLICE] > F.col(SLICE)) & (
            offer["first_event"] <= F.col("_end")
        )
        return in_window & condition(offer)

    return F.array_min(F.filter("_slices", is_candidate)[SLICE])


def _can_assign(offer: Column) -> Column:
    return (offer["first_free"] <= F.col("_end")) | (
        offer["latest_end"] >= F.col("_end")
    )


def _sweep_in_slices(
    timeline: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Split long timelines into range slices and process the slices in parallel.

    An unmatched claim moves directly to the next slice that has a free event for it or a claim it
    can displace, and only slices that received claims are recomputed. Adding a claim never frees an
    event, so a skipped slice could not have matched it later either, and the iteration converges to
    the result of a single sweep (Gale-Shapley deferred acceptance).
    """
    partition_cols = [*keys, SLICE]
    sliced = assign_range_slices(timeline, keys, order_by)
    is_matched = F.col("_taken").isNotNull()
    is_unmatched = ~F.col("_is_event") & ~is_matched
    first_pass = latest_pass = current_outcomes = scratch.materialize(
        _sweep(sliced, partition_cols, order_by)
    )
    while True:
        moved_claims = scratch.materialize(
            join_on(
                latest_pass.where(is_unmatched),
                _summarize_slice_availability(current_outcomes, keys),
                keys,
            )
            .withColumn(SLICE, _find_next_slice(_can_assign))
            .dropna(subset=[SLICE])
            .select(*sliced.columns)
        )
        affected_slices = [
            index for (index,) in moved_claims.select(SLICE).distinct().collect()
        ]
        if not affected_slices:
            break
        is_affected = F.col(SLICE).isin(affected_slices)
        matched_claims = current_outcomes.where(is_matched).select(*sliced.columns)
        sweep_input = (
            sliced.where("_is_event")
            .union(matched_claims)
            .where(is_affected)
            .union(moved_claims)
        )
        latest_pass = scratch.materialize(_sweep(sweep_input, partition_cols, order_by))
        current_outcomes = current_outcomes.where(~is_affected).union(latest_pass)
    had_events = F.col("_fitted") | _find_next_slice(lambda _: F.lit(True)).isNotNull()
    initially_unmatched = join_on(
        first_pass.where(is_unmatched),
        _summarize_slice_availability(first_pass, keys),
        keys,
    )
    outcomes = current_outcomes.where(is_matched).unionByName(
        initially_unmatched.withColumn("_fitted", had_events).drop("_slices")
    )
    displaced = first_pass.where(is_matched).withColumn("_taken", F.lit(None))
    aggregations = [F.max(name).alias(name) for name in ("_taken", "_fitted")]
    return outcomes.unionByName(displaced).groupBy(*timeline.columns).agg(*aggregations)


def assign_exclusively(
    claims: DataFrame, events: Events, start: str, end: str, tie_break: str
) -> DataFrame:
    """Assign each distinct claim the earliest free event for its key between ``start`` and ``end``.

    Claims are prioritized by ``end``, ``start`` and ``tie_break``, and events with the same key and
    timestamp are deduplicated. The result adds ``taken_at``, which is null for unmatched claims,
    and ``had_events``, which indicates whether any event fell within the claim's window. Claims
    with a null ``start`` or ``end`` are dropped.
    """
    keys = events.keys
    bounds = {"_at": to_micros(F.col(start)), "_end": to_micros(F.col(end))}
    event_times = events.matchable().select(
        *keys, to_micros(F.col(events.time)).alias("_at")
    )
    merged = (
        claims.dropna(subset=[start, end])
        .withColumns(bounds)
        .unionByName(event_times, allowMissingColumns=True)
    )
    timeline = merged.distinct().withColumn("_is_event", F.col("_end").isNull())
    order_by = ["_at", "_is_event", tie_break]
    if hot_keys := find_hot_keys(merged, keys):
        hot_rows, cold_rows = split_hot_rows(timeline, keys, hot_keys)
        outcomes = _sweep(cold_rows, keys, order_by).unionByName(
            _sweep_in_slices(hot_rows, keys, order_by)
        )
    else:
        outcomes = _sweep(timeline, keys, order_by)
    return outcomes.where(~F.col("_is_event")).select(
        *claims.columns,
        from_micros(F.col("_taken")).alias("taken_at"),
        F.col("_fitted").alias("had_events"),
    )
