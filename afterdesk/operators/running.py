"""Skew-tolerant running aggregates over each key's ordered rows.

A plain window sorts all rows of a key in a single task, and adaptive query execution cannot split
it. This module first detects hot keys from a sample. Their rows are range-partitioned into slices;
each slice is aggregated and receives one extra *seed* row holding the aggregate of all preceding
slices. A window over (key, slice) then gives exactly the same result as a window over the key.
All other keys use the plain window, as does the whole table when no key is hot.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.afterdesk.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Expected sampled rows for a key at the threshold, giving a sampling error of about 10%.
_SAMPLED_ROWS_PER_HOT_KEY = 100

SLICE = "_slice"
_POSITION = "_position"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` from a key's first row up to the current one.

    Attributes:
        value: The input expression to aggregate.
        fold: The aggregate function, which must also be able to merge its own partial results.
        slice_total: The equivalent aggregate over a whole slice, if ``fold`` depends on row order.
        last_row: Upper bound of the window frame: 0 for the current row, -1 for the previous one.
    """

    value: Column
    fold: Callable[[Column], Column]
    slice_total: Callable[[Column], Column] | None = None
    last_row: int = 0

    def total(self, value: Column) -> Column:
        return (self.slice_total or self.fold)(value)

    def over(self, window: WindowSpec, value: Column) -> Column:
        return self.fold(value).over(
            window.rowsBetween(Window.unboundedPreceding, self.last_row)
        )


def running_sum(value: Column) -> RunningAggregate:
    """Return the running sum of an integer ``value``; null until the first non-null value."""
    return RunningAggregate(value.cast("bigint"), F.sum)


def running_count() -> RunningAggregate:
    """Return the running row count."""
    return running_sum(F.lit(1))


def running_min(value: Column) -> RunningAggregate:
    """Return the running minimum of ``value``, ignoring nulls."""
    return RunningAggregate(value, F.min)


def running_max(value: Column) -> RunningAggregate:
    """Return the running maximum of ``value``, ignoring nulls."""
    return RunningAggregate(value, F.max)


def previous(value: Column) -> RunningAggregate:
    """Return ``value`` from the previous row, even if it is null, like ``lag``."""
    return RunningAggregate(
        value, F.last, lambda column: F.max_by(column, _POSITION), last_row=-1
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the fraction of rows to sample for hot key detection."""
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / _get_hot_key_threshold(spark))


def find_hot_keys_in_sample(sample: DataFrame, *key_sets: Sequence[str]) -> list[int]:
    """Like :func:`find_hot_keys`, but for an existing sample and multiple sets of key columns."""
    spark = sample.sparkSession
    key_hashes = F.array(*[F.xxhash64(*keys) for keys in key_sets])
    hot_key_counts = (
        sample.select(F.explode(key_hashes).alias("key_hash"))
        .groupBy("key_hash")
        .count()
        .where(
            F.col("count") >= _get_hot_key_threshold(spark) * get_sample_fraction(spark)
        )
        .orderBy(F.desc("count"))
        .limit(len(key_sets) * get_shuffle_partitions(spark))
    )
    return [row.key_hash for row in hot_key_counts.collect()]


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the keys with too many rows for one task, estimated from a sample.

    At most one key per shuffle partition is returned, most frequent first; any other key then holds
    no more than an even share of the rows. The result affects performance only, not correctness.
    """
    sample = df.select(*keys).sample(
        fraction=get_sample_fraction(df.sparkSession), seed=0
    )
    return find_hot_keys_in_sample(sample, keys)


def split_hot_rows(
    df: DataFrame, keys: Sequence[str], hot_keys: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a hot key, as given by :func:`find_hot_keys`, and the rest."""
    is_hot = F.xxhash64(*keys).isin(*hot_keys)
    return df.where(is_hot), df.where(~is_hot)


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows into evenly sized slices, numbered in sort order in ``SLICE``."""
    # The input partition id breaks ties, so that long runs of equal rows are split too. Such runs
    # compress to almost nothing, and only a fixed partition count stops Spark from coalescing them.
    # Range bounds come from a sample, so the slices are materialized before anything reads them.
    return scratch.materialize(
        df.withColumn(SLICE, F.spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *order_by, SLICE
        )
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {SLICE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
    )


def repartition_by_slice(df: DataFrame) -> DataFrame:
    """Use ``SLICE`` as the partition id; hash partitioning would put several slices in one task."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), SLICE)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Mapping[str, RunningAggregate],
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Add the running aggregates in ``columns``, partitioned by ``keys`` and sorted by ``order_by``.

    With no ``keys`` the aggregates run over the whole table. Null is treated like any other key.
    Hot key detection costs a scan of the key columns, so when ``df`` is expensive to compute, pass
    the ``hot_keys`` that :func:`find_hot_keys` returns for its source table.
    """
    if not keys:
        single_key_df = df.withColumn("_whole", F.lit(0))
        return _with_sliced_running_aggregates(
            single_key_df, ["_whole"], order_by, columns
        ).drop("_whole")
    if hot_keys is None:
        hot_keys = find_hot_keys(df, keys)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_exprs = {
        name: spec.over(window, spec.value) for name, spec in columns.items()
    }
    if not hot_keys:
        return df.withColumns(window_exprs)
    hot_df, cold_df = split_hot_rows(df, keys, hot_keys)
    return cold_df.withColumns(window_exprs).unionByName(
        _with_sliced_running_aggregates(hot_df, keys, order_by, columns)
    )


def _with_sliced_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    values = {name: spec.value for name, spec in columns.items()}
    sliced = assign_range_slices(df, keys, order_by).withColumns(values)
    slice_totals = sliced.groupBy(*keys, SLICE).agg(
        *[spec.total(F.col(name)).alias(name) for name, spec in columns.items()]
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = slice_totals.withColumns(
        {
            name: spec.fold(F.col(name)).over(preceding_window)
            for name, spec in columns.items()
        }
    )
    seed_first_window = Window.partitionBy(*keys, SLICE).orderBy(
        F.asc_nulls_first(_POSITION)
    )
    return (
        repartition_by_slice(sliced.unionByName(seed_rows, allowMissingColumns=True))
        .withColumns(
            {
                name: spec.over(seed_first_window, F.col(name))
                for name, spec in columns.items()
            }
        )
        .where(F.col(_POSITION).isNotNull())
        .drop(SLICE, _POSITION)
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Sort the whole table and add consecutive row numbers from 1. The result stays sorted.

    Only one row per sorted partition is collected, to compute the offsets that convert positions
    within a partition to global row numbers.
    """
    sorted_df = scratch.checkpoint(
        df.orderBy(*order_by).withColumns(
            {SLICE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy(SLICE).agg(F.min(_POSITION), F.count("*")).collect()
    )
    partition_stats.sort()
    offsets = np.zeros(
        partition_stats[-1][SLICE] + 1 if partition_stats else 1, dtype=np.int64
    )
    first_row_numbers = accumulate((size for _, _, size in partition_stats), initial=1)
    for (partition_id, first_position, _), first_row_number in zip(
        partition_stats, first_row_numbers
    ):
        offsets[partition_id] = first_row_number - first_position
    row_number = F.col(_POSITION) + F.get(F.lit(offsets), F.col(SLICE))
    return sorted_df.withColumn(name, row_number).drop(SLICE, _POSITION)
