"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdesk.operators.joins import lookup_join
from afterdesk.operators.running import running_sum, with_running_aggregates


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles per key, with frequencies given by ``weight_col``.

    The built-in ``percentile`` holds all distinct values of a group in one task's memory. This
    ranks them with a running sum instead and interpolates between the two around each position.
    Null values are ignored, and keys with only null values are omitted.
    """
    non_null_df = histogram.where(F.col(value_col).isNotNull()).select(
        *keys, value_col, weight_col
    )
    group_sizes = non_null_df.groupBy(*keys).agg(F.sum(weight_col).alias("_size"))
    ranked = with_running_aggregates(
        non_null_df, keys, [value_col], {"_through": running_sum(F.col(weight_col))}
    )

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("_size") - 1) * probability
        lower = F.min(F.when(F.col("_through") > F.floor(position), F.col(value_col)))
        upper = F.min(F.when(F.col("_through") > F.ceil(position), F.col(value_col)))
        return lower + (upper - lower) * F.min(position - F.floor(position))

    quantile_exprs = [
        interpolate_quantile(probability).alias(name)
        for name, probability in quantiles.items()
    ]
    return lookup_join(ranked, group_sizes, keys).groupBy(*keys).agg(*quantile_exprs)
