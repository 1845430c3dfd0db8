"""Operators over the ordered history of each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterdesk.operators.running import previous, with_running_aggregates


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each key, numbered from 1 in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark applies the limit in
    every input task before the shuffle, so each task shuffles at most ``n`` rows of a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= n
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    latest_first_order: Sequence[Column | str],
    **second_latest_columns: Column,
) -> DataFrame:
    """Return the latest row of each non-null key, adding named values from the second latest."""
    window = Window.partitionBy(*keys).orderBy(*latest_first_order)
    latest_two = top_n_per_key(
        df.dropna(subset=list(keys)), keys, latest_first_order, 2, "_rank"
    )
    lead_columns = {
        name: F.lead(value).over(window)
        for name, value in second_latest_columns.items()
    }
    return latest_two.withColumns(lead_columns).where(F.col("_rank") == 1).drop("_rank")


def fill_from_previous_row(
    df: DataFrame,
    column: str,
    key: str,
    oldest_first_order: Sequence[Column | str],
    flag_col: str,
) -> DataFrame:
    """Forward-fill nulls in ``column`` from the previous row with the same ``key``.

    A value is carried forward by one row only, and never between rows whose ``key`` is null. The
    boolean column ``flag_col`` marks the rows that were filled.
    """
    fill_value = F.when(F.col(key).isNotNull(), F.col(column))
    current_value = F.col(column)
    previous_value = F.col("_inherited")
    return (
        with_running_aggregates(
            df, [key], oldest_first_order, {"_inherited": previous(fill_value)}
        )
        .withColumn(flag_col, current_value.isNull() & previous_value.isNotNull())
        .withColumn(column, F.coalesce(current_value, previous_value))
        .drop("_inherited")
    )
