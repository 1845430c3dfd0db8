"""Equi-joins that tolerate key skew on the left side.

The right side is reduced to one row per key, so rows do not fan out. Keys are always compared with
null-safe equality. Besides letting null keys match, this forces a separate shuffle on each side,
which is the only plan shape in which adaptive query execution splits a skewed partition: a plain
``=`` would reuse the partitioning of the right side's aggregation and leave the hot key in one
task. Nothing is broadcast unless Spark estimates it to be below the session's broadcast threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Join on ``keys`` present on both sides, keeping only the left side's key columns."""
    if not match_nulls:
        right = right.dropna(subset=list(keys))
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid a broadcast; size estimates ignore ``explode`` fan-out."""
    return rows.hint("merge")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], match_nulls: bool = True
) -> DataFrame:
    """Left join ``lookup_df``, which must have at most one row per key."""
    return join_on(rows, lookup_df, keys, "left", match_nulls)


def with_match(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], match_nulls: bool = True
) -> DataFrame:
    """Return the rows whose key exists in ``other`` (left semi join)."""
    return join_on(rows, other.select(*keys).distinct(), keys, "left_semi", match_nulls)


def without_match(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], match_nulls: bool = True
) -> DataFrame:
    """Return the rows whose key does not exist in ``other`` (left anti join)."""
    return join_on(rows, other.select(*keys).distinct(), keys, "left_anti", match_nulls)


def with_match_flag(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    match_nulls: bool = True,
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row's key exists in ``other``."""
    other_keys = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(rows, other_keys, keys, match_nulls).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )
