"""Helpers for aligning and unioning DataFrames with different schemas."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform_by_name(
    df: DataFrame, rename: Mapping[str, str] | None = None, drop: Iterable[str] = ()
) -> DataFrame:
    """Drop and rename the given columns, ignoring any that are not in the schema."""
    return df.drop(*drop).withColumnsRenamed(dict(rename or {}))


def union_exports(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union like :func:`union_exports`, adding each DataFrame's name in a leading ``label_col``."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return union_exports(labelled_dfs)
