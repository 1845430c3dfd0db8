"""Consistency checks for block timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk.schemas import BLOCKS
from afterdesk.sources.tables import read_table

_TIME_COLUMNS = ("blocked_at", "handled_at", "closed_at", "exported_at")


def impossible_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List blocks with inconsistent timestamps, which can hide slow handling from the audit.

    Returns one row per block and ``problem``.
    """
    blocked_at, handled_at, closed_at, exported_at = map(F.col, _TIME_COLUMNS)
    checks = {
        "handled_but_never_blocked": handled_at.isNotNull() & blocked_at.isNull(),
        "closed_but_never_handled": closed_at.isNotNull() & handled_at.isNull(),
        "handled_before_blocked": handled_at < blocked_at,
        "closed_before_handled": closed_at < handled_at,
        "later_than_its_export": F.greatest(blocked_at, handled_at, closed_at)
        > exported_at,
    }
    violations = F.array(
        *[F.when(condition, name) for name, condition in checks.items()]
    )
    return (
        read_table(spark, data_dir, BLOCKS)
        .select(
            F.explode(violations).alias("problem"),
            "operation_id",
            "agent",
            *_TIME_COLUMNS
        )
        .where(F.col("problem").isNotNull())
    )
