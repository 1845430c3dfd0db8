"""Input readers shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from afterdesk import scratch
from afterdesk.audits.calls import clean_blocks, clean_calls
from afterdesk.audits.status import get_latest_statuses
from afterdesk.rules import Rules
from afterdesk.schemas import BLOCKS, CALLS, CHANGES
from afterdesk.sources.tables import read_table


def read_cleaned_blocks(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Read the blocks table and apply the call audit's cleaning rules."""
    return clean_blocks(read_table(spark, data_dir, BLOCKS), rules)


def read_cleaned_calls(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Read the calls table and apply the call audit's cleaning rules."""
    return clean_calls(read_table(spark, data_dir, CALLS), rules)


def read_latest_statuses(
    spark: SparkSession, data_dir: str, rules: Rules, stored: bool = False
) -> DataFrame:
    """Return the latest manual status for each card.

    Set ``stored`` to materialize the result, without ``comment``, if it is read more than once.
    """
    latest = get_latest_statuses(read_table(spark, data_dir, CHANGES), rules)
    return scratch.materialize(latest.drop("comment")) if stored else latest
