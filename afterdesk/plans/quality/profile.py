"""Data profiling for the string columns that the audits join and filter on."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk.operators.shaping import union_with_label
from afterdesk.schemas import BLOCKS, CALLS, CASES, CHANGES, MESSAGES
from afterdesk.session import (
    apply_defaults,
    new_session_with_defaults,
    get_shuffle_partitions,
)
from afterdesk.sources.tables import read_table, get_table_size_bytes

MATCHED_COLUMNS = {
    CHANGES: ("pan", "new_status", "comment"),
    CASES: ("card_state", "fraud_flag", "outcome", "phone", "masked_pan"),
    MESSAGES: ("phone",),
    BLOCKS: ("operation_id", "phone", "agent", "fraud_status"),
    CALLS: ("phone", "agent"),
}

# The count aggregation needs roughly 10x the compressed size of the values in memory.
_BYTES_PER_COUNT = 8 * 2**20
_BYTES_PER_SCAN = 32 * 2**20


def _summary(position: int, name: str) -> Column:
    """Build a struct of one column's statistics from the value frequencies of its table."""
    is_target_column = F.col("position") == position
    row_count = F.col("rows")
    value = F.when(is_target_column, F.col("value"))

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, row_count)), F.lit(0))

    is_blank = F.trim(value) == ""
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-row_count).alias("negated_rows"), "value"))
    )
    return F.struct(
        F.lit(name).alias("column_name"),
        count_rows_where(is_target_column).alias("total_rows"),
        count_rows_where(is_target_column & value.isNull()).alias("null_rows"),
        count_rows_where(is_blank).alias("blank_rows"),
        count_rows_where(~is_blank & (F.trim(value) != value)).alias("padded_rows"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["negated_rows"]).alias("top_rows"),
    )


def _profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile ``columns`` in a single scan and return one row per column.

    All columns are summarized in one global aggregation. Grouping by column would make Spark sort
    all distinct values to find the most frequent one.
    """
    values = df.select(F.posexplode(F.array(*columns)).alias("position", "value"))
    frequencies = values.groupBy("position", "value").agg(F.count("*").alias("rows"))
    summaries = F.array(
        [_summary(position, name) for position, name in enumerate(columns)]
    )
    return frequencies.agg(summaries.alias("summaries")).select(F.inline("summaries"))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile source columns for nulls, blanks, padding and skew that would distort findings.

    Counts are exact. Ties for ``top_value`` resolve to the smallest value. The partition count
    scales with table size to keep task size bounded.
    """
    max_table_bytes = max(
        get_table_size_bytes(spark, data_dir, table) for table in MATCHED_COLUMNS
    )
    num_partitions = max(
        get_shuffle_partitions(spark), ceil(max_table_bytes / _BYTES_PER_COUNT)
    )
    partition_settings = {
        "spark.sql.files.maxPartitionBytes": str(_BYTES_PER_SCAN),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_BYTES_PER_COUNT),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    session = new_session_with_defaults(apply_defaults(spark), partition_settings)
    profiles = {
        table: _profile_columns(read_table(session, data_dir, table), columns)
        for table, columns in MATCHED_COLUMNS.items()
    }
    profile = union_with_label(profiles, "source_table")
    return spark.createDataFrame(profile.toArrow(), profile.schema)
