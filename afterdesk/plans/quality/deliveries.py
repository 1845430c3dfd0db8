"""Data quality report on new, duplicate and late rows in each daily export."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterdesk.functions.times import parse_timestamp_lenient
from afterdesk.operators.shaping import union_exports
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import BLOCKS, CALLS, CASES, CHANGES, MESSAGES
from afterdesk.sources.tables import read_table

_LOAD_METADATA_COLUMNS = ("exported_at", "src_order")


def _fingerprint_rows(df: DataFrame, table: str, event_time: Column) -> DataFrame:
    """Reduce each row to a content hash to avoid shuffling long strings."""
    string_cols = [
        F.col(name).cast("string")
        for name in df.columns
        if name not in _LOAD_METADATA_COLUMNS
    ]
    # Length-prefix each value to distinguish null from empty and preserve column boundaries.
    parts = [
        part
        for col in string_cols
        for part in (F.octet_length(col).cast("string"), col)
    ]
    content = F.concat_ws(":", *[F.coalesce(part, F.lit("")) for part in parts])
    lag_days = F.datediff(F.col("exported_at").cast("date"), event_time.cast("date"))
    return df.select(
        F.lit(table).alias("source_table"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        "exported_at",
        (lag_days > 1).alias("is_late"),
    )


def export_delivery_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count new, resent and duplicate rows per export, since duplicates inflate findings.

    ``late_rows`` counts distinct new rows dated more than a day before their export.
    """
    event_times = {
        CHANGES: parse_timestamp_lenient(F.col("changed_at"), rules.time_layouts),
        CASES: F.col("interaction_at"),
        MESSAGES: F.col("created_at"),
        BLOCKS: F.greatest("blocked_at", "handled_at", "closed_at"),
        CALLS: F.col("started_at"),
    }
    fingerprints = union_exports(
        _fingerprint_rows(read_table(spark, data_dir, table), table, event_time)
        for table, event_time in event_times.items()
    )
    # Aggregating leaves one row per hash and export, regardless of the number of duplicates.
    deliveries = fingerprints.groupBy(*fingerprints.columns).agg(
        F.count("*").alias("copies")
    )
    first_exported_at = F.min("exported_at").over(
        Window.partitionBy("digest", "source_table")
    )
    is_new = F.col("is_new")
    return (
        deliveries.withColumn("is_new", F.col("exported_at") == first_exported_at)
        .groupBy("source_table", "exported_at")
        .agg(
            F.sum("copies").alias("total_rows"),
            F.count_if(is_new).alias("new_rows"),
            F.count_if(~is_new).alias("resent_rows"),
            F.sum(F.col("copies") - 1).alias("doubled_rows"),
            F.count_if(is_new & F.col("is_late")).alias("late_rows"),
        )
    )
