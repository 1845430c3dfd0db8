"""Approximate phone statistics that use mergeable sketches to avoid shuffling by phone."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk.audits.sms import parse_messages
from afterdesk.functions.times import month_start
from afterdesk.operators.shaping import union_with_label
from afterdesk.plans.inputs import read_cleaned_calls
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import MESSAGES
from afterdesk.sources.tables import read_table

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# Pre-merge sketches in groups of this many input tasks so that no single task merges them all.
_TASKS_PER_MERGE = 256


def approx_phones_contacted(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the number of distinct phones contacted by call, by SMS, or by either.

    One HyperLogLog sketch is built per medium and day. The monthly, overall and ``any`` medium
    rollups are unions of those sketches, so the input is scanned once. ``contacts`` is exact.
    """
    attempts = read_cleaned_calls(spark, data_dir, rules)
    messages = parse_messages(read_table(spark, data_dir, MESSAGES), rules)
    contacts_by_medium = {
        "call": attempts.select("phone", F.col("started_at").cast("date").alias("day")),
        "sms": messages.select("phone", F.col("created_at").cast("date").alias("day")),
    }
    # Hash the phone first because HLL sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("phone"), _HLL_PRECISION)
    daily_sketches = (
        union_with_label(contacts_by_medium, "medium")
        .dropna()
        .groupBy("medium", "day")
        .agg(F.count("*").alias("contacts"), sketch.alias("sketch"))
    )
    day = F.col("day")
    period_starts = {
        "day": day,
        "month": month_start(day),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(scope).alias("scope"), start.alias("period_start"))
        for scope, start in period_starts.items()
    ]
    return (
        daily_sketches.withColumn("medium", F.explode(F.array("medium", F.lit("any"))))
        .select("*", F.inline(F.array(*periods)))
        .groupBy("medium", "scope", "period_start")
        .agg(
            F.sum("contacts").alias("contacts"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("phones"),
        )
    )


def approx_most_dialled_phones(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    min_share: float = 0.001,
) -> DataFrame:
    """Find heavy hitters, such as switchboards, dialled often enough to pass call checks by chance.

    The result includes every phone with more than ``min_share`` of all calls and none with less
    than half that share. A frequent-items sketch bounds each estimate's error to ``min_share / 4``
    of the total call count.
    """
    # The sketch's error is at most 3.5 / capacity of the total.
    capacity = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    merge_group = F.floor(F.spark_partition_id() / _TASKS_PER_MERGE).alias(
        "merge_group"
    )
    partial_sketches = (
        read_cleaned_calls(spark, data_dir, rules)
        .where(F.col("phone").isNotNull())
        .select("phone", merge_group)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(phone, {capacity})").alias("sketch"),
            F.count("*").alias("calls"),
        )
    )
    # Group by a constant so that empty input yields no row, and thus no sketch to estimate.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        F.sum("calls").alias("total_calls"),
    )
    estimates = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    return (
        merged_sketch.select(F.inline(estimates), "total_calls")
        .toDF("phone", "estimated_calls", "total_calls")
        .where(F.col("estimated_calls") > 0.75 * min_share * F.col("total_calls"))
    )
