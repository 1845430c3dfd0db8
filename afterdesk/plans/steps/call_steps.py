"""Steps of the call audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk.audits import calls
from afterdesk.functions.times import minute_of_day_distance
from afterdesk.plans.inputs import read_cleaned_blocks, read_cleaned_calls
from afterdesk.rules import DEFAULT_RULES, Rules


def _read_inputs(
    spark: SparkSession, data_dir: str, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    return read_cleaned_blocks(spark, data_dir, rules), read_cleaned_calls(
        spark, data_dir, rules
    )


def exclude_phone_prefix(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return calls without the ignored prefix, with phone and agent normalized to match blocks."""
    return read_cleaned_calls(spark, data_dir, rules)


def first_call_required(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return full block records that require a first call, each with its deadline."""
    return calls.first_call_required(read_cleaned_blocks(spark, data_dir, rules), rules)


def callback_required(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return full block records that require a callback, with the time parsed from the comment."""
    return calls.filter_callback_required(
        read_cleaned_blocks(spark, data_dir, rules), rules
    )


def match_callbacks(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each promised callback to the first qualifying call on each day that has one."""
    blocks, attempts = _read_inputs(spark, data_dir, rules)
    matched_df = calls.callbacks_made(
        calls.filter_callback_required(blocks, rules), attempts, rules
    )
    minutes_off = minute_of_day_distance(F.col("called_at"), F.col("promised_minute"))
    return matched_df.withColumn("minutes_off", minutes_off)


def missing_first_calls(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return full block records whose operation had no on-time first call from its agent."""
    return calls.missing_first_calls(*_read_inputs(spark, data_dir, rules), rules)


def missing_callbacks(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return full block records whose operation received none of its promised callbacks."""
    return calls.missing_callbacks(*_read_inputs(spark, data_dir, rules), rules)


def sla_breaches(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return full block records that breached the SLA for first handling."""
    return calls.sla_breaches(read_cleaned_blocks(spark, data_dir, rules), rules)


def cancelled_calls(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return full records of unanswered calls that the agent cancelled."""
    return calls.cancelled_calls(read_cleaned_calls(spark, data_dir, rules))
