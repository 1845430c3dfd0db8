"""Steps of the SMS audit."""

from pyspark.sql import DataFrame, SparkSession

from afterdesk.audits import sms
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import CASES, MESSAGES
from afterdesk.sources.tables import read_table


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, CASES)


def compare_counts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a single row comparing the message count with the eligible case count."""
    return sms.compare_counts(*_read_inputs(spark, data_dir), rules)


def cases_without_sms(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return full records of eligible cases with no message for their phone number."""
    return sms.audit(*_read_inputs(spark, data_dir), rules)["missing_sms"]


def sms_without_case(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return full records of messages with no eligible case for their phone number."""
    return sms.audit(*_read_inputs(spark, data_dir), rules)["missing_case"]
