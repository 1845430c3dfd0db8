"""Steps of the status audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk.audits import preparation, status
from afterdesk.functions.identifiers import parse_txn_id
from afterdesk.plans.inputs import read_latest_statuses
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import CASES, CHANGES
from afterdesk.sources.tables import read_table


def prepare_cases(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the CRM cases prepared for the audits, with the operation timestamp parsed."""
    return preparation.prepare_cases(read_table(spark, data_dir, CASES), rules)


def derive_txn_id(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each manual change with the key extracted from its comment and the parsed txn id."""
    manual_changes = status.prepare_manual_changes(
        read_table(spark, data_dir, CHANGES), rules
    )
    return manual_changes.withColumn("txn_id", parse_txn_id(F.col("txn_key")))


def latest_per_key(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest audited status change per card, with its own or inherited key."""
    return read_latest_statuses(spark, data_dir, rules)


def quarantine_invalid_keys(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest statuses that have no valid transaction id, with the invalid key."""
    _, invalid_df = status.quarantine_invalid_keys(
        read_latest_statuses(spark, data_dir, rules)
    )
    return invalid_df


def match_status_to_cases(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join the latest statuses to cases on transaction id, whether or not they are consistent."""
    latest_statuses = read_latest_statuses(spark, data_dir, rules)
    return status.match_status_to_cases(
        latest_statuses, prepare_cases(spark, data_dir, rules)
    )


def status_rule_violations(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return status-case pairs where the case verdict contradicts the card's latest status."""
    latest_statuses = read_latest_statuses(spark, data_dir, rules)
    return status.find_status_rule_violations(
        latest_statuses, prepare_cases(spark, data_dir, rules), rules
    )


def statuses_without_case(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest statuses whose transaction id has no matching CRM case."""
    valid_df, _ = status.quarantine_invalid_keys(
        read_latest_statuses(spark, data_dir, rules)
    )
    return status.find_statuses_without_case(
        valid_df, read_table(spark, data_dir, CASES)
    )


def cases_without_status(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the cases that are not referenced by any card's latest status."""
    latest_statuses = read_latest_statuses(spark, data_dir, rules)
    return status.find_cases_without_status(
        prepare_cases(spark, data_dir, rules), latest_statuses
    )
