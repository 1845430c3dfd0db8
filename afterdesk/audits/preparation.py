"""Data cleaning shared by the status and SMS audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from afterdesk.functions.times import parse_timestamp_lenient, parse_timestamp_strict
from afterdesk.operators.shaping import conform_by_name
from afterdesk.rules import DEFAULT_RULES, Rules

_CRM_METADATA_COLUMNS = ("event_type", "has_note", "event_at")


def parse_time_column(
    df: DataFrame, column: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse a string column into timestamps. Non-string columns are left unchanged."""
    if not isinstance(df.schema[column].dataType, StringType):
        return df
    parse = parse_timestamp_strict if rules.strict_times else parse_timestamp_lenient
    return df.withColumn(column, parse(F.col(column), rules.time_layouts))


def prepare_cases(cases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse ``auth_at`` and drop the CRM metadata columns."""
    return parse_time_column(
        conform_by_name(cases, drop=_CRM_METADATA_COLUMNS), "auth_at", rules
    )
