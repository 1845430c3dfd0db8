"""Reports on the fields parsed from SMS message text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk.audits.sms import parse_messages
from afterdesk.functions.free_text import (
    extract_datetime_text,
    lacks_year,
    message_template,
    parse_message_time,
)
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import MESSAGES
from afterdesk.sources.tables import read_table


def parse_sms_texts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the card digits and operation timestamp from the text of each message.

    Timestamps without a year use ``rules.default_year``.
    """
    parsed = parse_messages(read_table(spark, data_dir, MESSAGES), rules)
    return parsed.select(
        "phone", "created_at", "card_digits", "time_text", "operation_at"
    )


def sms_year_repair(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Infer the missing year of operation timestamps from each message's send time.

    A fixed default year is wrong across a year boundary. An operation precedes its message, so the
    send year is used if it gives a timestamp at or before the send time, else the previous year.
    """
    time_text = F.col("time_text")
    sent_at = F.col("created_at")
    candidates = [
        parse_message_time(time_text, F.year(sent_at) - years_ago)
        for years_ago in (0, 1)
    ]
    repaired_at = F.coalesce(
        *[F.when(candidate <= sent_at, candidate) for candidate in candidates]
    )
    return (
        read_table(spark, data_dir, MESSAGES)
        .withColumn("time_text", extract_datetime_text(F.col("text")))
        .where(lacks_year(time_text))
        .select(
            "phone",
            "created_at",
            parse_message_time(time_text, rules.default_year).alias("default_at"),
            repaired_at.alias("repaired_at"),
        )
        .withColumn("differs", ~F.col("default_at").eqNullSafe(F.col("repaired_at")))
    )


def sms_template_coverage(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the messages per template, and how many yield card digits and a valid timestamp."""
    return (
        parse_messages(read_table(spark, data_dir, MESSAGES), rules)
        .groupBy(message_template(F.col("text")).alias("template"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.length("card_digits") == 4).alias("with_card_digits"),
            F.count("operation_at").alias("with_time"),
            F.min("created_at").alias("first_sent"),
            F.max("created_at").alias("last_sent"),
        )
    )
