"""Reports on status-to-case matching, with suggested fixes for unmatched records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import status
from afterdesk.functions.free_text import last_cited_id
from afterdesk.functions.identifiers import card_last_four
from afterdesk.operators.joins import (
    with_match_flag,
    join_on,
    lookup_join,
    with_match,
    without_match,
)
from afterdesk.operators.similarity import id_typo_join
from afterdesk.plans.inputs import read_latest_statuses
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import CASES, CHANGES
from afterdesk.sources.tables import read_table


def status_case_matrix(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cross-tabulate all matched statuses and verdicts, to show which combinations no rule covers.

    Cases are pre-aggregated by id and verdict to avoid join fan-out.
    """
    grouped_cases = read_table(spark, data_dir, CASES).groupBy(
        "txn_id", "card_state", "fraud_flag"
    )
    latest_statuses = read_latest_statuses(spark, data_dir, rules)
    verdict = (
        F.when(status.violates_rule(rules), "mismatch")
        .when(status.has_rule(rules), "ok")
        .otherwise("no_rule")
    )
    group_columns = ["new_status", "card_state", "fraud_flag"]
    return (
        join_on(latest_statuses, grouped_cases.count(), ["txn_id"], match_nulls=False)
        .groupBy(*group_columns)
        .agg(F.sum("count").alias("pairs"), F.count("*").alias("cards"))
        .select(*group_columns, verdict.alias("verdict"), "pairs", "cards")
    )


def statuses_citing_another_card(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find latest statuses whose transaction id matches only cases for a different card.

    The status audit joins on the id alone, so it checks these against another card's verdict.
    ``masked_pan`` is the minimum among the referenced cases. Cases with a null ``masked_pan`` are
    inconclusive and are ignored.
    """
    masked_pans = (
        read_table(spark, data_dir, CASES).select("txn_id", "masked_pan").dropna()
    )
    latest_statuses = read_latest_statuses(spark, data_dir, rules)
    matched_statuses = join_on(
        latest_statuses.select(
            "pan", "src_order", "changed_at", "new_status", "txn_id"
        ),
        masked_pans.groupBy("txn_id").agg(F.min("masked_pan").alias("masked_pan")),
        ["txn_id"],
    )
    return without_match(
        matched_statuses.withColumn("ending", card_last_four(F.trim("pan"))),
        masked_pans.withColumn("ending", card_last_four(F.trim("masked_pan"))),
        ["txn_id", "ending"],
    ).drop("ending")


def invalid_key_recovery(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Suggest a transaction id for each card that the status audit quarantines.

    The suggestion is the last number in id format from the card's latest manual comment that has
    one. ``steps_back`` counts the newer changes, and ``has_case`` flags ids that exist in the CRM.
    """
    _, invalid_statuses = status.quarantine_invalid_keys(
        read_latest_statuses(spark, data_dir, rules)
    )
    manual_changes = status.prepare_manual_changes(
        read_table(spark, data_dir, CHANGES), rules
    )
    parsed_changes = scratch.materialize(
        with_match(manual_changes, invalid_statuses, ["pan"]).select(
            "pan",
            status.recency().alias("recency"),
            F.col("src_order").alias("source_order"),
            last_cited_id(F.col("comment"), rules.key_width).alias("txn_id"),
        )
    )
    latest_matches = (
        parsed_changes.where(F.col("txn_id").isNotNull())
        .groupBy("pan")
        .agg(F.max(F.struct("recency", "source_order", "txn_id")).alias("hit"))
    )
    is_newer = (F.col("recency") > F.col("hit.recency")).cast("int")
    suggestions = (
        lookup_join(parsed_changes.select("pan", "recency"), latest_matches, ["pan"])
        .groupBy("pan", "hit.txn_id", "hit.source_order")
        .agg(F.sum(is_newer).alias("steps_back"))
    )
    cases = read_table(spark, data_dir, CASES)
    with_case_flag = with_match_flag(
        suggestions, cases, ["txn_id"], "has_case", match_nulls=False
    )
    return with_case_flag.withColumnRenamed("txn_id", "recovered_txn_id")


def mistyped_txn_id_candidates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fuzzy-join statuses without a case to unmatched cases whose id differs by a single typo.

    ``card_agrees`` is true if the last four digits of the card and the case's masked PAN are equal,
    which is strong evidence of a true match.
    """
    latest_statuses = read_latest_statuses(spark, data_dir, rules, stored=True)
    valid_statuses, _ = status.quarantine_invalid_keys(latest_statuses)
    cases = read_table(spark, data_dir, CASES)
    typed_id = F.col("txn_id").alias("typed_txn_id")
    case_id = F.col("txn_id").alias("case_txn_id")
    unmatched_statuses = status.find_statuses_without_case(
        valid_statuses, cases
    ).select("pan", typed_id)
    unmatched_cases = (
        status.find_cases_without_status(cases, valid_statuses)
        .select(case_id)
        .distinct()
    )
    pairs = id_typo_join(
        unmatched_statuses,
        unmatched_cases,
        "typed_txn_id",
        "case_txn_id",
        rules.key_width,
    )
    return with_match_flag(
        pairs.withColumn("ending", card_last_four(F.col("pan"))),
        cases.select(case_id, card_last_four(F.col("masked_pan")).alias("ending")),
        ["case_txn_id", "ending"],
        "card_agrees",
    ).drop("ending")
