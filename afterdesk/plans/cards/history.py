"""Reports on each card's full status history. The status audit checks only the latest status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import status
from afterdesk.audits.preparation import parse_time_column
from afterdesk.functions.identifiers import parse_txn_id
from afterdesk.functions.times import seconds_between
from afterdesk.operators.history import fill_from_previous_row
from afterdesk.operators.joins import join_on, lookup_join, without_match
from afterdesk.operators.running import (
    find_hot_keys,
    previous,
    running_max,
    with_running_aggregates,
)
from afterdesk.operators.temporal import Events, as_of_join
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import CASES, CHANGES
from afterdesk.sinks.datasets import write_dataset
from afterdesk.sources.tables import read_table

_CHANGE_COLUMNS = ("src_order", "pan", "changed_at", "new_status")


def ordered_status_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write all manual changes in audit order, filling a missing key from the card's previous row.

    Reading the ``status_history`` files in name order yields the rows sorted by ``line_no``.
    """
    manual_changes = status.prepare_manual_changes(
        read_table(spark, data_dir, CHANGES), rules
    )
    filled_changes = fill_from_previous_row(
        manual_changes.select(*_CHANGE_COLUMNS, "txn_key"),
        "txn_key",
        "pan",
        status.oldest_first(),
        "key_carried",
    )
    history = status.sort_status_history(filled_changes).select(
        "line_no", *filled_changes.columns
    )
    return write_dataset(
        history, scratch.resolve_output_folder(spark, output_dir), "status_history"
    )


def status_transitions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate card status transitions and the time spent in each status, including auto locks.

    Consecutive changes to the same status form one period. A card's current period has a null
    ``to_status`` and no duration.
    """
    raw_changes = read_table(spark, data_dir, CHANGES).select(*_CHANGE_COLUMNS).dropna()
    changes = parse_time_column(raw_changes, "changed_at", rules).dropna()
    hot_keys = find_hot_keys(raw_changes, ["pan"])
    new_status = F.col("new_status")
    changed_at = F.col("changed_at")

    lag_columns = {"old_status": previous(new_status)}
    with_old_status = with_running_aggregates(
        changes, ["pan"], status.oldest_first(), lag_columns, hot_keys
    )
    period_starts = with_old_status.where(
        ~new_status.eqNullSafe(F.col("old_status"))
    ).drop("old_status")
    lead_columns = {"to_status": previous(new_status), "ended_at": previous(changed_at)}
    periods = with_running_aggregates(
        period_starts, ["pan"], status.latest_first_order(), lead_columns, hot_keys
    )

    duration = seconds_between(changed_at, F.col("ended_at"))
    return periods.groupBy(new_status.alias("from_status"), "to_status").agg(
        F.count("*").alias("periods"),
        F.count_distinct("pan").alias("cards"),
        F.avg(duration).alias("mean_seconds"),
        F.max(duration).cast("bigint").alias("max_seconds"),
    )


def card_status_at_case_time(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each card's status as of the time its case's verdict was recorded.

    This allows superseded cases to be checked too. A case is joined to every card that ever
    referenced it in a suspension. An unreferenced case has one row with a null ``pan``.
    """
    manual_changes = status.prepare_manual_changes(
        read_table(spark, data_dir, CHANGES), rules
    )
    case_references = manual_changes.select(
        parse_txn_id(F.col("txn_key")).alias("txn_id"), "pan"
    ).dropna()
    cases = (
        read_table(spark, data_dir, CASES)
        .select("txn_id", "interaction_at", "card_state", "fraud_flag")
        .dropna(subset=["txn_id", "interaction_at"])
    )
    # Placeholder ids skew the card side, and only an inner join can split that side's partitions.
    case_references = scratch.materialize(case_references.distinct())
    unmatched_cases = without_match(cases, case_references, ["txn_id"])
    matched_cases = join_on(cases, case_references, ["txn_id"])
    cases_with_cards = scratch.materialize(
        matched_cases.unionByName(unmatched_cases, allowMissingColumns=True)
    )
    history = Events(manual_changes, ["pan"], "changed_at", match_nulls=False)
    latest_change_agg = {
        "change": running_max(status.recency("src_order", "new_status"))
    }
    return as_of_join(
        cases_with_cards, history, F.col("interaction_at"), before=latest_change_agg
    ).select(
        *cases_with_cards.columns,
        "change.src_order",
        "change.changed_at",
        F.col("change.new_status").alias("status_then"),
    )


def warm_card_ageing(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    report_date: date | str = "2024-01-15",
) -> DataFrame:
    """List manually suspended cards that were never released or withdrawn, with the days elapsed.

    The age is measured from the first suspension since the card last had another manual status.
    """
    manual_changes = status.prepare_manual_changes(
        read_table(spark, data_dir, CHANGES), rules
    )
    changes = manual_changes.dropna(subset=["pan", "changed_at"])
    is_warm = F.col("new_status").eqNullSafe(rules.keyed_status)
    latest_resolutions = (
        changes.where(~is_warm)
        .groupBy("pan")
        .agg(F.max(status.recency()).alias("resolved"))
    )
    warm_since = F.min("changed_at")
    return (
        lookup_join(changes.where(is_warm), latest_resolutions, ["pan"])
        .where(F.col("resolved").isNull() | (status.recency() > F.col("resolved")))
        .groupBy("pan")
        .agg(
            warm_since.alias("warm_since"),
            F.count("*").alias("warm_changes"),
            F.datediff(
                F.lit(str(report_date)).cast("date"), warm_since.cast("date")
            ).alias("age_days"),
        )
    )
