"""Probabilistic record linkage for statuses and cases that do not join on transaction ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import status
from afterdesk.functions.identifiers import card_last_four
from afterdesk.functions.times import seconds_between
from afterdesk.operators.history import top_n_per_key
from afterdesk.operators.joins import with_match_flag, join_on
from afterdesk.operators.running import running_max, running_min
from afterdesk.operators.temporal import Events, as_of_join
from afterdesk.plans.inputs import read_latest_statuses
from afterdesk.plans.models.classifier import (
    fit_and_save,
    build_feature_hasher,
    is_held_out,
    report_model_metrics,
    with_score,
)
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import CASES
from afterdesk.sinks.datasets import write_dataset
from afterdesk.sources.tables import read_table

_STATUS_COLUMNS = ("pan", "src_order", "changed_at", "new_status")
_CASE_COLUMNS = (
    "interaction_at",
    "txn_id",
    "masked_pan",
    "card_state",
    "fraud_flag",
    "expected_status",
)


def _find_nearest_cases(
    statuses: DataFrame, cases: DataFrame, rules: Rules
) -> DataFrame:
    """Pair each status with the nearest earlier and later case per expected status.

    Candidates must share the card's last four digits. All else being equal, the score decreases
    with the time between status and case, so no more distant case can score higher. This avoids
    generating all pairs with the same digits, whose number grows quadratically with the data.
    """
    expected_statuses = [None, *sorted({rule.status for rule in rules.status_rules})]
    case_structs = [
        F.when(F.col("expected_status").eqNullSafe(expected), F.struct(*_CASE_COLUMNS))
        for expected in expected_statuses
    ]
    before = {
        f"earlier_{index}": running_max(case) for index, case in enumerate(case_structs)
    }
    after = {
        f"later_{index}": running_min(case) for index, case in enumerate(case_structs)
    }
    events = Events(cases, ["ending"], "interaction_at", match_nulls=False)
    return (
        as_of_join(statuses, events, F.col("changed_at"), before, after)
        .select(*statuses.columns, F.explode(F.array(*before, *after)).alias("case"))
        .where(F.col("case").isNotNull())
    )


def _seconds_apart() -> Column:
    return seconds_between(F.col("changed_at"), F.col("case.interaction_at"))


def _build_features(rules: Rules) -> dict[str, Column]:
    agreement = (
        F.when(F.col("new_status") == F.col("case.expected_status"), "agrees")
        .when(status.has_rule(rules), "contradicts")
        .otherwise("no rule")
    )
    event_order = F.when(_seconds_apart() >= 0, "status first").otherwise(
        "verdict first"
    )
    return {
        "relation": F.concat_ws(", ", agreement, event_order),
        "log_seconds": F.round(F.log1p(F.abs(_seconds_apart())), 1),
    }


def _select_mutual_best_matches(scored: DataFrame) -> DataFrame:
    """Keep the top-scoring case per card, then the top-scoring remaining card per case."""
    order_by = [F.desc("score"), F.abs(_seconds_apart()), F.col("case"), F.col("pan")]
    per_card = top_n_per_key(scored, ["pan"], order_by, 1, "rank")
    txn_id = F.col("case.txn_id")
    case_key = F.struct(txn_id, F.when(txn_id.isNull(), F.col("case")))
    return top_n_per_key(
        per_card.withColumn("wanted", case_key), ["wanted"], order_by, 1, "rank"
    )


def orphan_status_case_linkage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    min_score: float = 0.5,
) -> DataFrame:
    """Propose a case for each latest status whose transaction ID is missing, malformed or unknown.

    Cards that do match on ID provide the training data: their own case is a positive example, and
    unmatched cases with the same last four digits are negative examples. The features are the time
    between status and verdict, which came first, and whether they agree. Each card and each
    unmatched case appears in at most one link, and links scoring below ``min_score`` are dropped.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    cases = (
        read_table(spark, data_dir, CASES)
        .withColumn("ending", card_last_four(F.trim("masked_pan")))
        .withColumn("expected_status", status.expected_status(rules))
    )
    latest = read_latest_statuses(spark, data_dir, rules).select(
        *_STATUS_COLUMNS, "txn_id"
    )
    latest = with_match_flag(latest, cases, ["txn_id"], "matched", match_nulls=False)
    latest = scratch.materialize(latest)
    orphan_cases = status.find_cases_without_status(cases, latest).select(
        "ending", *_CASE_COLUMNS
    )
    statuses = latest.dropna(subset=["changed_at"]).withColumn(
        "ending", card_last_four(F.trim("pan"))
    )
    candidates = scratch.materialize(
        _find_nearest_cases(statuses, scratch.materialize(orphan_cases), rules)
    )

    latest_cases = cases.groupBy("txn_id", "ending").agg(
        F.max(F.struct(*_CASE_COLUMNS)).alias("case")
    )
    true_links = join_on(
        statuses, latest_cases, ["txn_id", "ending"], match_nulls=False
    )
    features = _build_features(rules)
    examples = scratch.materialize(
        true_links.withColumn("label", F.lit(True))
        .unionByName(candidates.where("matched").withColumn("label", F.lit(False)))
        .withColumns(features)
        .select(*features, "label", is_held_out("pan").alias("held_out"))
        .dropna()
    )
    training = examples.where(~F.col("held_out")).groupBy(*features, "label").count()
    model = fit_and_save(training, build_feature_hasher(list(features)), folder)
    scored_holdout = with_score(model, examples.where("held_out"), "score")
    report_model_metrics(scored_holdout, "score", F.col("label"), folder, min_score)

    scored = with_score(
        model, candidates.where(~F.col("matched")).withColumns(features), "score"
    )
    links = _select_mutual_best_matches(
        scored.where(F.col("score") >= min_score)
    ).select(
        *_STATUS_COLUMNS,
        F.col("txn_id").alias("typed_txn_id"),
        F.col("case.txn_id").alias("case_txn_id"),
        "case.masked_pan",
        "case.interaction_at",
        "case.card_state",
        "case.fraud_flag",
        _seconds_apart().alias("seconds_apart"),
        "score",
    )
    return write_dataset(links, folder, "proposed_links")
