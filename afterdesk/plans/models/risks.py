"""Risk models that train on rows before a cutoff and score rows at or after it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits.calls import breaches_sla
from afterdesk.functions.times import (
    just_before,
    timestamp_ntz_literal,
    seconds_between,
)
from afterdesk.operators.running import running_count, running_max, running_sum
from afterdesk.operators.temporal import Events, as_of_join
from afterdesk.plans.inputs import read_cleaned_calls
from afterdesk.plans.models.classifier import (
    DEFAULT_CUTOFF,
    fit_and_save,
    build_feature_hasher,
    report_model_metrics,
    with_score,
)
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import BLOCKS
from afterdesk.sinks.datasets import write_dataset
from afterdesk.sources.tables import read_table


def _cross_features(*features: Column) -> Column:
    """Cross ``features`` into one categorical feature, treating null as a value of its own."""
    return F.concat_ws(
        "/", *[F.coalesce(col.cast("string"), F.lit("none")) for col in features]
    )


def _log_bucket(value: Column, base: float) -> Column:
    return F.when(value >= 0, F.floor(F.log(base, value + 1)))


def _train_and_score(
    df: DataFrame,
    features: dict[str, Column],
    label: Column,
    in_scoring_period: Column,
    columns: list[str],
    output_dir: str | None,
) -> DataFrame:
    folder = scratch.resolve_output_folder(df.sparkSession, output_dir)
    featurized = df.withColumns(features)
    training = featurized.where(~in_scoring_period & label.isNotNull())
    examples = training.groupBy(*features, label.alias("label")).count()
    model = fit_and_save(examples, build_feature_hasher(list(features)), folder)
    scored = with_score(model, featurized.where(in_scoring_period), "risk").select(
        *columns, "risk"
    )
    risks = write_dataset(scored, folder, "risks")
    report_model_metrics(risks, "risk", label, folder)
    return risks


def sla_breach_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    cut_off: datetime | str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict which new blocks will breach the SLA, so that they can be prioritized.

    The model uses only features available at blocking time: hour, weekday, fraud status, channel
    and payment amount. It is saved alongside the ``risks`` dataset and the evaluation metrics.
    """
    blocked_at = F.col("blocked_at")
    features = {
        "by_hour": _cross_features(F.hour(blocked_at)),
        "by_weekday": _cross_features(F.weekday(blocked_at.cast("date"))),
        "by_status": _cross_features(F.upper(F.trim("fraud_status"))),
        "by_channel": _cross_features(F.col("channel")),
        "by_amount": _cross_features(_log_bucket(F.col("amount"), 4.0)),
    }
    blocks = read_table(spark, data_dir, BLOCKS)
    return _train_and_score(
        blocks.withColumn("breached", breaches_sla(rules.sla_minutes)),
        features,
        F.col("breached"),
        blocked_at >= timestamp_ntz_literal(cut_off),
        ["operation_id", "blocked_at", "breached"],
        output_dir,
    )


def call_failure_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    cut_off: datetime | str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict whether a call will go unanswered, to better schedule first calls and redials.

    The features are the hour, the outcome of and time since the phone's last call, and its prior
    call count and failure rate. History features use only calls that started strictly earlier. The
    model is saved alongside the ``risks`` dataset and the evaluation metrics.
    """
    columns = ["src_order", "phone", "started_at", "failed"]
    started_at = F.col("started_at")
    failed = F.col("failed")
    attempts = read_cleaned_calls(spark, data_dir, rules).select(*columns)
    attempts = attempts.dropna(subset=["phone", "started_at"])
    history_aggs = {
        "earlier_calls": running_count(),
        "earlier_failures": running_sum(failed),
        "last_call": running_max(F.struct(started_at, failed)),
    }
    outcomes = Events(attempts.where(failed.isin(0, 1)), ["phone"], "started_at")
    history = as_of_join(
        attempts, outcomes, just_before(started_at), before=history_aggs
    )

    gap_seconds = seconds_between(F.col("last_call.started_at"), started_at)
    failure_rate_bucket = F.round(
        5 * F.col("earlier_failures") / F.col("earlier_calls")
    )
    call_count_bucket = F.least(
        _log_bucket(F.coalesce("earlier_calls", F.lit(0)), 2.0), F.lit(4)
    )
    features = {
        "by_hour": _cross_features(F.hour(started_at)),
        "by_last_call": _cross_features(
            F.col("last_call.failed"), _log_bucket(gap_seconds, 10.0)
        ),
        "by_record": _cross_features(failure_rate_bucket, call_count_bucket),
    }
    return _train_and_score(
        scratch.materialize(history),
        features,
        F.when(failed.isin(0, 1), failed == 1),
        started_at >= timestamp_ntz_literal(cut_off),
        columns,
        output_dir,
    )
