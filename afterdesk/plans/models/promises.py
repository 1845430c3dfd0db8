"""Detect callback promises that the audit's fixed marker text misses."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import calls
from afterdesk.functions.free_text import (
    character_trigrams,
    comment_wording,
    mentioned_minute,
)
from afterdesk.operators.joins import with_match_flag, join_on
from afterdesk.plans.inputs import read_cleaned_blocks, read_cleaned_calls
from afterdesk.plans.models.classifier import (
    fit_and_save,
    is_held_out,
    report_model_metrics,
    with_score,
)
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.sinks.datasets import write_dataset

_NUM_TRIGRAM_FEATURES = 2**14


def _label_comments(blocks: DataFrame, attempts: DataFrame, rules: Rules) -> DataFrame:
    """Return commented blocks with the time mentioned and whether a call was made at that time."""
    comment = F.col("comment")
    commented = blocks.where(comment.isNotNull()).select(
        "operation_id",
        "phone",
        "agent",
        "handled_at",
        "closed_at",
        comment,
        mentioned_minute(comment).alias("promised_minute"),
    )
    with_time = commented.drop("agent", "comment").where(
        F.col("promised_minute").isNotNull()
    )
    callbacks = calls.callbacks_made(scratch.materialize(with_time), attempts, rules)
    flagged = with_match_flag(
        commented, callbacks, calls.CALLBACK_REQUIREMENT_COLUMNS, "called_back"
    )
    return flagged.withColumn("wording", comment_wording(comment))


def unmarked_callback_promises(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    min_score: float = 0.5,
) -> DataFrame:
    """Find callback promises with non-standard wording or spelling, and extract the promised time.

    There are no manual labels, so weak supervision is used: a comment is positive if it contains
    the marker or mentions a time at which the customer was then called. A character trigram model
    trained on these labels also finds promises that were *not* kept, and ignores remarks such as
    "the customer called back at 14:30".

    Returns the blocks without the marker whose ``score`` is at least ``min_score``, with the
    ``promised_minute`` of the day, if any, and a ``called_back`` flag for a call at that time.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    blocks = read_cleaned_blocks(spark, data_dir, rules)
    attempts = read_cleaned_calls(spark, data_dir, rules)
    comments = scratch.materialize(_label_comments(blocks, attempts, rules))
    has_marker = calls.promises_callback(rules)
    held_out = is_held_out("operation_id")
    label = (has_marker | F.col("called_back")).alias("label")
    trigrams = character_trigrams(F.col("wording")).alias("trigrams")

    examples = comments.where(~held_out).groupBy("wording", label).count()
    encoder = HashingTF(
        inputCol="trigrams", outputCol="features", numFeatures=_NUM_TRIGRAM_FEATURES
    )
    model = fit_and_save(examples.select(trigrams, "label", "count"), encoder, folder)
    distinct_texts = comments.select("wording").distinct().select("wording", trigrams)
    scores = scratch.materialize(
        with_score(model, distinct_texts, "score").drop("trigrams")
    )
    scored = join_on(comments, scores, ["wording"])
    report_model_metrics(scored.where(held_out), "score", label, folder, min_score)

    unmarked_promises = scored.where(~has_marker & (F.col("score") >= min_score)).drop(
        "wording"
    )
    return write_dataset(unmarked_promises, folder, "unmarked_promises")
