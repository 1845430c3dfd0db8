"""Queries that run each operator on a full table in a data directory, with default parameters.

The tables are ``documents``, ``labels`` (``doc_id``, ``quality``, ``toxic``), ``pages`` and
``embeddings``. Models are trained only on documents that are not ``held_out``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk.llm import (
    bpe,
    embedding_dedup,
    html_text,
    language,
    mixing,
    pii,
    quality,
    simhash,
    toxicity,
)
from afterdesk.llm.pii_spans import RULES
from afterdesk.llm.tables import (
    is_held_out,
    read_corpus_table,
    read_texts,
    select_training_labels,
)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by cosine similarity >= 0.9 and mark which to keep in each group."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def mixture_rates(
    spark: SparkSession, data_dir: str, domain: str = "lang"
) -> DataFrame:
    """Compute per-document sampling rates that upweight the smaller domains.

    The ``domain`` column provides the training labels and must be predictable from the text.
    """
    documents = read_texts(spark, data_dir)
    classifier = mixing.train_domain_classifier(
        documents, select_training_labels(documents, domain)
    )
    rates = mixing.compute_sampling_rates(documents, classifier)
    probabilities = F.map_values("posterior")
    argmax_position = F.array_position(probabilities, F.array_max(probabilities)).cast(
        "int"
    )
    return rates.withColumns(
        {
            "domain": F.element_at(F.map_keys("posterior"), argmax_position),
            "posterior": F.to_json("posterior"),
        }
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path."""
    documents = read_texts(spark, data_dir)
    labels = select_training_labels(
        read_corpus_table(spark, data_dir, "labels"), "quality"
    )
    classifier = quality.train_quality_classifier(documents, labels)
    scores = quality.score_quality(
        documents, classifier, F.col("source"), F.col("lang")
    )
    return scores.withColumn("held_out", is_held_out())


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of 3."""
    groups = simhash.find_near_duplicate_groups(read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return bpe.encode_and_decode(read_texts(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = html_text.extract_main_text(read_texts(spark, data_dir, "pages"))
    length = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", length, "template_subtrees")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    documents = read_texts(spark, data_dir)
    network = language.train_language_network(
        documents, select_training_labels(documents, "lang")
    )
    predictions = language.identify_languages(documents, network)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, counts by kind and a digest of the ``certain`` spans."""
    detections = pii.detect_pii(
        read_texts(spark, data_dir), pii.default_detector(spark)
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])
    kinds = F.col("spans.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind)))
        .cast("bigint")
        .alias(f"n_{kind}")
        for kind in RULES
    ]
    digest = F.sha2(pii.format_spans(certain_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, pii.format_spans(F.col("spans")).alias("spans")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    documents = read_texts(spark, data_dir)
    labels = select_training_labels(
        read_corpus_table(spark, data_dir, "labels"), "toxic"
    )
    score = toxicity.toxicity("text", toxicity.learn_lexicon(documents, labels))
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    )
