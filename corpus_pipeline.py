"""Pipeline that turns raw documents into a cleaned, balanced and tokenized training corpus.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
but the last preserve the input columns. Null and empty texts pass through, identical rows are
removed along with the other duplicates, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.llm import bpe, mixing, pii, simhash, toxicity
from afterdesk.llm.tables import read_corpus_table, read_texts, select_training_labels
from afterdesk.sinks.datasets import write_dataset


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labelled documents in ``sf_dir``."""
    labelled_docs = read_corpus_table(spark, sf_dir, "documents")
    labels = select_training_labels(read_corpus_table(spark, sf_dir, "labels"), "toxic")
    return toxicity.drop_toxic(docs, toxicity.learn_lexicon(labelled_docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster, linking at Hamming distance 3 or less."""
    return simhash.keep_one_per_group(
        docs, simhash.SimHashConfig(shingle_words=3, max_distance=3)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``."""
    redacted = pii.redact_pii(docs, pii.default_detector(spark))
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to increase the token share of underrepresented languages."""
    classifier = mixing.train_domain_classifier(
        docs, select_training_labels(docs, "lang")
    )
    return mixing.resample(docs, classifier)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and flag whether the round trip is lossless."""
    token_ids, decoded_text = bpe.Tokenizer(spark).round_trip("text")
    return docs.select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        token_ids.alias("token_ids"),
        (decoded_text == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_domains),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, writing each output under its stage name."""
    folder = scratch.resolve_output_folder(spark, output_dir)
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_dataset(stage(spark, docs, sf_dir), folder, name)
    return docs
