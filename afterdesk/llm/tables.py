"""Helpers for reading corpus tables and drawing bounded samples of labelled rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk.folders import Folder
from afterdesk.llm.columns import draw

MAX_CLASSES = 1_000

_NUM_FOLDS = 5
_SAMPLE_SEED = 1
_SMALL_FILE_BYTES = 64 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(_table_path(spark, data_dir, table).path)


def read_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table that is expensive to process per byte.

    A single small file is repartitioned, since the scan cannot split it across tasks.
    """
    df = read_corpus_table(spark, data_dir, table)
    location = _table_path(spark, data_dir, table)
    status = location.file_system().getFileStatus(location.hadoop_path())
    if status.isFile() and status.getLen() < _SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def _table_path(spark: SparkSession, data_dir: str, table: str) -> Folder:
    return Folder(spark, str(data_dir)) / f"{table}.parquet"


def is_held_out() -> Column:
    """Return whether a document is in the 20% held out from training; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(0)


def select_training_labels(df: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the rows that are not held out."""
    return df.where(~is_held_out()).select("doc_id", F.col(label_col).alias("label"))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a stratified sample of at most ``max_examples`` ``text``, ``label``, ``weight`` rows.

    ``labels`` must have ``doc_id`` and ``label``. Each class gets an equal quota so that rare
    classes are represented, and ``weight`` is the number of labelled rows each example represents.
    Rows with a null id, label or text are dropped, and duplicate ids or texts count once. Only the
    sampled ids are broadcast, so the corpus is not shuffled.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts = labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} classes")
    weight = F.lit(1.0)
    if class_counts:
        weights = [
            max(1.0, count * len(class_counts) / max_examples)
            for _, count in class_counts
        ]
        classes = F.lit([label for label, _ in class_counts])
        weight = F.map_from_arrays(classes, F.lit(weights))[F.col("label")]
    sample_key = draw(_SAMPLE_SEED, "doc_id") * F.col("weight")
    sampled_labels = (
        labels.withColumn("weight", weight)
        .where(sample_key < 1)
        .orderBy(sample_key)
        .limit(max_examples)
    )
    texts = (
        documents.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    deduplicated = texts.groupBy(*sampled_labels.columns).agg(
        F.min("text").alias("text")
    )
    return deduplicated.drop("doc_id").distinct()


def collect_examples(sample: DataFrame, **columns: Column) -> pa.Table:
    """Collect a sample's ``label``, ``weight`` and ``columns`` in a deterministic order."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    sort_key = F.xxhash64("text", "label").alias("place")
    return (
        sample.select("label", "weight", sort_key, *aliased_columns)
        .toArrow()
        .sort_by("place")
    )


def as_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )
