"""End-to-end tests for the corpus pipeline. All toxic terms and email addresses are synthetic."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from afterdesk.llm.bpe import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_dataframe,
    to_sorted_tuples,
    prose,
    add_conflicting_columns,
)

LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def run(spark, folder, rows, labels):
    """Run the pipeline and return the input DataFrame followed by each stage's written output."""
    input_df = add_conflicting_columns(documents(spark, rows))
    input_df.write.parquet(str(folder / "documents.parquet"))
    create_dataframe(spark, LABELS_SCHEMA, labels).write.parquet(
        str(folder / "labels.parquet")
    )
    corpus_pipeline.run(spark, str(folder), str(folder / "out"))
    return input_df, *(
        spark.read.parquet(str(folder / "out" / s)) for s, _ in corpus_pipeline.STAGES
    )


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_applies_every_stage(spark, tmp_path):
    clean = [
        (doc_id, prose(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate(["aa", "cc"] * 40, 100)
    ]
    toxic = [
        (doc_id, f"{prose(doc_id)} zorg {prose(-doc_id, 20)} zorg", "aa")
        for doc_id in range(200, 215)
    ]
    duplicates = [(300, clean[0][1].upper(), "aa"), (301, clean[0][1], "aa")]
    with_pii = [(400, f"{prose(400, lang='cc')} mail ann@example.org", "cc")]
    labels = [(row[0], 1, int(row in toxic)) for row in clean + toxic[:12]] + [
        (4, None, None)
    ]
    rows = EDGE_CASE_ROWS + clean + toxic + duplicates + with_pii
    input_df, non_toxic_df, deduped_df, redacted_df, mixed_df, encoded_df = run(
        spark, tmp_path, rows, labels
    )

    assert all(
        df.dtypes == input_df.dtypes
        for df in (non_toxic_df, deduped_df, redacted_df, mixed_df)
    )
    assert ids(input_df) - ids(non_toxic_df) == set(range(200, 215))
    assert ids(non_toxic_df) - ids(deduped_df) == {2, 3, 300, 301}
    assert deduped_df.count() == len(ids(deduped_df)) == redacted_df.count()
    (changed_row,) = (
        redacted_df.drop("n_chars").exceptAll(deduped_df.drop("n_chars")).collect()
    )
    assert changed_row.text == with_pii[0][1].replace("ann@example.org", "[EMAIL]")
    assert redacted_df.where(F.length("text") != F.col("n_chars")).count() == 0
    assert mixed_df.subtract(redacted_df).count() == 0
    assert (
        mixed_df.where("lang = 'cc'").count()
        > 1.5 * redacted_df.where("lang = 'cc'").count()
    )
    decoded_df = encoded_df.select(
        "doc_id", Tokenizer(spark).decode(F.col("token_ids")), "lossless"
    )
    expected = [(row.doc_id, row.text or "", True) for row in mixed_df.collect()]
    assert to_sorted_tuples(decoded_df.collect()) == to_sorted_tuples(expected)


def test_empty_tables(spark, tmp_path):
    assert [df.count() for df in run(spark, tmp_path, [], [])] == [0] * 6
