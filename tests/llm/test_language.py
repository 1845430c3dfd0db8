"""Tests for the byte-level language classifier: gradients, held-out accuracy and edge cases."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from afterdesk.llm import language
from afterdesk.llm.fitting import softmax
from afterdesk.llm.queries import document_languages
from afterdesk.llm.tables import is_held_out, read_corpus_table, select_training_labels
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    documents_from_texts,
    edge_case_documents,
    prose,
)

LANGUAGES = ("aa", "bb", "cc")


def train(docs):
    return language.train_language_network(
        docs, select_training_labels(docs, "lang"), steps=100
    )


@pytest.fixture(scope="module")
def examples(spark):
    return documents(
        spark, [(i, prose(i, 40, lang), lang) for i, lang in enumerate(LANGUAGES * 30)]
    )


@pytest.fixture(scope="module")
def network(examples):
    return train(examples)


def test_held_out_accuracy(spark, sample_dir):
    ground_truth = read_corpus_table(spark, sample_dir, "documents")
    held_out = (
        document_languages(spark, sample_dir)
        .where("held_out")
        .join(ground_truth, "doc_id")
        .collect()
    )
    assert np.mean([row.lang == row.lang_pred for row in held_out]) >= 0.98


def test_held_out_labels_and_partitioning_do_not_affect_the_network(examples, network):
    mislabelled_df = examples.withColumn(
        "lang", F.when(is_held_out(), "zz").otherwise(F.col("lang"))
    )
    retrained = train(mislabelled_df.repartition(3))
    assert retrained.languages == LANGUAGES
    assert all(map(np.array_equal, retrained.parameters(), network.parameters()))


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    filters = tuple(rng.normal(size=bank.shape) for bank in network.filters)
    float64_network = replace(
        network, filters=filters, output=0.1 * rng.normal(size=network.output.shape)
    )
    windows = rng.integers(256, size=(4, language.WINDOW_BYTES))
    classes = np.array([0, 1, 2, 0])

    def compute_loss():
        return -np.log(
            softmax(float64_network.logits(windows))[np.arange(4), classes]
        ).mean()

    for param, gradient in zip(
        float64_network.parameters(), float64_network.gradients(windows, classes)
    ):
        initial_loss = compute_loss()
        initial_param = param.copy()
        param += 1e-6 * rng.normal(size=param.shape)
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * (param - initial_param)).sum(), rel=0.01
        )
        param[:] = initial_param


def test_prediction_uses_entire_text(spark, network):
    text = prose(1, 3_000, "aa") + prose(2, 20_000, "cc")
    assert (
        language.identify_languages(documents_from_texts(spark, [text]), network)
        .first()
        .lang_pred
        == "cc"
    )


def test_edge_case_documents(spark, network):
    rows = language.identify_languages(edge_case_documents(spark), network).collect()
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in rows
    )
    assert all(row.lang_pred in LANGUAGES for row in rows if row.doc_id in (7, 8))
    expected = (
        [(doc_id, "und") for doc_id in (1, 2, 3, None)]
        + [(4, "aa")] * 2
        + [(None, "bb"), (6, "bb")]
    )
    assert to_sorted_tuples(
        row[:2] for row in rows if row.doc_id not in (7, 8)
    ) == to_sorted_tuples(expected)


def test_empty_training_set_and_empty_input(spark, network):
    untrained = train(documents(spark, []))
    assert language.identify_languages(
        documents_from_texts(spark, ["a"]), untrained
    ).collect() == [(0, "und", 0)]
    assert language.identify_languages(documents(spark, []), network).collect() == []
