"""Tests for fitting and applying sampling rates."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from afterdesk.llm import mixing
from afterdesk.llm.tables import sample_labelled_documents, select_training_labels
from tests.llm.corpus import documents, edge_case_documents, prose

DOMAINS = ("aa", "bb", "cc")


@pytest.fixture(scope="module")
def corpus(spark):
    languages = ["aa"] * 420 + ["bb"] * 120 + ["cc"] * 60
    return documents(
        spark,
        [(i, prose(i, 20 + i % 50, lang), lang) for i, lang in enumerate(languages)],
    )


@pytest.fixture(scope="module")
def classifier(corpus):
    return mixing.train_domain_classifier(
        corpus, select_training_labels(corpus, "lang")
    )


def fit(spark, tokens, posteriors, mixture):
    membership_df = spark.createDataFrame(
        pa.table({"tokens": tokens, "posterior": posteriors.tolist()})
    )
    fitted = mixing.fit_rates(membership_df.coalesce(1), DOMAINS, mixture)
    return fitted, np.ravel(
        membership_df.select(fitted.rate(F.col("posterior"))).collect()
    )


def test_soft_memberships_meet_targets_within_rate_bounds(spark):
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([0.4, 0.1, 0.05], 400)
    mixture = mixing.Mixture({"aa": 1, "bb": 1, "cc": 1}, max_rate=5, tolerance=1e-3)
    fitted, rates = fit(spark, tokens, posteriors, mixture)
    assert 0 <= rates.min() < rates.max() == 5
    assert rates * tokens @ posteriors == pytest.approx(
        [tokens.sum() / 3] * 3, rel=0.004
    )
    assert rates * tokens @ posteriors == pytest.approx(list(fitted.expected.values()))


def test_infeasible_target_caps_rate_and_is_logged(spark, caplog):
    mixture = mixing.Mixture({"aa": 1, "cc": 1})
    _, rates = fit(spark, [900, 90, 10], np.eye(3), mixture)
    assert rates == pytest.approx([500 / 900, 0, 4])
    assert "short of the targets" in caplog.text


def test_resampled_corpus_matches_target_token_shares(corpus, classifier):
    weights = {"aa": 0.3, "bb": 0.4, "cc": 0.3}
    token_counts = Counter()
    for row in mixing.resample(corpus, classifier, mixing.Mixture(weights)).collect():
        token_counts[row.lang] += len(row.text.split())
    shares = {
        lang: count / token_counts.total() for lang, count in token_counts.items()
    }
    assert shares == pytest.approx(weights, abs=0.04)


def test_mixed_text_has_membership_in_both_domains(spark, classifier):
    texts = [(n, prose(1, n, "aa") + prose(2, 100 - n, "bb")) for n in range(0, 101, 5)]
    rows = (
        documents(spark, texts)
        .select(classifier.membership("text")["posterior"])
        .collect()
    )
    shares = [posterior[0] for (posterior,) in rows]
    assert (
        shares[0] < 0.05
        and shares[-1] > 0.95
        and any(0.3 < share < 0.7 for share in shares)
    )


def test_edge_case_documents_are_resampled_at_their_rates(spark, classifier):
    docs = edge_case_documents(spark)
    rates = mixing.compute_sampling_rates(docs, classifier).collect()
    assert len(rates) == docs.count() and all(0 <= row.rate <= 4 for row in rates)
    assert all(abs(row.copies - row.rate) < 1 for row in rates)
    assert [row.tokens for row in rates if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    resampled = mixing.resample(docs.repartition(3), classifier).collect()
    assert set(resampled) <= set(docs.collect())
    expected_counts = Counter(row.doc_id for row in rates for _ in range(row.copies))
    assert Counter(row.doc_id for row in resampled) == expected_counts


def test_empty_input(spark):
    empty_df = documents(spark, [])
    classifier = mixing.train_domain_classifier(
        empty_df, select_training_labels(empty_df, "lang")
    )
    assert mixing.compute_sampling_rates(empty_df, classifier).collect() == []


def test_rejects_invalid_weights():
    with pytest.raises(ValueError, match="negative"):
        mixing.Mixture({"aa": -1, "bb": 2})
    with pytest.raises(ValueError, match="zz"):
        mixing.Mixture({"zz": 1}).targets(DOMAINS, np.ones(3))


def test_labelled_sample_is_bounded_and_balanced(corpus):
    sample = sample_labelled_documents(
        corpus, corpus.withColumnRenamed("lang", "label"), 90
    ).collect()
    label_counts = Counter(row.label for row in sample)
    assert (
        label_counts.total() <= 90
        and min(label_counts[domain] for domain in DOMAINS) >= 18
    )
    assert {row.label: row.weight for row in sample} == {"aa": 14, "bb": 4, "cc": 2}
