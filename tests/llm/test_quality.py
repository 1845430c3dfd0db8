"""Tests for the quality classifier and hierarchical pooling of its scores by host and path."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from afterdesk.llm import quality
from afterdesk.llm.boosting import fit_boosted_trees
from afterdesk.llm.queries import quality_scores
from afterdesk.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_dataframe,
    to_sorted_tuples,
    labels,
    edge_case_documents,
)

SCORED_PAGES_SCHEMA = pa.schema(
    {"host": pa.string(), "path": pa.string(), "margin": pa.float64()}
)


def test_held_out_accuracy(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    rows = (
        quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in rows]) >= 0.95


def test_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(0).normal(size=(1_000, 3))
    targets = ((features[:, 0] > 0.5) ^ (features[:, 1] > -0.5)).astype(float)
    trees = fit_boosted_trees(
        features[:800], targets[:800], np.ones(800), max_trees=20, depth=3
    )
    margins = trees.margins(features[800:])
    assert np.mean((margins > 0) == targets[800:]) >= 0.93
    features_df = spark.createDataFrame(pa.table({"x": features[800:].tolist()}))
    assert [
        m for (m,) in features_df.selectExpr(trees.margin_sql("x")).collect()
    ] == pytest.approx(margins)


def test_ambiguous_document_shrinks_toward_site_score_by_sample_size(spark):
    counts_by_site = {
        ("good", "a"): (45, 5),
        ("good", "b"): (40, 10),
        ("good", "spam"): (15, 35),
        ("good", "new"): (0, 0),
        ("bad", "a"): (5, 45),
        ("bad", "b"): (8, 42),
        ("bad", "new"): (0, 0),
        ("sparse", "a"): (0, 1),
        ("new", "a"): (0, 0),
    }
    rows = [
        (*site, margin)
        for site, (good_count, bad_count) in counts_by_site.items()
        for margin in [4.0] * good_count + [-4.0] * bad_count + [0.0]
    ]
    pooled = quality.add_pooled_scores(
        create_dataframe(spark, SCORED_PAGES_SCHEMA, rows)
    ).collect()
    scores = {(row.host, row.path): row.score for row in pooled if row.margin == 0}
    assert scores["new", "a"] == pytest.approx(0.5)
    assert scores["good", "a"] > scores["good", "new"] > 0.5 > scores["good", "spam"]
    assert scores["bad", "a"] < scores["bad", "new"] < 0.5
    assert scores["bad", "a"] < scores["sparse", "a"] < 0.5
    assert all((row.score > 0.5) == (row.margin > 0) for row in pooled if row.margin)


def test_posteriors_match_dense_linear_algebra(spark):
    rng = np.random.default_rng(0)
    shape = num_hosts, paths_per_host, docs_per_path = 6, 3, 5
    probs = np.linspace(0.3, 0.7, num_hosts)[:, None, None] + rng.normal(
        0, 0.05, (num_hosts, paths_per_host, 1)
    )
    probs = probs + rng.normal(0, 0.05, shape)
    within_path_var = probs.var(axis=2, ddof=1).mean()
    path_mean_var = probs.mean(axis=2).var(axis=1, ddof=1).mean()
    between_host_var = (
        probs.mean(axis=(1, 2)).var(ddof=1) - path_mean_var / paths_per_host
    )
    doc_probs = probs.ravel()
    doc_idx = np.arange(probs.size)
    host_ids = doc_idx // (paths_per_host * docs_per_path)
    path_ids = doc_idx // docs_per_path
    group_cov = between_host_var * np.equal.outer(host_ids, host_ids)
    group_cov += (path_mean_var - within_path_var / docs_per_path) * np.equal.outer(
        path_ids, path_ids
    )
    expected = []
    for others_mask in ~np.eye(len(doc_probs), dtype=bool):
        covariance = group_cov[others_mask][:, others_mask] + within_path_var * np.eye(
            len(doc_probs) - 1
        )
        weights = np.linalg.solve(
            covariance, group_cov[others_mask][:, ~others_mask]
        ).ravel()
        expected.append(
            doc_probs.mean() + weights @ (doc_probs[others_mask] - doc_probs.mean())
        )
    pages_df = create_dataframe(
        spark,
        SCORED_PAGES_SCHEMA,
        zip(
            map(str, host_ids), map(str, path_ids), np.log(doc_probs / (1 - doc_probs))
        ),
    )
    pooled = quality.add_pooled_scores(pages_df).orderBy("margin").collect()
    assert [row.path_score for row in pooled] == pytest.approx(
        np.array(expected)[doc_probs.argsort()]
    )


def test_edge_case_documents(spark):
    edge_case_df = edge_case_documents(spark)
    classifier = quality.train_quality_classifier(
        edge_case_df, labels(spark, [(2, 0), (4, 1), (6, None)])
    )
    rows = quality.score_quality(
        edge_case_df, classifier, F.col("source"), F.col("lang")
    ).collect()
    assert to_sorted_tuples(row[:3] for row in rows) == to_sorted_tuples(
        (r[0], r[3], r[2]) for r in EDGE_CASE_ROWS
    )
    assert all(row.score == pytest.approx(0.5) and row.kept for row in rows)


def test_empty_input(spark):
    empty_df = documents(spark, [])
    classifier = quality.train_quality_classifier(empty_df, labels(spark, []))
    assert (
        quality.score_quality(
            empty_df, classifier, F.col("source"), F.col("lang")
        ).collect()
        == []
    )
