"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently. Scores are aggregated by path and by host, and the
between-group variances, estimated on the full corpus, determine the shrinkage of each group mean:
a sparse path is shrunk toward its host, and a sparse host toward the corpus. The leave-one-out
posterior of a document's path is the prior, which is then updated with the document's own evidence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.llm.boosting import BoostedTrees, fit_boosted_trees
from afterdesk.llm.columns import map_texts
from afterdesk.llm.tables import as_matrix, collect_examples, sample_labelled_documents
from afterdesk.operators.joins import join_on

DEFAULT_MAX_EXAMPLES = 20_000

_MAX_TREES, _TREE_DEPTH = 30, 3
# Keeps the log-odds finite and lets strong document evidence outweigh any site prior.
_MIN_PRIOR = 0.001
# Lowercase, uppercase, digits, whitespace, prose punctuation, other symbols, and non-ASCII bytes.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\n\r",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES], float
)


def _surface_features(text: bytes) -> list[float]:
    """Compute language-agnostic length, character distribution and repetition features."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    byte_count, word_count, line_count = (
        max(len(parts), 1) for parts in (text, words, lines)
    )
    distinct_lines = set(lines)
    return [
        *(
            _BYTE_CLASS_MATRIX
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / byte_count
        ),
        len(words),
        len(text) / word_count,
        len(set(words)) / word_count,
        len(set(zip(words, words[1:], words[2:]))) / word_count,
        len(words) / line_count,
        len(distinct_lines) / line_count,
        sum(map(len, distinct_lines)) / byte_count,
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / line_count,
    ]


def _features_column() -> Column:
    return map_texts(_surface_features, "text", pa.list_(pa.float64()))


def train_quality_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = DEFAULT_MAX_EXAMPLES
) -> BoostedTrees:
    """Train a binary classifier on up to ``max_examples`` documents with a ``label`` of 1 or 0.

    If there are no examples, the classifier predicts a probability of 0.5 for every text.
    """
    examples = collect_examples(
        sample_labelled_documents(documents, labels, max_examples),
        features=_features_column(),
    )
    if not len(examples):
        return BoostedTrees(0.0, ())
    targets, weights = (
        examples[name].to_numpy().astype(float) for name in ("label", "weight")
    )
    features = as_matrix(examples["features"])
    return fit_boosted_trees(features, targets, weights, _MAX_TREES, _TREE_DEPTH)


@dataclass(frozen=True)
class _VarianceComponents:
    """The corpus mean, and the variances between hosts, between a host's paths and within paths."""

    mean: float
    between_hosts: float
    between_paths: float
    within_paths: float

    def precision(self, doc_count: Column) -> Column:
        """Return the precision (inverse variance) of a path mean as an estimate of its host's."""
        return doc_count / (self.between_paths * doc_count + self.within_paths)

    def pull(self, doc_count: Column, score_sum: Column) -> Column:
        """Return the precision-weighted path mean, which is defined even for zero documents."""
        return score_sum / (self.between_paths * doc_count + self.within_paths)


def _estimate_variance_components(path_stats_df: DataFrame) -> _VarianceComponents:
    """Compute method-of-moments estimates with a nested ANOVA. Collects one row of sums."""
    doc_count = F.col("documents").cast("double")
    score_sum = F.col("total")
    host_stats_df = path_stats_df.groupBy("host").agg(
        F.sum(doc_count).alias("documents"),
        F.sum(score_sum).alias("total"),
        F.count("*").alias("paths"),
        F.sum("squares").alias("squares"),
        F.sum(score_sum**2 / doc_count).alias("path_squares"),
        F.sum(doc_count**2).alias("path_sizes"),
    )
    sum_exprs = {
        **{name: F.col(name) for name in host_stats_df.columns if name != "host"},
        "hosts": F.lit(1),
        "host_squares": score_sum**2 / doc_count,
        "host_sizes": doc_count**2,
        "path_sizes_per_host": F.col("path_sizes") / doc_count,
    }
    stats = host_stats_df.agg(
        *[F.sum(value).alias(name) for name, value in sum_exprs.items()]
    ).first()
    if not stats.documents:
        return _VarianceComponents(0.5, 0.0, 0.0, 1.0)

    def estimate_variance(sum_of_squares: float, dof: float) -> float:
        return max(sum_of_squares, 0.0) / dof if dof > 1e-6 else 0.0

    mean = stats.total / stats.documents
    total_variance = estimate_variance(
        stats.squares - mean * stats.total, stats.documents - 1
    )
    within_paths = estimate_variance(
        stats.squares - stats.path_squares, stats.documents - stats.paths
    )
    within_paths = max(
        within_paths if stats.documents > stats.paths else total_variance, 1e-9
    )
    between_paths = estimate_variance(
        stats.path_squares
        - stats.host_squares
        - (stats.paths - stats.hosts) * within_paths,
        stats.documents - stats.path_sizes_per_host,
    )
    path_contribution = between_paths * (
        stats.path_sizes_per_host - stats.path_sizes / stats.documents
    )
    between_hosts = estimate_variance(
        stats.host_squares
        - mean * stats.total
        - (stats.hosts - 1) * within_paths
        - path_contribution,
        stats.documents - stats.host_sizes / stats.documents,
    )
    return _VarianceComponents(mean, between_hosts, between_paths, within_paths)


def _logit(probability: Column) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))
    return F.log(clipped / (1 - clipped))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def add_pooled_scores(scored_df: DataFrame) -> DataFrame:
    """Add ``host_score``, ``path_score`` and ``score`` to rows with a ``host`` and a ``path``.

    The input ``margin`` column holds the classifier's log-odds under the corpus prior.
    """
    text_score = _sigmoid(F.col("margin"))
    doc_count = F.col("documents")
    score_sum = F.col("total")
    path_stats_df = scratch.materialize(
        scored_df.groupBy("host", "path").agg(
            F.count("*").alias("documents"),
            F.sum(text_score).alias("total"),
            F.sum(text_score**2).alias("squares"),
        )
    )
    model = _estimate_variance_components(path_stats_df)
    host_stats_df = path_stats_df.groupBy("host").agg(
        F.sum(model.precision(doc_count)).alias("host_precision"),
        F.sum(model.pull(doc_count, score_sum)).alias("host_pull"),
    )
    path_precision = model.precision(doc_count - 1)
    path_weighted_mean = model.pull(doc_count - 1, score_sum - text_score)
    host_precision = (
        F.col("host_precision") - model.precision(doc_count) + path_precision
    )
    host_weighted_sum = (
        F.col("host_pull") - model.pull(doc_count, score_sum) + path_weighted_mean
    )
    host_variance = model.between_hosts
    host_posterior = (model.mean + host_variance * host_weighted_sum) / (
        1 + host_variance * host_precision
    )
    path_posterior = host_posterior + model.between_paths * (
        path_weighted_mean - path_precision * host_posterior
    )
    log_likelihood_ratio = F.col("margin") - _logit(F.lit(model.mean))
    return join_on(
        scored_df, join_on(path_stats_df, host_stats_df, ["host"]), ["host", "path"]
    ).select(
        *scored_df.columns,
        text_score.alias("text_score"),
        _sigmoid(_logit(host_posterior)).alias("host_score"),
        _sigmoid(_logit(path_posterior)).alias("path_score"),
        _sigmoid(log_likelihood_ratio + _logit(path_posterior)).alias("score"),
    )


def score_quality(
    documents: DataFrame, classifier: BoostedTrees, host: Column, path: Column
) -> DataFrame:
    """Estimate the probability that each document is high quality from its text and site prior.

    ``host`` and ``path`` are the two grouping keys, such as ``url_host`` and ``url_section`` of a
    URL. Returns ``doc_id``, ``host``, ``path``, the classifier's ``text_score``, the posteriors
    ``host_score`` and ``path_score``, the combined ``score``, and ``kept`` (``score >= 0.5``).

    Texts are never truncated, and a null text is scored as empty. A null host or path forms its
    own group. Null IDs and duplicate rows are preserved, and every row contributes to its site's
    statistics. Other columns are ignored, and empty input produces empty output. Texts are never
    shuffled.
    """
    group_cols = [host.cast("string").alias("host"), path.cast("string").alias("path")]
    margin = F.expr(classifier.margin_sql("features"))
    features_df = documents.select(
        "doc_id", *group_cols, _features_column().alias("features")
    )
    scored_df = scratch.materialize(
        features_df.withColumn("margin", margin).drop("features")
    )
    return (
        add_pooled_scores(scored_df)
        .drop("margin")
        .withColumn("kept", F.col("score") >= 0.5)
    )
