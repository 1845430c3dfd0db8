"""Resample a corpus to target domain weights using soft (fractional) domain membership.

A classifier assigns each document a posterior over the domains, and its tokens are attributed to
them proportionally. Projected gradient descent then fits a per-document sampling rate, minimizing
the squared error between each domain's expected and target token counts. Each step runs one
aggregation over the documents and collects one value per domain.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.llm.columns import bind_once, draw, map_texts, unique_column_name
from afterdesk.llm.fitting import Adam, softmax, cross_entropy_gradient
from afterdesk.llm.tables import as_matrix, collect_examples, sample_labelled_documents

logger = logging.getLogger(__name__)

DEFAULT_MAX_EXAMPLES = 4_000
UNKNOWN_DOMAIN = "unknown"

_FEATURE_BITS = 10
_TRAINING_STEPS = 150
_WEIGHT_DECAY = 1e-4
_MEMBERSHIP_TYPE = pa.struct(
    {"tokens": pa.int64(), "posterior": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class Mixture:
    """Configuration of the target domain mixture.

    Attributes:
        weights: Relative weights by domain; unlisted domains get zero. Defaults to each domain's
            token count raised to ``flattening``, which upweights small domains.
        flattening: Smoothing exponent; 1 keeps the original proportions and 0 makes them uniform.
        size: Target token count, as a multiple of the corpus token count.
        max_rate: Maximum expected number of copies of a document.
        tolerance: Fitting stops when every domain is within this fraction of the total target
            token count from its own target, or when the error stops decreasing.
        max_steps: Maximum number of gradient steps. Missed targets are logged.
        seed: Random seed for stochastic rounding of the sampling rates.
    """

    weights: Mapping[str, float] | None = None
    flattening: float = 0.5
    size: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [1.0] if self.weights is None else list(self.weights.values())
        if sum(weights) <= 0 or min(weights) < 0 or min(self.size, self.max_rate) <= 0:
            raise ValueError(
                "weights must not be negative, and their sum and the limits positive"
            )

    def targets(self, domains: Sequence[str], token_counts: np.ndarray) -> np.ndarray:
        """Return the target token count of each domain, given its current token count."""
        if self.weights is None:
            weights = token_counts**self.flattening
        elif unknown_domains := sorted(set(self.weights) - set(domains)):
            raise ValueError(
                f"the classifier does not know {', '.join(unknown_domains)}"
            )
        else:
            weights = np.array([self.weights.get(domain, 0.0) for domain in domains])
        return self.size * token_counts.sum() * weights / (weights.sum() or 1)


DEFAULT_MIXTURE = Mixture()


def _trigram_features(text: bytes) -> np.ndarray:
    """Return square-rooted hashed byte trigram frequencies, a unit vector for any text length."""
    data = np.frombuffer(b" %b " % text.lower(), np.uint8).astype(np.uint32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
    counts = np.bincount(buckets, minlength=2**_FEATURE_BITS)
    return np.sqrt(counts / max(len(buckets), 1), dtype=np.float32)


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on hashed byte trigram features."""

    domains: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def membership(self, text: Column | str) -> Column:
        """Return the full text's whitespace token count (``tokens``) and domain ``posterior``."""

        def classify(data: bytes) -> tuple[int, np.ndarray]:
            return len(data.split()), softmax(
                _trigram_features(data) @ self.weights + self.bias
            )

        return map_texts(classify, text, _MEMBERSHIP_TYPE)


def train_domain_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = DEFAULT_MAX_EXAMPLES
) -> DomainClassifier:
    """Train a classifier on up to ``max_examples`` texts from ``labels`` (``doc_id``, ``label``).

    If there are no examples, the classifier has the single domain ``unknown``.
    """
    sample_df = sample_labelled_documents(documents, labels, max_examples)
    features_col = map_texts(_trigram_features, "text", pa.list_(pa.float32()))
    examples = collect_examples(sample_df, profile=features_col)
    if not len(examples):
        return DomainClassifier(
            (UNKNOWN_DOMAIN,), np.zeros((2**_FEATURE_BITS, 1)), np.zeros(1)
        )
    domains, classes = np.unique(
        examples["label"].cast("string").to_pylist(), return_inverse=True
    )
    features = as_matrix(examples["profile"])
    weights = np.zeros((2**_FEATURE_BITS, len(domains)), np.float32)
    bias = np.zeros(len(domains), np.float32)
    optimizer = Adam([weights, bias], 0.3, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        logit_grad = cross_entropy_gradient(features @ weights + bias, classes)
        optimizer.update(
            [features.T @ logit_grad + _WEIGHT_DECAY * weights, logit_grad.sum(axis=0)]
        )
    # The sample is class-balanced but the corpus is not, so correct the bias for the class priors.
    prior = np.bincount(classes, examples["weight"].to_numpy()) / np.bincount(classes)
    return DomainClassifier(tuple(domains.tolist()), weights, bias + np.log(prior))


@dataclass(frozen=True)
class FittedRates:
    """Gradient descent history, used to compute any document's rate from its posterior alone.

    Attributes:
        mixture: The target mixture configuration.
        steps: For each step, the rate update for a document that belongs entirely to each domain.
        targets: Target token count per domain.
        expected: Expected token count per domain under the fitted rates.
    """

    mixture: Mixture
    steps: Sequence[np.ndarray]
    targets: Mapping[str, float]
    expected: Mapping[str, float]

    def rate(self, posterior: Column) -> Column:
        return _replay_rate_updates(posterior, self.steps, self.mixture)


def _replay_rate_updates(
    posterior: Column, steps: Sequence[np.ndarray], mixture: Mixture
) -> Column:
    """Return a document's rate after ``steps``. Replaying is cheaper than rematerializing rates."""

    def clip_rate(rate: Column) -> Column:
        return F.least(F.greatest(rate, F.lit(0.0)), F.lit(float(mixture.max_rate)))

    def apply_step(rate: Column, step: Column) -> Column:
        deltas = F.zip_with(
            posterior, step, lambda probability, delta: probability * delta
        )
        return clip_rate(F.aggregate(deltas, rate, lambda acc, delta: acc + delta))

    initial_rate = clip_rate(F.lit(float(mixture.size)))
    return (
        F.aggregate(F.array(*map(F.lit, steps)), initial_rate, apply_step)
        if steps
        else initial_rate
    )


def fit_rates(
    membership_df: DataFrame, domains: Sequence[str], mixture: Mixture
) -> FittedRates:
    """Fit sampling rates for rows of ``tokens`` and ``posterior``, starting from uniform rates.

    Each domain's error is normalized by its original token count, and each document's step by its
    own token count. This bounds the curvature by 1, so a unit step size always descends.
    """

    def sum_tokens_by_domain(rate: Column) -> np.ndarray:
        weighted_df = membership_df.select(
            "posterior", (rate * F.col("tokens")).alias("drawn")
        )
        sums = [
            F.sum(F.col("drawn") * F.col("posterior")[i]) for i in range(len(domains))
        ]
        return np.array([total or 0.0 for total in weighted_df.agg(*sums).first()])

    token_counts = sum_tokens_by_domain(F.lit(1.0))
    targets = mixture.targets(domains, token_counts)
    sizes = np.maximum(token_counts, 1e-9)
    expected, steps, last_error = (
        token_counts * min(mixture.size, mixture.max_rate),
        [],
        np.inf,
    )
    while (
        np.abs(residual := targets - expected).max() > mixture.tolerance * targets.sum()
    ):
        error = residual**2 @ (1 / sizes)
        if (
            len(steps) == mixture.max_steps
            or error > (1 - 10 * mixture.tolerance) * last_error
        ):
            logger.warning(
                "Tokens short of the targets: %s", dict(zip(domains, residual.tolist()))
            )
            break
        steps.append(residual / sizes)
        expected, last_error = (
            sum_tokens_by_domain(
                _replay_rate_updates(F.col("posterior"), steps, mixture)
            ),
            error,
        )
    by_domain = [dict(zip(domains, tokens.tolist())) for tokens in (targets, expected)]
    return FittedRates(mixture, steps, *by_domain)


def _document_random_value(mixture: Mixture) -> Column:
    return draw(mixture.seed, "doc_id", "text")


def _stochastic_round(rate: Column, random_value: Column) -> Column:
    """Round the rate up or down at random, preserving its expected value."""
    return F.floor(rate + random_value).cast("int")


def compute_sampling_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture = DEFAULT_MIXTURE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``tokens``, domain ``posterior``, ``rate`` and ``copies``.

    Texts are never truncated. A null or empty text has zero tokens and a rate based on the domain
    priors. Identical texts get the same rate. All rows are counted, including those with a null
    ID, and duplicate rows get the same number of copies. Other columns are ignored, and empty
    input produces empty output.
    """
    derived_cols = [
        classifier.membership("text").alias("member"),
        _document_random_value(mixture).alias("luck"),
    ]
    membership_df = documents.select("doc_id", *derived_cols).select(
        "doc_id", "member.*", "luck"
    )
    membership_df = scratch.materialize(membership_df)
    rate = fit_rates(membership_df, classifier.domains, mixture).rate(
        F.col("posterior")
    )
    return membership_df.withColumn("rate", rate).select(
        "doc_id",
        "tokens",
        F.map_from_arrays(F.lit(list(classifier.domains)), "posterior").alias(
            "posterior"
        ),
        "rate",
        _stochastic_round(F.col("rate"), F.col("luck")).alias("copies"),
    )


def resample(
    documents: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture = DEFAULT_MIXTURE,
) -> DataFrame:
    """Repeat each row, unchanged, according to its ``copies`` in :func:`compute_sampling_rates`.

    Texts are classified twice, which is cheaper than shuffling them to join with their rates.
    """
    membership = classifier.membership("text")
    membership_df = scratch.materialize(
        documents.select(membership.alias("member")).select("member.*")
    )
    fitted_rates = fit_rates(membership_df, classifier.domains, mixture)
    temp_col = unique_column_name(documents, "copy")
    copies = _stochastic_round(
        bind_once(membership["posterior"], fitted_rates.rate),
        _document_random_value(mixture),
    )
    return documents.withColumn(
        temp_col, F.explode(F.array_repeat(F.lit(0), copies))
    ).drop(temp_col)
