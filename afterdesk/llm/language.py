"""Language identification with a byte-level convolutional neural network.

Each text is split into fixed-length windows. Filters of several widths are convolved over each
window's one-hot encoded bytes, followed by max pooling and a softmax layer that predicts the
language. A text's logits are the length-weighted mean over its windows, so every byte contributes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdesk.llm.columns import make_arrow_udf, bind_once, draw, utf8_bytes
from afterdesk.llm.fitting import Adam, softmax, cross_entropy_gradient
from afterdesk.llm.tables import collect_examples, sample_labelled_documents

UNDETERMINED = "und"
DEFAULT_MAX_EXAMPLES = 8_000
WINDOW_BYTES = 128

_PADDING_TOKEN = 256
_EXCERPT_BYTES = 8 * WINDOW_BYTES
_WINDOWS_PER_BATCH = 64
_LEARNING_RATE = 0.03
# Fraction of training windows truncated to mimic short texts and the last window of long ones.
_SHORT_WINDOW_RATIO = 0.4


@dataclass(frozen=True)
class ByteNetwork:
    """A trained byte-level CNN classifier.

    Attributes:
        languages: Class labels.
        filters: Convolution weights for each width, indexed by kernel offset, byte and filter.
        filter_bias: Bias added to the pooled features before the ReLU.
        output: Output layer weights, indexed by filter and language.
        output_bias: Output layer bias, i.e. the logits of a window that activates no filter.
    """

    languages: tuple[str, ...]
    filters: tuple[np.ndarray, ...]
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Compute the logits for each window in a batch."""
        pooled = [
            feature_maps.max(axis=0) for _, feature_maps in self._convolve(windows)
        ]
        return self._hidden(pooled) @ self.output + self.output_bias

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.filter_bias, self.output, self.output_bias]

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each of :meth:`parameters`."""
        layers = list(self._convolve(windows))
        hidden = self._hidden([feature_maps.max(axis=0) for _, feature_maps in layers])
        logits_grad = cross_entropy_gradient(
            hidden @ self.output + self.output_bias, targets
        )
        pooled_grad = (logits_grad @ self.output.T) * (hidden > 0)
        kernel_grads = [np.zeros_like(kernel) for kernel in self.filters]
        layer_grads = np.split(pooled_grad, len(self.filters), axis=1)
        for kernel_grad, (inputs, feature_maps), layer_grad in zip(
            kernel_grads, layers, layer_grads
        ):
            max_positions = feature_maps.argmax(axis=0)
            for offset, offset_grad in enumerate(kernel_grad):
                input_bytes = np.take_along_axis(
                    inputs.T, max_positions + offset, axis=1
                )
                np.add.at(
                    offset_grad,
                    (input_bytes, np.arange(layer_grad.shape[1])),
                    layer_grad,
                )
        return [
            *kernel_grads,
            pooled_grad.sum(axis=0),
            hidden.T @ logits_grad,
            logits_grad.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the padded inputs and feature maps for each width, indexed by position and window.

        With one-hot inputs, convolution reduces to a sum of row lookups, one per kernel offset.
        """
        padding = max(map(len, self.filters)) - 1
        inputs = np.full(
            (WINDOW_BYTES + padding, len(windows)), _PADDING_TOKEN, dtype=np.intp
        )
        inputs[:WINDOW_BYTES] = windows.T
        for kernel in self.filters:
            feature_maps = kernel[0].take(inputs[:WINDOW_BYTES], axis=0)
            for offset in range(1, len(kernel)):
                feature_maps += kernel[offset].take(
                    inputs[offset : offset + WINDOW_BYTES], axis=0
                )
            yield inputs, feature_maps

    def _hidden(self, pooled: Sequence[np.ndarray]) -> np.ndarray:
        return np.maximum(np.hstack(pooled) + self.filter_bias, 0)


def _split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded byte windows, and the index of each text's first window."""
    window_counts = [max(1, -(-len(text) // WINDOW_BYTES)) for text in texts]
    offsets = np.cumsum([0, *window_counts])
    windows = np.full(offsets[-1] * WINDOW_BYTES, _PADDING_TOKEN, dtype=np.int16)
    for text, start in zip(texts, offsets * WINDOW_BYTES):
        windows[start : start + len(text)] = np.frombuffer(text.lower(), np.uint8)
    return windows.reshape(-1, WINDOW_BYTES), offsets[:-1]


def _predict_probabilities(network: ByteNetwork, texts: Sequence[bytes]) -> np.ndarray:
    windows, offsets = _split_into_windows(texts)
    batches = np.split(
        windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
    )
    logits = np.vstack([network.logits(batch) for batch in batches])
    lengths = np.maximum((windows != _PADDING_TOKEN).sum(axis=1, keepdims=True), 1)
    return softmax(
        np.add.reduceat(logits * lengths, offsets) / np.add.reduceat(lengths, offsets)
    )


def _train(
    network: ByteNetwork, texts: Sequence[bytes], targets: np.ndarray, steps: int
) -> None:
    rng = np.random.default_rng(0)
    text_lengths = np.array([len(text) for text in texts])
    optimizer = Adam(network.parameters(), _LEARNING_RATE, steps)
    for _ in range(steps):
        indices = rng.integers(len(texts), size=_WINDOWS_PER_BATCH)
        short_lengths = rng.integers(3, WINDOW_BYTES // 3, size=len(indices))
        crop_lengths = np.where(
            rng.random(len(indices)) < _SHORT_WINDOW_RATIO, short_lengths, WINDOW_BYTES
        )
        starts = rng.integers(np.maximum(text_lengths[indices] - crop_lengths, 0) + 1)
        crops = [
            texts[i][start : start + n]
            for i, start, n in zip(indices, starts, crop_lengths)
        ]
        optimizer.update(
            network.gradients(_split_into_windows(crops)[0], targets[indices])
        )


def train_language_network(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = DEFAULT_MAX_EXAMPLES,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    steps: int = 600,
) -> ByteNetwork:
    """Train a language classifier on ``documents`` using ``labels`` (``doc_id``, ``label``).

    Training is deterministic and uses one random 1 KiB excerpt from each of at most
    ``max_examples`` documents. Increase the filters and steps when training on dozens of languages.
    """

    def sample_excerpt(data: Column) -> Column:
        start = draw(0, data) * F.greatest(F.length(data) - _EXCERPT_BYTES, F.lit(0))
        return F.substring(data, start.cast("int") + 1, _EXCERPT_BYTES)

    sample = sample_labelled_documents(documents, labels, max_examples).where(
        _has_letter()
    )
    examples = collect_examples(
        sample, excerpt=bind_once(utf8_bytes("text"), sample_excerpt)
    )
    languages, targets = np.unique(examples["label"].to_pylist(), return_inverse=True)
    rng = np.random.default_rng(0)
    hidden_size = len(widths) * filters_per_width

    def init_weights(*shape: int) -> np.ndarray:
        return 0.1 * rng.standard_normal(shape, dtype=np.float32)

    network = ByteNetwork(
        tuple(languages.tolist()),
        tuple(
            init_weights(width, _PADDING_TOKEN + 1, filters_per_width)
            for width in widths
        ),
        init_weights(hidden_size),
        init_weights(hidden_size, len(languages)),
        init_weights(len(languages)),
    )
    if len(languages) > 1:
        _train(network, examples["excerpt"].to_pylist(), targets, steps)
    return network


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def identify_languages(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each row's ``doc_id``, predicted language (``lang_pred``) and probability (``score``).

    Predictions use only the text, without truncation. Texts that are null or contain no letters get
    ``und`` with score 0, as do all texts if the network had no training examples. Ties go to the
    language that sorts first. Rows are processed independently with no shuffle, so null ids and
    duplicate rows are preserved. Other columns are ignored. Empty input produces empty output.
    """

    def classify(texts: pa.Array) -> pa.Array:
        probabilities = _predict_probabilities(network, texts.to_pylist())
        languages = pa.array(network.languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [languages, probabilities.max(axis=1)], ["lang_pred", "score"]
        )

    result = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if network.languages:
        prediction = make_arrow_udf(classify, "lang_pred string, score double")(
            utf8_bytes("text")
        )
        result = F.when(_has_letter(), prediction).otherwise(result)
    return documents.select("doc_id", result.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
