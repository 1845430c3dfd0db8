"""Toxicity scoring with a weighted lexicon, matched in one Aho-Corasick pass over normalized text.

Normalization undoes common obfuscation: case changes, homoglyphs, leetspeak and invisible
characters. Matches inside an exception phrase are ignored. The remaining weights are summed and
normalized by text length, so one offensive word can flag a short comment but not a long document.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.llm.columns import map_texts
from afterdesk.llm.fitting import Adam, sigmoid
from afterdesk.llm.tables import collect_examples, sample_labelled_documents

DEFAULT_THRESHOLD = 0.5
DEFAULT_MAX_EXAMPLES = 10_000
DEFAULT_MAX_TERMS = 2_000

# Harmless phrases that contain an insult.
DEFAULT_EXCEPTIONS = (
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "trash bag*",
    "trash can",
)

# Cyrillic and Greek homoglyphs, each followed by its Latin equivalent.
_HOMOGLYPHS = (
    "аa вb еe кk мm нh оo рp сc тt уy хx ѕs іi јj һh ԁd ԛq ԝw "
    "αa βb εe ζz Ηh ηn ιi κk Μm μu Νn νv οo ρp τt Υy υu χx ωw ıi ɑa ɡg"
)
# Leetspeak digits and symbols, each followed by the letter it represents.
_LEET_DIGITS = "0o 1i 3e 4a 5s 7t 8b 9g"
_LEET_SYMBOLS = "!i $s @a"

_CHAR_SUBSTITUTIONS = dict(f"{_HOMOGLYPHS} {_LEET_DIGITS} {_LEET_SYMBOLS}".split())
# A symbol is treated as a letter only if a letter or digit follows; otherwise it is punctuation.
_SYMBOL_IN_WORD_PATTERN = re.compile(r"[!$@](?=[^\W_])(?<!\W!)(?<!^!)")
_MIN_STEM, _MAX_STEM = 4, 10
_MIN_TOXIC_DOCUMENTS = 2
# A document contributes one count to a stem per distinct word form, capped at this value.
_MAX_VOTES = 2
_MIN_LIFT = 4
# Log-likelihood ratio threshold, exceeded by chance for about one term in a thousand.
_MIN_EVIDENCE = 4.8
# Smoothing term added to the word count so that a single match does not dominate a short text.
_BASE_WORDS = 100
_TRAINING_STEPS = 500
_WEIGHT_COST, _WEIGHT_DECAY = 0.02, 0.002


class _NormalizationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's mapping."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category in ("Cf", "Mn", "Me"):
            normalized = ""
        elif category[0] in "LMN":
            lower = character.casefold()
            normalized = _CHAR_SUBSTITUTIONS.get(character) or _CHAR_SUBSTITUTIONS.get(
                lower, lower
            )
        else:
            normalized = " "
        # "1" can represent either "i" or "l", so all three must normalize to the same letter.
        self[code_point] = normalized.replace("l", "i")
        return self[code_point]


_NORMALIZATION_TABLE = _NormalizationTable()


def fold(text: str) -> list[str]:
    """Split a text into words, normalizing obfuscated spellings. Accented letters are preserved."""
    text = unicodedata.normalize("NFKC", text)
    return (
        _SYMBOL_IN_WORD_PATTERN.sub(lambda match: _CHAR_SUBSTITUTIONS[match[0]], text)
        .translate(_NORMALIZATION_TABLE)
        .split()
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, matched as whole words or as prefixes if they end in ``*``.

    Attributes:
        weights: Log-odds added per match of each term in a very short text. The contribution drops
            to half in a 100-word text and to a tenth in a 900-word text.
        bias: Log-odds of a text with no matches.
        exceptions: Phrases inside which term matches are ignored.
    """

    weights: Mapping[str, float]
    bias: float
    exceptions: Sequence[str] = DEFAULT_EXCEPTIONS


class _LexiconMatcher:
    """A single Aho-Corasick automaton for all terms and exceptions, using spaces as word bounds."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for index, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := " ".join(fold(phrase)):
                suffix = "" if phrase.endswith("*") else " "
                self._automaton.add_word(
                    f" {normalized}{suffix}", (index, len(normalized), len(suffix))
                )
        self._automaton.make_automaton()

    def densities(self, text: bytes) -> dict[int, float]:
        """Return the length-normalized match count of each matched term, keyed by term index."""
        words = fold(text.decode(errors="replace"))
        raw_matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        matches = sorted(
            (
                end - suffix_length - length,
                index is not None,
                end - suffix_length,
                index or 0,
            )
            for end, (index, length, suffix_length) in raw_matches
        )
        counts, exception_end = Counter(), -1
        for _, is_term, end, index in matches:
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[index] += 1
        scale = _BASE_WORDS / (_BASE_WORDS + len(words))
        return {index: scale * count for index, count in counts.items()}


def _count_forms_by_term(text: bytes) -> dict[str, int]:
    """Map each word and stem in a text to the number of distinct words it matches in that text."""
    words = set(fold(text.decode(errors="replace")))
    lengths = range(_MIN_STEM, _MAX_STEM + 1)
    stems = [
        f"{word[:length]}*"
        for length in lengths
        for word in words
        if len(word) >= length
    ]
    return Counter([*words, *stems])


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems that are significantly overrepresented in toxic examples."""
    is_toxic = F.col("label") == 1
    toxic_prior = sample.agg((F.count_if(is_toxic) + 0.5) / (F.count("*") + 1)).first()[
        0
    ]
    toxic_docs = F.col("toxic")
    clean_docs = F.col("clean")
    toxic_count = F.col("votes_for")
    clean_count = F.col("votes_against")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    def llr_component(observed: Column, prior: float) -> Column:
        expected = prior * (toxic_count + clean_count)
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    terms = F.explode(
        map_texts(_count_forms_by_term, "text", pa.map_(pa.string(), pa.int32()))
    )
    capped_forms = F.least("forms", F.lit(_MAX_VOTES))
    log_likelihood_ratio = llr_component(toxic_count, toxic_prior) + llr_component(
        clean_count, 1 - toxic_prior
    )
    top_terms = (
        sample.select("label", terms.alias("term", "forms"))
        .groupBy("term")
        .agg(
            F.count_if(is_toxic).alias("toxic"),
            F.count_if(~is_toxic).alias("clean"),
            sum_if(is_toxic, capped_forms).alias("votes_for"),
            sum_if(~is_toxic, capped_forms).alias("votes_against"),
            sum_if(is_toxic, F.col("forms")).alias("toxic_forms"),
        )
        .where(toxic_docs >= _MIN_TOXIC_DOCUMENTS)
        .where(toxic_docs / toxic_prior >= _MIN_LIFT * clean_docs / (1 - toxic_prior))
        .where(log_likelihood_ratio >= _MIN_EVIDENCE)
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
    )
    counts = dict(top_terms.select("term", "toxic_forms").collect())
    # A stem is redundant if a longer term matches all the same words.
    redundant_stems = {
        stem
        for term, count in counts.items()
        for length in range(_MIN_STEM, len(term) + 1)
        if (stem := f"{term[:length]}*") != term and counts.get(stem) == count
    }
    return sorted(counts.keys() - redundant_stems)


def _fit_weights(examples: pa.Table, num_terms: int) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on term densities, constraining the weights to be non-negative."""
    labels = examples["label"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    features = examples["densities"].combine_chunks()
    row_indices = np.repeat(np.arange(len(features)), np.diff(features.offsets))
    term_indices = features.keys.to_numpy()
    densities = features.items.to_numpy()
    weights, bias = np.zeros(num_terms), np.zeros(1)
    optimizer = Adam([weights, bias], 0.5, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        logits = bias + np.bincount(
            row_indices, weights[term_indices] * densities, len(labels)
        )
        errors = (
            (sigmoid(logits) - labels)
            * sample_weights
            / sample_weights.min(initial=np.inf)
        )
        gradients = np.bincount(
            term_indices, errors[row_indices] * densities, num_terms
        )
        # One clean pseudo-example with no matches keeps the bias defined when examples are scarce.
        penalty = _WEIGHT_COST + _WEIGHT_DECAY * weights
        optimizer.update([gradients + penalty, errors.sum() + sigmoid(bias)])
        np.maximum(weights, 0, out=weights)
        np.minimum(bias, -1, out=bias)
    return weights, float(bias[0])


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = DEFAULT_EXCEPTIONS,
    max_examples: int = DEFAULT_MAX_EXAMPLES,
    max_terms: int = DEFAULT_MAX_TERMS,
) -> Lexicon:
    """Select and weight the terms that predict a ``label`` of 1, in any language.

    At most ``max_examples`` labelled documents are used. A text with no matches is never toxic, so
    training without toxic examples produces an empty lexicon that rejects nothing.
    """
    labels = labels.withColumn("label", F.col("label").cast("int"))
    sample = scratch.materialize(
        sample_labelled_documents(documents, labels, max_examples)
    )
    terms = _select_candidate_terms(sample, max_terms)
    matcher = _LexiconMatcher(terms, exceptions)
    densities = map_texts(matcher.densities, "text", pa.map_(pa.int32(), pa.float64()))
    weights, bias = _fit_weights(
        collect_examples(sample, densities=densities), len(terms)
    )
    return Lexicon(
        {t: float(w) for t, w in zip(terms, weights) if w > 0}, bias, exceptions
    )


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """Return the probability that a full text is toxic. Null and empty texts have no matches."""
    matcher = _LexiconMatcher(lexicon.weights, lexicon.exceptions)
    weights = list(lexicon.weights.values())

    def score_matches(data: bytes) -> float:
        return sum(
            (weights[index] * x for index, x in matcher.densities(data).items()), 0.0
        )

    return 1 / (1 + F.exp(-lexicon.bias - map_texts(score_matches, text, pa.float64())))


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows whose :func:`toxicity` is strictly below ``threshold``, unchanged.

    Texts are never truncated, and null and empty texts have no matches. Rows are scored
    independently, so null ids and duplicate rows are preserved and no shuffle is needed. Empty
    input returns an empty result.
    """
    return documents.where(toxicity("text", lexicon) < threshold)
