"""Document fingerprinting by winnowing, using only native Spark expressions and no shuffle.

Each n-gram of ``gram_words`` words is hashed, and the minimum of every ``window`` consecutive
hashes is kept with its position. Two texts that share ``gram_words + window - 1`` consecutive words
are therefore guaranteed to share a hash, whose positions locate the overlap. Overlaps shorter than
``gram_words`` words are ignored.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdesk.llm.columns import bind_once, null_to_empty

DEFAULT_GRAM_WORDS = 5
DEFAULT_WINDOW = 4
MAX_GRAM_WORDS = 32

# Kana and ideographs are written without spaces, so each character is treated as a word.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\u3040-\u9fff]]++|[\u3040-\u9fff]"


def _window_starts(values: Column, length: int) -> Column:
    """Return the start index of each sliding window of ``length``. A shorter array has just one."""
    return F.sequence(F.lit(0), F.greatest(F.size(values) - length, F.lit(0)))


def _gram_hashes(words: Column, gram_words: int) -> Column:
    """Return a polynomial rolling hash of each n-gram, rehashed to distribute the minima uniformly.

    A word is added with ``hash << 1 ^ word`` and removed by XORing its shifted value again. Spark
    array functions carry no state between elements, so the recurrence is unrolled for each n-gram.
    """

    def hash_ngram(hashes: Column, start: Column) -> Column:
        ngram = [hashes[start + offset] for offset in range(gram_words)]
        return F.xxhash64(
            reduce(lambda acc, x: F.shiftleft(acc, 1).bitwiseXOR(x), ngram)
        )

    padding = F.array_repeat(F.lit(0).cast("bigint"), gram_words - F.size(words))
    return bind_once(
        F.concat(padding, F.transform(words, lambda word: F.xxhash64(word))),
        lambda hashes: F.transform(
            _window_starts(hashes, gram_words), lambda i: hash_ngram(hashes, i)
        ),
    )


def _window_minima(hashes: Column, window: int) -> Column:
    def rightmost_argmin(start: Column) -> Column:
        indices = [start + offset for offset in reversed(range(window))]
        reversed_hashes = F.array(*[F.get(hashes, index) for index in indices])
        return (
            start
            + window
            - F.array_position(reversed_hashes, F.array_min(reversed_hashes))
        ).cast("int")

    positions = F.array_distinct(
        F.transform(_window_starts(hashes, window), rightmost_argmin)
    )
    return F.transform(
        positions, lambda i: F.struct(i.alias("position"), hashes[i].alias("hash"))
    )


def winnow(
    text: Column | str,
    gram_words: int = DEFAULT_GRAM_WORDS,
    window: int = DEFAULT_WINDOW,
) -> Column:
    """Return the fingerprint of a full text: its selected hashes, each with its word ``position``.

    Case, punctuation and whitespace are ignored. Ties go to the rightmost minimum. A text shorter
    than one window has a single hash, and a null text or one without words has none.
    """
    if not 1 <= gram_words <= MAX_GRAM_WORDS or window < 1:
        raise ValueError(
            f"a gram has 1 to {MAX_GRAM_WORDS} words, and a window at least one hash"
        )

    def select_hashes(words: Column) -> Column:
        minima = bind_once(
            _gram_hashes(words, gram_words),
            lambda hashes: _window_minima(hashes, window),
        )
        return F.when(F.size(words) > 0, minima).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(_WORD_PATTERN), 0),
        select_hashes,
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    left_hashes = left["hash"]
    right_hashes = right["hash"]
    intersection = F.array_intersect(left_hashes, right_hashes)
    union = F.array_union(left_hashes, right_hashes)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs, with hexadecimal hashes."""
    entries = F.transform(
        fingerprint, lambda x: F.concat_ws(":", x["position"], F.hex(x["hash"]))
    )
    return F.array_join(entries, ",")


def build_fingerprint_index(
    documents: DataFrame,
    gram_words: int = DEFAULT_GRAM_WORDS,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Return ``doc_id``, ``position`` and ``hash`` per selected hash, for locating shared passages.

    Rows are processed independently, so null ids and duplicate rows are preserved. Other columns
    are ignored, and empty input returns an empty result. See :func:`winnow` for edge cases.
    """
    return documents.select("doc_id", F.inline(winnow("text", gram_words, window)))
