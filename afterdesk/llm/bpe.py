"""Byte-level BPE encoding, using dynamic programming over prefixes, and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair of tokens is. Each
prefix of a text therefore has exactly one possible last token: of the tokens that end there, the
one compatible with the last token of the preceding prefix. An Aho-Corasick automaton lists the
candidates, and the ids are recovered by backtracking from the end. Merges are never applied.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Hashable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk.llm.columns import make_arrow_udf, utf8_bytes
from afterdesk.llm.pieces import pretokenize, unknown_letters

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_MAX_CACHE_ENTRIES = 340_000
# Longer pieces (e.g. from text without spaces) rarely repeat and would exhaust worker memory.
_MAX_CACHED_PIECE_LENGTH = 32


class Vocabulary(NamedTuple):
    """Tokenizer lookup tables. Tokens are indexed by *rank*: the 256 bytes, then merges in order.

    Attributes:
        suffixes: Yields (rank, length) for every token ending at each position of a Latin-1 string.
        halves: The pair of ranks merged to form each rank; for a byte, its own rank twice.
        merged: Maps each such pair to the rank of the merged token.
        ids: The token id of each rank.
        special_ids: Maps special tokens, which always encode as a single token, to their ids.
        spellings: The bytes of each token id.
        signs: Matches the letters and digits that pre-tokenization treats as symbols.
    """

    suffixes: ahocorasick.Automaton
    halves: list[tuple[int, int]]
    merged: dict[tuple[int, int], int]
    ids: list[int]
    special_ids: dict[str, int]
    spellings: pa.Array
    signs: re.Pattern


def _byte_alphabet() -> list[str]:
    """Return the character for each byte in a tokenizer file; visible bytes map to themselves."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only byte-level BPE that leaves the text as it is can be loaded"
        )


def _is_compatible_pair(
    vocabulary: Vocabulary, left: int, right: int, before: int
) -> bool:
    """Check that no merge ranked below ``before`` would cross the boundary between two tokens.

    Undoes the tokens' own merges in reverse order. At each step, a merge of the two parts at the
    boundary must not take priority over the merge that consumed either part. On a tie, the
    leftmost merge has priority.
    """
    merge_pairs = vocabulary.halves
    merge_ranks = vocabulary.merged
    while merge_ranks.get((left, right), before) >= before:
        if left < 256 and right < 256:
            return True
        if left > right:
            before, left = left, merge_pairs[left][1]
        else:
            before, right = right + 1, merge_pairs[right][0]
    return False


def load_vocabulary(path: str | Path | None = None) -> Vocabulary:
    """Load a tokenizer JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    path = path or Path(os.environ[TOKENIZER_FOLDER_VARIABLE], DEFAULT_TOKENIZER_FILE)
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_bpe(config)
    token_to_id = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    tokens = alphabet + [left + right for left, right in merges]
    token_to_rank = {token: rank for rank, token in enumerate(tokens)}
    merge_ranks = {
        (token_to_rank[left], token_to_rank[right]): rank
        for rank, (left, right) in enumerate(merges, 256)
    }
    if len(token_to_rank) < len(tokens) or any(
        max(pair) > rank for pair, rank in merge_ranks.items()
    ):
        raise ValueError("each merge must make a new token out of earlier ones")

    to_latin1 = {ord(char): byte for byte, char in enumerate(alphabet)}
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        id_: t.translate(to_latin1).encode("latin-1", "replace")
        for t, id_ in token_to_id.items()
    }
    id_to_bytes |= {id_: text.encode() for text, id_ in special_ids.items()}
    vocabulary = Vocabulary(
        suffixes=ahocorasick.Automaton(),
        halves=[(byte, byte) for byte in range(256)] + list(merge_ranks),
        merged=merge_ranks,
        ids=[token_to_id[token] for token in tokens],
        special_ids=special_ids,
        spellings=pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        ),
        signs=unknown_letters(),
    )
    for rank, token in enumerate(tokens):
        # Skip unreachable tokens, whose own bytes BPE would merge differently.
        if rank < 256 or _is_compatible_pair(
            vocabulary, *vocabulary.halves[rank], before=rank
        ):
            vocabulary.suffixes.add_word(token.translate(to_latin1), (rank, len(token)))
    vocabulary.suffixes.make_automaton()
    return vocabulary


class _BoundedCache(dict):
    """A size-limited memoization cache for a function of a number or a short string."""

    def __init__(self, func: Callable[[Hashable], object]):
        self._function = func

    def __missing__(self, key: Hashable) -> object:
        result = self._function(key)
        if isinstance(key, str) and len(key) > _MAX_CACHED_PIECE_LENGTH:
            return result
        if len(self) >= _MAX_CACHE_ENTRIES:
            # Frequent keys tend to be cached early, so evict the newest entries.
            for _ in range(_MAX_CACHE_ENTRIES // 4):
                self.popitem()
        self[key] = result
        return result


def _encode_piece(
    vocabulary: Vocabulary, compatible: _BoundedCache, piece: str
) -> bytes:
    """Encode one piece as packed token ids by finding the last token of each prefix."""
    data = piece.encode().decode("latin-1")
    num_ranks = len(vocabulary.ids)
    last_token = [None] * len(data)
    previous_end = [-1] * len(data)
    for end, (rank, length) in vocabulary.suffixes.iter(data):
        if last_token[end] is None:
            prefix_end = end - length
            if prefix_end < 0 or compatible[last_token[prefix_end] * num_ranks + rank]:
                last_token[end], previous_end[end] = rank, prefix_end
    ids, end = array("i"), len(data) - 1
    while end >= 0:
        ids.append(vocabulary.ids[last_token[end]])
        end = previous_end[end]
    return ids[::-1].tobytes()


class Encoder:
    """Encodes texts one at a time, caching frequent pieces and token pairs."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        num_ranks = len(vocabulary.ids)
        compatible = _BoundedCache(
            lambda pair: _is_compatible_pair(
                vocabulary, *divmod(pair, num_ranks), before=num_ranks
            )
        )
        self._piece_ids = _BoundedCache(
            partial(_encode_piece, vocabulary, compatible)
        ).__getitem__

    def encode(self, text: str) -> np.ndarray:
        ids = array("i")
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                ids.append(self.vocabulary.special_ids[part])
            else:
                pieces = pretokenize(part, self.vocabulary.signs)
                ids.frombytes(b"".join(map(self._piece_ids, pieces)))
        return np.frombuffer(ids, np.int32)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        ids = [self.encode(text.decode(errors="replace")) for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.int32()))


def _decode_ids(ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """Decode each id list to bytes. Unknown ids map to the empty last entry of ``token_bytes``."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
    offsets = np.cumsum(np.append(0, ids.value_lengths().fill_null(0)), dtype=np.int32)
    parts = token_bytes.take(np.minimum(flat_ids, len(token_bytes) - 1))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")


def _get_worker_encoder(broadcast: Broadcast) -> Encoder:
    """Return the worker's encoder, stored in the broadcast so its caches persist across tasks."""
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = Encoder(Vocabulary(*broadcast.value["tables"]))
    return broadcast.value["encoder"]


def _decode_utf8(data: Column) -> Column:
    return F.make_valid_utf8(data.cast("string"))


class Tokenizer:
    """Column expressions for a tokenizer file, whose tables are broadcast once to each executor."""

    def __init__(self, spark: SparkSession, path: str | Path | None = None):
        self._shared = spark.sparkContext.broadcast(
            {"tables": tuple(load_vocabulary(path))}
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text without adding special tokens. Null or empty text yields no ids."""
        broadcast = self._shared

        def encode_texts(texts: pa.Array) -> pa.Array:
            return _get_worker_encoder(broadcast).encode_batch(texts)

        return make_arrow_udf(encode_texts, "array<int>")(utf8_bytes(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, including special tokens.

        Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        broadcast = self._shared

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return _decode_ids(
                id_lists, _get_worker_encoder(broadcast).vocabulary.spellings
            )

        return _decode_utf8(
            make_arrow_udf(decode_ids, "binary")(ids.cast("array<int>"))
        )

    def round_trip(self, text: Column | str) -> tuple[Column, Column]:
        """Return the token ids and their decoded text, using one Python worker instead of two."""
        broadcast = self._shared

        def round_trip_texts(texts: pa.Array) -> pa.Array:
            encoder = _get_worker_encoder(broadcast)
            ids = encoder.encode_batch(texts)
            decoded_bytes = _decode_ids(ids, encoder.vocabulary.spellings)
            return pa.StructArray.from_arrays([ids, decoded_bytes], ["ids", "spelt"])

        result = make_arrow_udf(round_trip_texts, "ids array<int>, spelt binary")(
            utf8_bytes(text)
        )
        return result["ids"], _decode_utf8(result["spelt"])


def encode_and_decode(
    documents: DataFrame, path: str | Path | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, its ``token_ids`` and the text ``decoded`` from those ids.

    Text is never truncated, and null text is treated as empty. Equal-rank merges apply leftmost
    first. Rows are processed independently, so null ids and duplicate rows are preserved and no
    shuffle is needed. Other columns are ignored, and empty input produces empty output.
    """
    ids, decoded = Tokenizer(documents.sparkSession, path).round_trip("text")
    return documents.select("doc_id", ids.alias("token_ids"), decoded.alias("decoded"))
