"""Byte-level pre-tokenization: split text into pre-tokens, whose boundaries no token may cross."""

import re
import sys
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import regex

_PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PLACEHOLDER_SYMBOL = "#"


@cache
def unknown_letters() -> re.Pattern:
    """Return a pattern matching letters and digits too new for the ``tokenizers`` library.

    That library is the reference implementation for tokenizer files and treats such characters as
    symbols. Its Unicode tables are not exposed, so it is probed once per character and is never
    called on document text.
    """
    # Import lazily: executors also load this module but do not need this dependency.
    from tokenizers.pre_tokenizers import ByteLevel

    pre_tokenize_str = ByteLevel(add_prefix_space=False).pre_tokenize_str
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    letters = (match[0] for match in regex.finditer(r"[\p{L}\p{N}]", characters))
    code_points = [
        ord(letter)
        for letter in letters
        if len(pre_tokenize_str(_PLACEHOLDER_SYMBOL + letter)) == 1
    ]
    if not code_points:
        return re.compile("(?!)")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    # Check a single wide range first, since it rejects ordinary text much faster.
    return re.compile(f"[{chr(code_points[0])}-{chr(code_points[-1])}](?<=[{ranges}])")


def pretokenize(text: str, symbol_pattern: re.Pattern) -> list[str]:
    """Split text into pre-tokens, treating characters that match ``symbol_pattern`` as symbols."""
    masked_text, num_replaced = symbol_pattern.subn(_PLACEHOLDER_SYMBOL, text)
    pretokens = _PRETOKENIZE_PATTERN.findall(masked_text, concurrent=False)
    if not num_replaced:
        return pretokens
    return [
        text[start:end]
        for start, end in pairwise(accumulate(map(len, pretokens), initial=0))
    ]
