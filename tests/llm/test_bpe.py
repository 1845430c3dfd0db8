"""Tests for the dynamic-programming BPE encoder, using ``tokenizers`` as the reference."""

import os
import tracemalloc
from hashlib import sha256
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from afterdesk.llm import bpe
from afterdesk.llm.queries import token_digests
from afterdesk.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    to_sorted_tuples,
    edge_case_documents,
)

TOKENIZER_DIR = Path(os.environ[bpe.TOKENIZER_FOLDER_VARIABLE])
FRAGMENTS = [
    "a",
    "aa",
    "th",
    "e",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "0",
    "00",
    "-",
    "=",
    ".",
    "é",
    "漢",
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(TOKENIZER_DIR / bpe.DEFAULT_TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe.load_vocabulary())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1_000, deadline=None, derandomize=True)
@given(
    st.text(st.characters(exclude_categories=["Cs"]))
    | st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>", "\x1c", "\x85"])).map(
        "".join
    )
)
def test_arbitrary_text_matches_reference(library, encoder, text):
    assert encoder.encode(text).tolist() == encode_token_ids(library, text)


def test_code_points_before_contraction_match_reference(library, encoder):
    for code_points in (range(0xD800), range(0xE000, 0x40000)):
        text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
        assert encoder.encode(text).tolist() == encode_token_ids(library, text)


def test_merge_ties_in_repeated_fragments_match_reference(library, encoder):
    for text in (fragment * count for fragment in FRAGMENTS for count in range(1, 70)):
        assert encoder.encode(text).tolist() == encode_token_ids(library, text)


def test_concatenated_vocabulary_matches_reference(library, encoder):
    text = library.decode(
        list(range(library.get_vocab_size())), skip_special_tokens=False
    )
    for variant in (text, text.replace(" ", "")):
        assert encoder.encode(variant).tolist() == encode_token_ids(library, variant)


def test_texts_without_spaces_do_not_leak_memory(encoder):
    texts = ["漢字" * count for count in range(200, 300)]
    tracemalloc.start()
    try:
        for text in texts:
            encoder.encode(text)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < sum(map(len, texts))


def test_sample_document_digests_match_reference(spark, small_dir, library):
    expected = []
    for row in read_corpus_table(spark, small_dir, "documents").collect():
        ids = encode_token_ids(library, row.text)
        texts = [
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        ]
        expected.append(
            (row.doc_id, len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert sorted(token_digests(spark, small_dir).collect()) == sorted(expected)


def test_edge_case_documents_round_trip_without_shuffle(spark, library):
    result = bpe.encode_and_decode(edge_case_documents(spark))
    expected = [
        (doc_id, encode_token_ids(library, text), text or "")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected)
    assert "Exchange" not in get_executed_plan(result)
    assert bpe.encode_and_decode(documents(spark, [])).collect() == []


def test_encode_column_matches_reference(spark, library):
    encoded_df = documents(spark, [(1, "Hello  wörld's")]).select(
        bpe.Tokenizer(spark).encode("text")
    )
    assert encoded_df.first()[0] == encode_token_ids(library, "Hello  wörld's")


def test_decode_handles_null_and_invalid_ids(spark, library):
    partial_char_id = encode_token_ids(library, "😀")[0]
    id_arrays_sql = f"NULL, array(), array(64, NULL, -1, 99999, 50256), array({partial_char_id}, 65)"
    ids_df = spark.sql(f"SELECT explode(array({id_arrays_sql})) AS ids")
    decoded = ids_df.select(bpe.Tokenizer(spark).decode(F.col("ids"))).collect()
    assert [text for (text,) in decoded] == ["", "", "a<|endoftext|>", "\ufffdb"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(TOKENIZER_DIR / "word_bpe_49k.json")
