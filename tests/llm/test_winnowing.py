"""Test the Spark winnowing expressions against a rolling-hash reference implementation."""

import re

import pytest
import xxhash

from afterdesk.llm import winnowing
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    documents_from_texts,
    edge_case_documents,
    prose,
)


def reference_winnow(text, gram_words, window):
    word_hashes = [
        xxhash.xxh64_intdigest(word, 42)
        for word in re.findall(r"\w+", (text or "").lower())
    ]
    rolling_hash, hashes = 0, []
    for i, word_hash in enumerate(word_hashes):
        outgoing_hash = (
            word_hashes[i - gram_words] << gram_words if i >= gram_words else 0
        )
        rolling_hash = (rolling_hash << 1 ^ word_hash ^ outgoing_hash) % 2**64
        if i + 1 >= min(gram_words, len(word_hashes)):
            digest = xxhash.xxh64_digest(rolling_hash.to_bytes(8, "little"), 42)
            hashes.append(int.from_bytes(digest, signed=True))
    starts = range(max(len(hashes) - window + 1, bool(hashes)))
    windows = [range(start, min(start + window, len(hashes))) for start in starts]
    selected = {min(positions, key=lambda i: (hashes[i], -i)) for positions in windows}
    return [(i, hashes[i]) for i in sorted(selected)]


@pytest.mark.parametrize("gram_words, window", [(5, 4), (1, 1), (3, 9)])
def test_fingerprints_match_reference(spark, gram_words, window):
    texts = [None, "", "?!", "ha " * 30, "a b " * 20, prose(0, 30_000)]
    texts += [prose(num_words, num_words, "bb") for num_words in range(1, 14)]
    fingerprints_df = documents_from_texts(spark, texts).select(
        "doc_id", winnowing.winnow("text", gram_words, window)
    )
    expected = {
        doc_id: reference_winnow(text, gram_words, window)
        for doc_id, text in enumerate(texts)
    }
    assert dict(fingerprints_df.collect()) == expected


def test_shared_eight_word_passage_always_matches_at_correct_position(spark):
    texts = []
    for seed in range(40):
        passage = prose(seed, 8, "cc")
        texts += [
            f"{prose(seed, 10)} {passage} {prose(-seed)}",
            f"{prose(seed, 3, 'bb')} {passage}",
        ]
    index_rows = winnowing.build_fingerprint_index(
        documents_from_texts(spark, texts)
    ).collect()
    for left_id in range(0, len(texts), 2):
        left_fingerprints = {
            (r.position - 10, r.hash) for r in index_rows if r.doc_id == left_id
        }
        assert left_fingerprints & {
            (r.position - 3, r.hash) for r in index_rows if r.doc_id == left_id + 1
        }


def test_jaccard_similarity(spark):
    text = prose(1, 400)
    ideographs = "".join(map(chr, range(0x4E00, 0x4F00)))
    pairs = [
        (text, text.upper().replace(" ", ",\n")),
        (None, "..."),
        (text, None),
        (text, prose(2, lang="bb")),
        (text, text[: len(text) // 2]),
        (ideographs, ideographs[128:]),
    ]
    pairs_df = documents(spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)])
    similarity = winnowing.jaccard_similarity(
        winnowing.winnow("text"), winnowing.winnow("lang")
    )
    actual = [
        value for _, value in sorted(pairs_df.select("doc_id", similarity).collect())
    ]
    assert actual[:4] == [1, 1, 0, 0]
    assert actual[4:] == pytest.approx([0.5, 0.5], abs=0.1)


def test_indexes_edge_case_documents_without_python_udf_or_shuffle(spark):
    index_df = winnowing.build_fingerprint_index(edge_case_documents(spark))
    rows = index_df.collect()
    assert {row.doc_id for row in rows} == {None, 4, 6, 7, 8}
    duplicate_rows = [row for row in rows if row.doc_id == 4]
    assert len(duplicate_rows) == 2 * len(set(duplicate_rows))
    assert not re.search("Python|Exchange", get_executed_plan(index_df))
    assert winnowing.build_fingerprint_index(documents(spark, [])).collect() == []
