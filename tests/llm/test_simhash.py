"""Test SimHash fingerprints and near-duplicate groups against brute-force implementations."""

import random
import re

import pyarrow as pa
import pytest
import xxhash

from afterdesk.llm import simhash
from afterdesk.llm.queries import simhash_duplicates
from afterdesk.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_dataframe,
    to_sorted_tuples,
    brute_force_connected_components,
    edge_case_documents,
    prose,
)


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_sample_documents_match_brute_force(spark, small_dir):
    rows = sorted(read_corpus_table(spark, small_dir, "documents").collect())
    fingerprints = [reference_fingerprint(row.text) for row in rows]
    components = brute_force_connected_components(
        len(rows), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    )
    expected = [
        (r.doc_id, f"{fp:016x}", rows[root].doc_id)
        for r, fp, root in zip(rows, fingerprints, components)
    ]
    assert sorted(simhash_duplicates(spark, small_dir).collect()) == expected


@pytest.mark.parametrize("distance, segments", [(3, 2), (3, 4), (5, 2)])
def test_index_components_match_brute_force(spark, distance, segments):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    centres += [centres[2]] * 40

    def flip_random_bits(centre):
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))

    fingerprints = sorted(
        {flip_random_bits(centre) for centre in centres for _ in range(6)}
    )
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    nodes_df = create_dataframe(spark, pa.schema({"node": pa.int64()}), zip(signed))
    config = simhash.SimHashConfig(
        max_distance=distance, segments=segments, block_size=4
    )
    edges = {
        frozenset(edge)
        for edge in simhash.find_spanning_edges(nodes_df, config).collect()
    }
    actual = brute_force_connected_components(
        len(fingerprints), lambda i, j: {signed[i], signed[j]} in edges
    )
    assert actual == brute_force_connected_components(
        len(fingerprints),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance,
    )


def test_edge_case_documents(spark):
    actual = simhash.find_near_duplicate_groups(edge_case_documents(spark)).collect()
    components = [1, 1, 1, 4, 4, None, 6, 7, 8, 1]
    expected = [
        (r[0], reference_fingerprint(r[1]), group_id)
        for r, group_id in zip(EDGE_CASE_ROWS, components)
    ]
    assert to_sorted_tuples(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual
    ) == to_sorted_tuples(expected)


def test_normalizes_only_ascii_case_and_whitespace_and_zeroes_tied_bits(spark):
    texts = ["A  b\x0bC d", "a b c d", "É b", "é b", "a b c", "a\x1cb"]
    rows = (
        documents(spark, enumerate(texts))
        .select("text", simhash.fingerprint("text"))
        .collect()
    )
    assert {text: value % 2**64 for text, value in rows} == {
        t: reference_fingerprint(t) for t in texts
    }


def test_deduplication_keeps_one_row_per_group(spark):
    near_duplicates = [
        (20, prose(9, 3_000) + " one"),
        (21, prose(9, 3_000) + " two"),
        (None, prose(4)),
    ]
    input_df = edge_case_documents(spark).unionByName(
        documents(spark, near_duplicates), allowMissingColumns=True
    )
    deduped_df = simhash.keep_one_per_group(input_df)
    assert deduped_df.columns == input_df.columns
    expected = [EDGE_CASE_ROWS[i][:2] for i in (0, 3, 5, 6, 7, 8)] + near_duplicates[:1]
    assert to_sorted_tuples(
        row[:2] for row in deduped_df.collect()
    ) == to_sorted_tuples(expected)


def test_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
