"""Near-duplicate document detection using SimHash and multi-index hashing.

Each fingerprint is split into segments. If two fingerprints differ in at most ``d`` bits, one of
their ``m`` segments differs in at most ``d // m``. Each distinct fingerprint therefore probes that
small Hamming ball around each of its segments, and candidates are verified on all 64 bits, so there
are no false negatives. Fingerprints are deduplicated before the search, and large buckets are split
into blocks to limit skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.llm.columns import map_texts, unique_column_name
from afterdesk.llm.components import min_by_component, union_components
from afterdesk.operators.history import top_n_per_key
from afterdesk.operators.joins import join_on, never_broadcast

_FINGERPRINT_BITS = 64
_SHINGLE_SEED = 42
_HASHES_PER_BATCH = 2**15


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate criteria and index parameters. Index parameters never affect the results.

    Attributes:
        shingle_words: Number of words per shingle.
        max_distance: Maximum Hamming distance between near-duplicate fingerprints.
        segments: Number of fingerprint segments, each with its own hash table. Fewer segments need
            more probes, while more produce larger buckets. Two segments keep the buckets sparse up
            to billions of documents.
        block_size: Target number of fingerprints from one bucket that are verified together.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    block_size: int = 256

    def __post_init__(self) -> None:
        if self.segments not in (2, 4, 8):
            raise ValueError("a fingerprint is cut into 2, 4 or 8 segments")
        if min(self.shingle_words, self.block_size) < 1 or self.max_distance < 0:
            raise ValueError(
                "sizes must be positive, and the distance must not be negative"
            )


DEFAULT_SIMHASH_CONFIG = SimHashConfig()


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() only recognize ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, dtype=np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprint(
    text: Column | str, config: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> Column:
    """Return the 64-bit SimHash of a text: the bitwise majority of its XXH64 word shingle hashes.

    The text is split on ASCII whitespace and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle. A null text or one without words returns zero.
    """
    return map_texts(
        partial(_compute_fingerprint, shingle_words=config.shingle_words),
        text,
        pa.int64(),
    )


def _generate_probes(fingerprints: DataFrame, segments: int, radius: int) -> DataFrame:
    """Return every ``bucket`` within Hamming distance ``radius`` of a segment of each ``node``.

    Edges are undirected, so only values less than or equal to the segment's own are probed.
    """
    width = _FINGERPRINT_BITS // segments
    bit_flips = [
        bits for size in range(radius + 1) for bits in combinations(range(width), size)
    ]
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], dtype=np.int64
    )
    home_buckets = [
        F.shiftrightunsigned("node", index * width).bitwiseAND(2**width - 1)
        + (index << width)
        for index in range(segments)
    ]
    return (
        fingerprints.select("node", F.explode(F.array(*home_buckets)).alias("home"))
        .withColumn("mask", F.explode(F.lit(masks)))
        .withColumn("bucket", F.col("home").bitwiseXOR(F.col("mask")))
        .where(F.col("bucket") <= F.col("home"))
        .select("node", "bucket", (F.col("mask") == 0).alias("at_home"))
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its block and yield a spanning forest of the matching pairs."""
    for batch in batches:
        candidates = batch["members"].flatten().to_numpy()
        probes = np.repeat(
            batch["node"].to_numpy(), batch["members"].value_lengths().to_numpy()
        )
        is_match = (
            np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
        )
        nodes, endpoints = np.unique(
            [probes[is_match], candidates[is_match]], return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_components(roots, *endpoints.reshape(2, -1))
        forest = pa.record_batch({"node": nodes, "neighbour": nodes[roots]})
        yield forest.filter(pa.array(nodes != nodes[roots]))


def find_spanning_edges(
    fingerprints: DataFrame, config: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Return edges with the same connected components as the full near-duplicate graph.

    ``fingerprints`` must hold distinct fingerprints in its ``node`` column.
    """
    hash_table = _generate_probes(fingerprints, config.segments, radius=0)
    bucket_sizes = never_broadcast(
        hash_table.groupBy("bucket").agg(F.count("*").alias("size"))
    )
    block_count = F.ceil(F.col("size") / config.block_size)
    blocks = (
        join_on(hash_table, bucket_sizes, ["bucket"])
        .groupBy("bucket", F.pmod(F.xxhash64("node"), block_count).alias("block"))
        .agg(F.collect_list("node").alias("members"))
    )
    probes = _generate_probes(
        fingerprints, config.segments, config.max_distance // config.segments
    )
    hits = (
        join_on(probes, bucket_sizes, ["bucket"])
        .where(~F.col("at_home") | (F.col("size") > 1))
        .select(
            "node",
            "bucket",
            F.explode(F.sequence(F.lit(0), block_count - 1)).alias("block"),
        )
    )
    candidates = join_on(hits, never_broadcast(blocks), ["bucket", "block"]).select(
        "node", "members"
    )
    verify = partial(_verify_candidates, max_distance=config.max_distance)
    return candidates.mapInArrow(verify, "node bigint, neighbour bigint")


def _fingerprint_documents(
    documents: DataFrame, name: Column, config: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``name`` and fingerprint, and each fingerprint's ``leader``.

    The ``leader`` is the minimum ``name`` in the fingerprint's connected component.
    """
    node = fingerprint("text", config).alias("node")
    fingerprinted = scratch.materialize(documents.select(name.alias("name"), node))
    nodes = scratch.materialize(
        fingerprinted.groupBy("node").agg(F.min("name").alias("leader"))
    )
    return fingerprinted, min_by_component(
        nodes, find_spanning_edges(nodes, config), "leader"
    )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the minimum id in the row's connected component of near duplicates.

    Texts are never truncated. Null and blank texts have fingerprint zero and are matched like any
    other, and a tied bit is 0. Duplicate rows are preserved. Rows with a null id are matched as
    usual, and a group with only null ids has a null ``component_id``. Other columns are ignored,
    and empty input returns an empty result.
    """
    fingerprinted, leaders = _fingerprint_documents(documents, F.col("doc_id"), config)
    grouped = join_on(fingerprinted, leaders, ["node"]).select("name", "node", "leader")
    return grouped.toDF("doc_id", "fingerprint", "component_id")


def keep_one_per_group(
    documents: DataFrame, config: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Keep the row with the minimum id in each group from :func:`find_near_duplicate_groups`.

    Rows are returned unchanged and null ids sort last. If several rows share an id, exactly one is
    kept for each group in which that id is the minimum, with ties broken by a hash of the row's
    values. Empty input returns an empty result.
    """
    doc_id = F.col("doc_id")
    row_key = F.struct(
        doc_id.isNull().alias("no_id"), doc_id, F.xxhash64("text").alias("text")
    )
    _, leaders = _fingerprint_documents(documents, row_key, config)
    key_col = unique_column_name(documents, "name")
    rank_col = unique_column_name(documents, "rank")
    other_columns = [
        documents[i] for i, column in enumerate(documents.columns) if column != "text"
    ]
    order_by = [F.xxhash64(F.to_json(F.struct(*other_columns)))]
    # A string join key needs no cast, so the window and the join share one shuffle of documents.
    keyed = documents.withColumn(key_col, row_key.cast("string"))
    deduplicated = top_n_per_key(keyed, [key_col], order_by, 1, rank_col)
    leader_keys = leaders.select(F.col("leader").cast("string")).distinct()
    return deduplicated.join(
        leader_keys, deduplicated[key_col] == leader_keys["leader"], "semi"
    ).drop(key_col, rank_col)
