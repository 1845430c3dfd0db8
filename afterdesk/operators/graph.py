"""Algorithms on undirected graphs, given as an edge list with columns ``node`` and ``neighbour``.

Both algorithms run to convergence regardless of path length and materialize their state between
passes. A high-degree node's edges are only aggregated or joined to one row, never collected.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.operators.joins import join_on, lookup_join

# Steps planned as one job. They reuse one shuffle of the edges while keeping the query plan small.
_STEPS_PER_PASS = 8
_CONTRACTIONS_PER_PASS = 4
# Contracting a node with up to three neighbours adds no more edges than it removes.
_LOW_DEGREE_THRESHOLD = 3


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(F.inline(F.array(F.struct("node", "neighbour"), reversed_edge)))


def _relabel(rows: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    lookup_df = labels.select(F.col("node").alias(column), F.col("label").alias("_new"))
    relabelled = lookup_join(rows, lookup_df, [column]).withColumn(
        column, F.coalesce("_new", column)
    )
    return relabelled.drop("_new")


def _compute_contraction_labels(edges: DataFrame) -> DataFrame:
    """Label each node by stepping twice to the minimum-hash node among itself and its neighbours.

    Unlike node ids, hashes are not ordered along a chain, so every chain shrinks by a constant
    factor in each pass. A merged node keeps the minimum hash, so a star graph takes two passes.
    """
    node_priority, neighbour_priority = (
        F.struct(F.xxhash64(endpoint).alias("luck"), F.col(endpoint).alias("id"))
        for endpoint in ("node", "neighbour")
    )
    min_hash_node = F.min(F.least(node_priority, neighbour_priority))["id"].alias(
        "label"
    )
    one_hop_labels = _symmetrize_edges(edges).groupBy("node").agg(min_hash_node)
    return _relabel(one_hop_labels, one_hop_labels, "label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a ``label`` that uniquely identifies its connected component.

    Each pass contracts neighbouring nodes and drops the resulting self-loops. The graph shrinks
    geometrically, so all passes together cost little more than the first.
    """
    edges = scratch.materialize(edges)
    labels_by_pass = []
    while True:
        labels = scratch.materialize(_compute_contraction_labels(edges))
        labels_by_pass.append(labels)
        endpoints = ("node", "neighbour")
        edges, edge_count = scratch.materialize_with_count(
            _relabel(_relabel(edges, labels, "node"), labels, "neighbour")
            .where(F.col("node") != F.col("neighbour"))
            .select(
                F.least(*endpoints).alias("node"),
                F.greatest(*endpoints).alias("neighbour"),
            )
            .distinct()
        )
        if not edge_count:
            break
    return reduce(
        lambda acc, pass_labels: _relabel(pass_labels, acc, "label"),
        reversed(labels_by_pass),
    )


def _select_shortest_paths(candidates: DataFrame) -> DataFrame:
    """Return the shortest path for each node, preferring an existing path over an equal new one."""
    shortest_path = F.min(F.struct("hops", "source", "improved")).alias("best")
    return candidates.groupBy("node").agg(shortest_path).select("node", "best.*")


def _extend_path(node: str) -> Column:
    hops = (F.col("hops") + F.col("length")).alias("hops")
    return F.struct(
        F.col(node).alias("node"), hops, "source", F.lit(True).alias("improved")
    )


def _spread(paths: DataFrame, weighted_edges: DataFrame) -> tuple[DataFrame, int]:
    """Expand the frontier of ``improved`` nodes for one pass; return the paths and its new size."""
    active_paths = paths.where("improved")
    current_path = F.struct("node", "hops", "source", F.lit(False).alias("improved"))
    extended_path = F.when(F.col("improved"), _extend_path("neighbour"))
    for _ in range(_STEPS_PER_PASS):
        candidates = active_paths.join(weighted_edges, "node", "left").select(
            F.inline(F.array(current_path, extended_path))
        )
        active_paths = _select_shortest_paths(
            candidates.where(F.col("node").isNotNull())
        )
    frontier_metrics = Observation()
    merged = _select_shortest_paths(
        paths.withColumn("improved", F.lit(False)).unionByName(active_paths)
    )
    materialized = scratch.materialize(
        merged.observe(frontier_metrics, F.count_if("improved").alias("size"))
    )
    return materialized, frontier_metrics.get["size"]


def _contract_low_degree_nodes(
    weighted_edges: DataFrame, paths: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Remove unvisited low-degree nodes and connect their neighbours with shortcut edges.

    Returns the updated edges and each contracted node with its ``links``. The contracted nodes
    form an independent set, so all distances are preserved.
    """
    rank = F.struct("count", F.xxhash64(F.lit(seed), "node"), "node").alias("rank")
    low_degree_nodes = (
        weighted_edges.groupBy("node")
        .count()
        .where(F.col("count") <= _LOW_DEGREE_THRESHOLD)
    )
    ranked = low_degree_nodes.join(paths, "node", "anti").select("node", rank)
    is_local_minimum = F.every(
        F.col("rival").isNull() | (F.col("rank") < F.col("rival"))
    )
    contracted = scratch.materialize(
        lookup_join(
            join_on(weighted_edges, ranked, ["node"]),
            ranked.toDF("neighbour", "rival"),
            ["neighbour"],
        )
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("neighbour", "length")).alias("links"),
            is_local_minimum.alias("goes"),
        )
        .where("goes")
    )
    shortcuts = (
        contracted.select(F.explode("links").alias("a"), F.explode("links").alias("b"))
        .where("a.neighbour != b.neighbour")
        .selectExpr(
            "a.neighbour AS node", "b.neighbour", "a.length + b.length AS length"
        )
    )
    for endpoint in ("node", "neighbour"):
        weighted_edges = join_on(
            weighted_edges,
            contracted.select(F.col("node").alias(endpoint)),
            [endpoint],
            "anti",
        )
    grouped_edges = weighted_edges.unionByName(shortcuts).groupBy("node", "neighbour")
    return (
        scratch.materialize(grouped_edges.agg(F.min("length").alias("length"))),
        contracted,
    )


def find_nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources`` with its nearest ``source`` and ``hops``.

    Runs a multi-source shortest-path search until no path improves; ties go to the smallest source.
    Unvisited leaves and chains are contracted between passes, so the pass count is logarithmic in
    the depth. Contracted nodes get their distance from their neighbours at the end, in reverse
    contraction order.
    """
    symmetric_edges = (
        _symmetrize_edges(edges).where(F.col("node") != F.col("neighbour")).distinct()
    )
    weighted_edges = scratch.materialize(symmetric_edges.withColumn("length", F.lit(1)))
    initial_state = {"hops": F.lit(0), "source": F.col("node"), "improved": F.lit(True)}
    paths, frontier_size = _spread(
        sources.select("node").distinct().withColumns(initial_state), weighted_edges
    )
    contractions = []
    while frontier_size:
        for _ in range(_CONTRACTIONS_PER_PASS):
            weighted_edges, contracted = _contract_low_degree_nodes(
                weighted_edges, paths, seed=len(contractions)
            )
            contractions.append(contracted)
        paths, frontier_size = _spread(paths, weighted_edges)
    for contracted in reversed(contractions):
        links = contracted.select("node", F.inline("links")).toDF(
            "returning", "node", "length"
        )
        candidates = join_on(links, paths, ["node"]).select(
            _extend_path("returning").alias("path")
        )
        paths = paths.unionByName(
            scratch.materialize(_select_shortest_paths(candidates.select("path.*")))
        )
    return paths.drop("improved")
