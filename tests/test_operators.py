"""Tests comparing generic operators to brute-force results, with and without hot-key splitting."""

from itertools import groupby, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from afterdesk.functions.times import minutes_interval, timestamp_ntz_literal
from afterdesk.operators import assignment, graph, running
from afterdesk.operators.joins import (
    with_match_flag,
    lookup_join,
    with_match,
    without_match,
)
from afterdesk.operators.quantiles import exact_quantiles
from afterdesk.operators.shaping import conform_by_name, union_with_label
from afterdesk.operators.similarity import edit_distance_join, id_typo_join
from afterdesk.operators.temporal import Events
from tests.support.brute_force import edit_distance
from tests.support.sessions import create_skew_session
from tests.support.tables import collect_sorted_tuples


def test_null_keys_match_only_in_null_safe_joins(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "key string")
    right = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert collect_sorted_tuples(with_match(left, right.union(right), ["key"])) == [
        (None,),
        ("a",),
        ("a",),
    ]
    assert collect_sorted_tuples(without_match(left, right, ["key"])) == [("b",)]
    assert collect_sorted_tuples(
        without_match(left, right, ["key"], match_nulls=False)
    ) == [(None,), ("b",)]
    assert collect_sorted_tuples(lookup_join(left, right, ["key"])) == [
        (None, 2),
        ("a", 1),
        ("a", 1),
        ("b", None),
    ]
    flagged = with_match_flag(left, right, ["key"], "known", match_nulls=False)
    assert collect_sorted_tuples(flagged) == [
        (None, False),
        ("a", True),
        ("a", True),
        ("b", False),
    ]


def test_union_aligns_columns_by_name(spark):
    first = spark.createDataFrame([(1, "x", 0)], "id int, old string, unused int")
    second = spark.createDataFrame([("y", True)], "text string, flag boolean")
    conformed = conform_by_name(first, rename={"old": "text"}, drop=["unused"])
    unioned = union_with_label({"first": conformed, "second": second}, "origin")
    assert unioned.columns == ["origin", "id", "text", "flag"]
    assert collect_sorted_tuples(unioned) == [
        ("first", 1, "x", None),
        ("second", None, "y", True),
    ]


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_running_aggregates(either_spark, keys):
    rng = Random(3)
    data = [
        (rng.choice(["hot", "hot", None, f"k{n % 40}"]), n, rng.choice([None, n % 17]))
        for n in range(300)
    ]
    value = F.col("value")
    aggregates = {
        "count": running.running_count(),
        "sum": running.running_sum(value),
        "max": running.running_max(value),
        "previous": running.previous(value),
    }
    df = either_spark.createDataFrame(data, "key string, step int, value int")
    result = running.with_running_aggregates(df, keys, [F.desc("step")], aggregates)

    expected = []
    for key, step, _ in data:
        window_values = [
            v for k, s, v in reversed(data) if s >= step and (k == key or not keys)
        ]
        non_null = [v for v in window_values if v is not None]
        total = sum(non_null) if non_null else None
        previous = [None, *window_values][-2]
        expected.append(
            (step, len(window_values), total, max(non_null, default=None), previous)
        )
    assert collect_sorted_tuples(result, "step", *aggregates) == expected


def test_only_high_frequency_keys_are_hot(crowded_spark):
    df = crowded_spark.range(300).select(
        F.when(F.col("id") >= 100, F.col("id")).alias("key")
    )
    hot, cold = running.split_hot_rows(df, ["key"], running.find_hot_keys(df, ["key"]))
    assert (collect_sorted_tuples(hot.distinct()), cold.count()) == ([(None,)], 200)


def test_duplicate_rows_are_split_across_slices(either_spark):
    duplicates = either_spark.range(0, 800, 1, 8).select(
        F.lit("a").alias("key"), F.lit(1).alias("at")
    )
    slice_sizes = (
        running.assign_range_slices(duplicates, ["key"], ["at"])
        .groupBy(running.SLICE)
        .count()
    )
    assert max(size for _, size in slice_sizes.collect()) <= 300
    numbered = running.with_running_aggregates(
        duplicates, ["key"], ["at"], {"n": running.running_count()}
    )
    assert collect_sorted_tuples(numbered, "n") == [(n,) for n in range(1, 801)]


@pytest.mark.parametrize("size", [0, 1, 500])
def test_global_row_numbers_are_consecutive_and_ordered(crowded_spark, size):
    numbered = running.with_global_row_number(
        crowded_spark.range(size).repartition(5), [F.desc("id")], "n"
    )
    assert list(map(tuple, numbered.collect())) == [
        (size - n, n) for n in range(1, size + 1)
    ]


def test_quantiles_are_exact(either_spark):
    rng = Random(5)
    data = [(n % 3, float(rng.randrange(-5, 40)), rng.randint(1, 4)) for n in range(90)]
    data += [(3, 7.0, 1), (3, None, 5), (4, None, 2)]
    histogram = either_spark.createDataFrame(
        data, "key int, value double, weight bigint"
    )
    probabilities = {"least": 0.0, "median": 0.5, "p95": 0.95, "greatest": 1.0}
    result = collect_sorted_tuples(
        exact_quantiles(histogram, ["key"], "value", "weight", probabilities)
    )
    assert [key for key, *_ in result] == [0, 1, 2, 3]
    for key, *quantiles in result:
        values = [
            v
            for k, v, weight in data
            if k == key and v is not None
            for _ in range(weight)
        ]
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_edit_distance_join_finds_all_pairs_of_any_length(spark, max_distance):
    rng = Random(7)

    def mutate(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", "а", "б", "📞"])
            text = text[:pos] + inserted + text[pos + rng.randrange(2) :]
        return text

    base_texts = [
        "".join(rng.choices("абв", k=size)) for size in (0, 1, 2, 6, 31, 32, 33, 34, 90)
    ]
    left, right = (
        {mutate(base_text) for base_text in base_texts * 6} for _ in range(2)
    )
    result = edit_distance_join(
        spark.createDataFrame([(text,) for text in [*left, None]], "a string"),
        spark.createDataFrame([(text,) for text in [*right, *right]], "b string"),
        max_distance,
    )
    distances = [(a, b, edit_distance(a, b)) for a, b in product(left, right)]
    assert collect_sorted_tuples(result) == sorted(
        pair for pair in distances if pair[2] <= max_distance
    )


def test_id_typo_join_matches_one_substitution_or_adjacent_transposition(spark):
    def is_typo(a, b):
        diff_positions = [i for i in range(3) if a[i] != b[i]]
        is_adjacent = (
            len(diff_positions) == 2 and diff_positions[1] - diff_positions[0] == 1
        )
        return len(diff_positions) == 1 or (is_adjacent and sorted(a) == sorted(b))

    entered_ids = [0, 12, 110, 121, 999]
    left = spark.createDataFrame(
        [(n,) for n in [*entered_ids, -1, 1012, None]], "a bigint"
    )
    result = id_typo_join(left, spark.range(-20, 1200).toDF("b"), "a", "b", 3)
    expected = [
        (a, b)
        for a in entered_ids
        for b in range(1000)
        if is_typo(f"{a:03}", f"{b:03}")
    ]
    assert collect_sorted_tuples(result) == expected


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "node bigint, neighbour bigint")


def test_connected_components_of_chain_star_cycle_and_pair(spark):
    chain = [(n, n + 1) for n in range(600)]
    star = [(n, 1500) for n in range(1000, 1300)]
    cycle = [(2000 + n, 2000 + (n + 1) % 30) for n in range(30)]
    subgraphs = [chain, star, cycle, [(3001, 3000), (3000, 3001)]]
    labelled = graph.connected_components(
        create_edges_df(spark, [e for subgraph in subgraphs for e in subgraph])
    )
    by_label = groupby(
        collect_sorted_tuples(labelled, "label", "node"), key=lambda row: row[0]
    )
    components = sorted([node for _, node in rows] for _, rows in by_label)
    assert components == [
        sorted({node for edge in subgraph for node in edge}) for subgraph in subgraphs
    ]


def test_nearest_source_on_long_chain(spark):
    edges = create_edges_df(spark, [*[(n, n + 1) for n in range(2000)], (5000, 5001)])
    sources = spark.createDataFrame([(0,), (32,), (32,), (6000,)], "node bigint")
    expected = [(n, *min((n, 0), (abs(n - 32), 32))) for n in range(2001)]
    assert collect_sorted_tuples(graph.find_nearest_source(edges, sources)) == [
        *expected,
        (6000, 0, 6000),
    ]


def spy_on_calls(monkeypatch, module, name):
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(name) or original(*args)
    )
    return calls


def test_nearest_source_converges_quickly_on_deep_chain_with_leaves(spark, monkeypatch):
    iterations = spy_on_calls(monkeypatch, graph, "_spread")
    edges = [
        (n, neighbour) for n in range(1000) for neighbour in (n + 1, -1 - n, 2000 + n)
    ]
    result = graph.find_nearest_source(
        create_edges_df(spark, edges), spark.range(1).toDF("node")
    )
    assert collect_sorted_tuples(result) == sorted(
        [(0, 0, 0), *[(neighbour, n + 1, 0) for n, neighbour in edges]]
    )
    assert dict(result.dtypes)["hops"] == "int" and len(iterations) <= 6


@pytest.mark.parametrize("partitions", [4, 64])
def test_long_window_on_hot_key_needs_few_sweeps(spark, monkeypatch, partitions):
    session = create_skew_session(spark)
    sweeps = spy_on_calls(monkeypatch, assignment, "_sweep")
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    start_time = timestamp_ntz_literal("2023-03-01") + minutes_interval(
        60 * F.col("id")
    )
    is_long = F.col("id") == -1
    df = session.range(-1, 401).withColumns({"key": F.lit("hot"), "start": start_time})
    claims = df.where("id < 400").withColumn(
        "end", start_time + minutes_interval(is_long.cast("int") * 30_000)
    )
    events = Events(df.where(~is_long), ["key"], "start")
    assigned = assignment.assign_exclusively(claims, events, "start", "end", "id")
    wait_hours = assigned.select("id", F.timestamp_diff("hour", "start", "taken_at"))
    assert collect_sorted_tuples(wait_hours) == [
        (-1, 401),
        *[(n, 0) for n in range(400)],
    ]
    # One sweep each: cold keys, all slices, claims whose event is in another slice, the long claim.
    assert len(sweeps) <= 4


def test_nearest_source_on_chains_with_branches_and_cycles(crowded_spark):
    rng = Random(11)
    nodes = rng.sample(range(10_000), 500)
    edges = [
        (nodes[n], nodes[max(0, n - rng.choice([1, 1, 1, 1, 2]))])
        for n in range(1, 500)
    ]
    edges += [tuple(rng.sample(nodes, 2)) for _ in range(4)]
    nearest = {node: (0, node) for node in nodes[:300:120]}
    for _, (a, b) in product(nodes, edges):
        for src, dst in ((a, b), (b, a)):
            if src in nearest:
                candidate = (nearest[src][0] + 1, nearest[src][1])
                nearest[dst] = min(candidate, nearest.get(dst, candidate))
    sources = crowded_spark.createDataFrame(
        [(n,) for n in nodes[:300:120]], "node bigint"
    )
    result = graph.find_nearest_source(create_edges_df(crowded_spark, edges), sources)
    assert collect_sorted_tuples(result) == sorted(
        (node, *path) for node, path in nearest.items()
    )
