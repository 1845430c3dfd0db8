"""Exact near-duplicate clustering of embeddings using dual-tree traversal of cover trees.

Exact duplicates of a frequent vector are collapsed into one weighted *point*; every other row is
its own point. Spark recursively partitions the points into nested balls until each *cell* fits in a
task, and expands pairs of balls level by level, pruning those that their covering radii prove are
too far apart. A cover tree is then built for each cell, and each remaining pair of trees is
traversed. Tasks emit link counts and a spanning forest rather than the full edge list.

The vectors are shuffled once and stored once, as trees, in their input precision. Tasks read the
stored trees directly, so a cell's disk usage does not depend on how many cells it is paired with.

Pruning is only effective on clustered data. No exact index helps with uniformly distributed
high-dimensional vectors, where the runtime is quadratic in the number of cells.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.llm.columns import draw, limit_batch_bytes
from afterdesk.llm.components import min_by_component, union_components
from afterdesk.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    build_cover_tree,
    cosine_to_distance,
    find_linked_nodes,
)
from afterdesk.llm.tables import as_matrix
from afterdesk.llm.vector_cells import (
    Level,
    build_level,
    normalize_vectors,
    list_centres,
    place,
)
from afterdesk.operators.joins import join_on, lookup_join
from afterdesk.operators.shaping import union_exports
from afterdesk.session import get_shuffle_partitions
from afterdesk.sinks.datasets import read_parquet

DEFAULT_THRESHOLD = 0.9
DEFAULT_CELL_SIZE = 8_192

_MAX_CHILDREN = 16
_CANDIDATES_PER_CENTRE = 32
_SAMPLING_SEED = -1
# A cell that retains more than this fraction of its parent's points is flagged as ``stuck``.
_STALLED_SPLIT_RATIO = 2 / 3
# A vector is frequent (a hot key) if its duplicates would fill more than this fraction of a cell.
_HOT_VECTOR_RATIO = 1 / 32
_COMPONENTS_PER_FILE = 4_000_000
# A ``node`` id packs the cell id in the high bits and the point's tree position in these low bits.
_POSITION_BITS = 32
_NODE_ARRAYS = ("centre", "size", "radius", "first_child")
_TREE_SCHEMA = (
    "cell bigint, partners array<bigint>, ids array<{id_type}>, originals array<bigint>, "
    "weights array<bigint>, vectors binary, component_type string, "
    "centre array<bigint>, size array<bigint>, radius array<double>, first_child array<bigint>"
)
# ``linked`` is the total weight of the other points linked to ``node`` within one cell pair.
_LINKS_SCHEMA = "node bigint, neighbour bigint, linked bigint"


def _euclidean_distance(left: Column, right: Column) -> Column:
    differences = F.zip_with(left, right, lambda x, y: x - y)
    return F.sqrt(F.aggregate(differences, F.lit(0.0), lambda acc, x: acc + x * x))


def _is_finite_nonzero(vector: Column | str) -> Column:
    """Check that all components are finite and at least one is nonzero. Spark sorts NaN last."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.forall(vector, lambda x: x.isNotNull())
    return ((max_abs > 0) & (max_abs < float("inf")) & has_no_nulls).eqNullSafe(True)


def _vector_random_value() -> Column:
    return draw(_SAMPLING_SEED, "vector")


def _split_by_frequency(rows: DataFrame, cell_size: int) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those with rare and frequent vectors, shuffling only hashes."""
    hashed = rows.withColumn("hash", F.xxhash64("vector"))
    counts = hashed.groupBy("hash").count()
    hot_keys = counts.where(
        F.col("count") > max(1, _HOT_VECTOR_RATIO * cell_size)
    ).select("hash")
    hot_keys = F.broadcast(scratch.materialize(hot_keys))
    return tuple(
        hashed.join(hot_keys, "hash", how).drop("hash") for how in ("anti", "semi")
    )


def _split(placed: DataFrame, cells: DataFrame, cell_size: int) -> Level:
    """Sample a few distinct vectors per cell as centres, or one if the cell is small enough.

    The sampling order is the same at every level, so a cell's previous centre ranks first again.
    To limit the shuffle, only points whose random value is near the cell's minimum (``luck``) are
    ranked.
    """
    n_centres = F.when(
        F.col("size") > cell_size, F.ceil(2 * F.col("size") / cell_size)
    ).otherwise(1)
    n_centres = F.least(n_centres, F.lit(_MAX_CHILDREN))
    cutoff = F.col("luck") + _CANDIDATES_PER_CENTRE * n_centres / F.col("different")
    sampling_params = cells.select(
        "cell", "stuck", n_centres.alias("wanted"), cutoff.alias("cutoff")
    )
    window = Window.partitionBy("cell").orderBy(_vector_random_value(), "vector")
    centres = (
        placed.join(F.broadcast(sampling_params), "cell")
        .where(_vector_random_value() <= F.col("cutoff"))
        .select(
            "cell",
            "vector",
            "stuck",
            "wanted",
            F.dense_rank().over(window).alias("rank"),
        )
        .where("rank <= wanted")
        .distinct()
    )
    return build_level(centres.toArrow())


def _expand_cell_pairs(
    pairs: DataFrame, cells: DataFrame, threshold: float
) -> DataFrame:
    """Return child cell pairs that may contain a link; ``whole`` flags fully connected pairs."""
    left_cells, right_cells = (
        F.broadcast(cells.select(F.struct("*").alias(side))) for side in ("a", "b")
    )
    a, b = F.col("a"), F.col("b")
    distance = _euclidean_distance(a["centre"], b["centre"])
    radii = a["radius"] + b["radius"] + DISTANCE_TOLERANCE
    return (
        pairs.join(left_cells, F.col("left") == a["parent"])
        .join(right_cells, F.col("right") == b["parent"])
        .where((a["parent"] != b["parent"]) | (a["cell"] <= b["cell"]))
        .where(distance - radii <= cosine_to_distance(threshold))
        .select(
            a["cell"].alias("left"),
            b["cell"].alias("right"),
            (distance + radii <= cosine_to_distance(threshold)).alias("whole"),
        )
    )


def _partition_into_cells(
    points: DataFrame, threshold: float, cell_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the points with their assigned cells, the cells, and the candidate cell pairs."""
    # Use a separate root cell for each vector dimension.
    placed = root_assignments = points.withColumn(
        "cell", F.size("vector").cast("bigint")
    )
    cell_aggs = [
        F.count("*").alias("size"),
        F.approx_count_distinct(_vector_random_value(), 0.25).alias("different"),
        F.min(_vector_random_value()).alias("luck"),
    ]
    roots = placed.groupBy("cell").agg(*cell_aggs, F.lit(False).alias("stuck"))
    cells, levels = scratch.materialize(roots), []
    is_stalled = F.col("size") > _STALLED_SPLIT_RATIO * F.sum("size").over(
        Window.partitionBy("parent")
    )
    pairs = cells.select(F.col("cell").alias("left"), F.col("cell").alias("right"))
    while True:
        levels.append(_split(placed, cells, cell_size))
        placed = place(root_assignments, levels)
        cell_stats = placed.groupBy("cell").agg(
            *cell_aggs,
            F.sum("weight").alias("weight"),
            F.max("distance").alias("radius"),
        )
        centres = points.sparkSession.createDataFrame(list_centres(levels[-1]))
        observation = Observation()
        cells = cell_stats.join(F.broadcast(centres), "cell").withColumn(
            "stuck", is_stalled
        )
        cells = scratch.materialize(
            cells.observe(observation, F.max("size").alias("size"))
        )
        pairs = scratch.materialize(_expand_cell_pairs(pairs, cells, threshold))
        if (observation.get["size"] or 0) <= cell_size:
            return placed, cells, pairs


def _build_cell_tree(members: pa.Table, pairs: pa.Table) -> pa.Table:
    """Build one row with a cell's points, its cover tree and the cells to compare it with."""
    vectors = as_matrix(members["vector"])
    tree, row_order = build_cover_tree(normalize_vectors(vectors))
    columns = {"ids": "vec_id", "originals": "original", "weights": "weight"}
    arrays = {
        name: members[column].take(row_order).combine_chunks()
        for name, column in columns.items()
    }
    arrays |= {name: getattr(tree, name) for name in _NODE_ARRAYS}
    arrays["partners"] = pairs["right"].combine_chunks()
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(x)], x) for name, x in arrays.items()
    }
    vector_columns = {
        "vectors": [vectors[row_order].tobytes()],
        "component_type": [vectors.dtype.str],
    }
    return pa.table({"cell": members["cell"][:1]} | list_columns | vector_columns)


def _build_and_store_trees(
    placed: DataFrame, cells: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Build a cover tree for each cell and write the trees to scratch storage.

    Parquet would buffer at least 100 rows per row group, so files are capped by record count.
    """
    spark = placed.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    path = scratch.new_scratch_folder(spark).path
    schema = _TREE_SCHEMA.format(id_type=dict(placed.dtypes)["vec_id"])
    grouped_points = (
        placed.drop("distance").repartition(n_partitions, "cell").groupBy("cell")
    )
    grouped_pairs = pairs.repartition(n_partitions, "left").groupBy("left")
    trees = grouped_points.cogroup(grouped_pairs).applyInArrow(_build_cell_tree, schema)
    max_components = cells.agg(F.max(F.col("size") * F.size("centre"))).first()[0] or 1
    trees.write.option(
        "maxRecordsPerFile", 1 + _COMPONENTS_PER_FILE // max_components
    ).parquet(path)
    return read_parquet(spark, [path], trees.schema)


def _sum_over_ranges(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """For each index below ``max(ends)``, sum the values whose ``[start, end)`` contains it."""
    deltas = np.zeros(ends.max() + 1, dtype=np.int64)
    np.add.at(deltas, starts, values)
    np.subtract.at(deltas, ends, values)
    return deltas[:-1].cumsum()


def _traverse_cells(cells: list[pa.StructScalar], threshold: float) -> pa.RecordBatch:
    """Find the links between two cells, or within a single cell, from their stored trees."""

    def load_tree(cell: pa.StructScalar) -> CoverTree:
        vectors = np.frombuffer(
            cell["vectors"].as_buffer(), cell["component_type"].as_py()
        )
        node_arrays = (cell[name].values.to_numpy() for name in _NODE_ARRAYS)
        return CoverTree(
            normalize_vectors(vectors.reshape(len(cell["weights"]), -1)), *node_arrays
        )

    def get_point_ids(cell: pa.StructScalar) -> np.ndarray:
        return (cell["cell"].as_py() << _POSITION_BITS) + np.arange(
            len(cell["weights"])
        )

    def concat_field(name: str) -> np.ndarray:
        return np.concatenate([cell[name].values.to_numpy() for cell in cells])

    # The right tree's points and nodes are indexed after those of the left tree.
    weights, starts, sizes = map(concat_field, ("weights", "centre", "size"))
    point_ids = np.concatenate(list(map(get_point_ids, cells)))
    trees = list(map(load_tree, cells))
    left, right = trees[0], trees[-1]
    right_offset = len(starts) - len(right.centre)
    starts[right_offset:] += len(point_ids) - len(right.vectors)
    ends = starts + sizes
    prefix_sums = np.append(0, weights.cumsum())
    node_weights = prefix_sums[ends] - prefix_sums[starts]

    link_weights = np.zeros_like(starts)
    is_linked = np.zeros_like(starts)
    roots = np.arange(len(point_ids))
    for left_nodes, right_nodes in find_linked_nodes(left, right, threshold):
        right_nodes = right_nodes + right_offset
        np.add.at(link_weights, left_nodes, node_weights[right_nodes])
        if right_offset:
            np.add.at(link_weights, right_nodes, node_weights[left_nodes])
        is_linked[left_nodes] = is_linked[right_nodes] = 1
        union_components(roots, starts[left_nodes], starts[right_nodes])
    # All points under a linked node are transitively connected through the node it links to.
    chain_indices = np.flatnonzero(_sum_over_ranges(starts, ends - 1, is_linked))
    union_components(roots, chain_indices, chain_indices + 1)
    # Within a single cell every point also matches itself, so subtract its own weight.
    link_counts = _sum_over_ranges(starts, ends, link_weights) - (
        0 if right_offset else weights
    )
    links = pa.record_batch(
        {"node": point_ids, "neighbour": point_ids[roots], "linked": link_counts}
    )
    return links.filter(link_counts > 0)


def _traverse_pairs(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            yield _traverse_cells(
                [left] if left["cell"] == right["cell"] else [left, right], threshold
            )


def _find_links_by_traversal(trees: DataFrame, threshold: float) -> DataFrame:
    """Find links by pairing the stored trees file by file in a nested loop join.

    An equi-join would shuffle a copy of each tree for every cell it is paired with.
    """
    tree = F.struct("cell", "weights", "vectors", "component_type", *_NODE_ARRAYS)
    right_trees = trees.select(tree.alias("right")).hint("shuffle_replicate_nl")
    return (
        trees.select(tree.alias("left"), "partners")
        .join(right_trees, F.array_contains("partners", F.col("right.cell")))
        .drop("partners")
        .mapInArrow(partial(_traverse_pairs, threshold=threshold), _LINKS_SCHEMA)
    )


def _explode_tree_points(trees: DataFrame) -> DataFrame:
    """Return the ``node``, ``cell``, ``vec_id``, ``original`` and ``weight`` of every point."""
    points = trees.select(
        "cell", F.posexplode(F.arrays_zip("ids", "originals", "weights"))
    )
    node = F.shiftleft("cell", _POSITION_BITS) + F.col("pos")
    return points.select(node, "cell", "col.*").toDF(
        "node", "cell", "vec_id", "original", "weight"
    )


def _link_fully_connected_cells(
    points: DataFrame, cells: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the links of fully connected cell pairs, which need no point-level comparison."""
    symmetric_pairs = (
        pairs.select("left", "right").union(pairs.select("right", "left")).distinct()
    )
    linked_weights = (
        symmetric_pairs.join(cells, F.col("right") == F.col("cell"))
        .groupBy(F.col("left").alias("cell"))
        .agg(F.sum("weight").alias("linked"))
    )
    first_point_id = partial(F.shiftleft, numBits=_POSITION_BITS)
    other_weight = F.col("linked") - F.col("weight")
    intra_cell_links = join_on(points, linked_weights, ["cell"]).select(
        "node", first_point_id("cell"), other_weight
    )
    inter_cell_links = pairs.select(
        first_point_id("left"), first_point_id("right"), F.lit(0)
    )
    return intra_cell_links.union(inter_cell_links).toDF("node", "neighbour", "linked")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    cell_size: int = DEFAULT_CELL_SIZE,
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least ``threshold``.

    Reads ``vec_id`` and ``embedding`` and ignores other columns. For each input row, returns
    ``vec_id``, ``n_links`` (the number of other rows directly linked to it), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether that is its own id). Each task
    compares two cells of at most ``cell_size`` vectors at a time. ``embeddings`` is scanned several
    times and must be deterministic.

    Vectors that are null, empty or all zeros, or have a null or non-finite component, have no
    links. Vectors of different dimensions are never linked. The threshold is inclusive. Duplicate
    rows are linked to each other. A row with a null id is linked as usual but is never kept. Empty
    input produces empty output.
    """
    if not -1 <= threshold <= 1 or cell_size < 1:
        raise ValueError("the threshold must be a cosine and the cell size positive")
    limit_batch_bytes(embeddings.sparkSession)
    is_float32 = (
        dict(embeddings.select("embedding").dtypes)["embedding"] == "array<float>"
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = embeddings.select("vec_id", vector.alias("vector"))
    is_valid = _is_finite_nonzero("vector")
    rare_rows, frequent_rows = _split_by_frequency(rows.where(is_valid), cell_size)
    representatives = scratch.materialize(
        frequent_rows.groupBy("vector")
        .agg(F.count("*").alias("weight"), F.min("vec_id").alias("vec_id"))
        .withColumn("original", F.monotonically_increasing_id())
    )
    weighted_points = union_exports(
        [representatives, rare_rows.withColumn("weight", F.lit(1))]
    )
    placed, cells, pairs = _partition_into_cells(weighted_points, threshold, cell_size)
    trees = _build_and_store_trees(placed, cells, pairs.where("NOT whole"))
    points = _explode_tree_points(trees)
    tree_links = _find_links_by_traversal(trees, threshold)
    links = scratch.materialize(
        tree_links.union(
            _link_fully_connected_cells(points, cells, pairs.where("whole"))
        )
    )

    link_counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    edges = links.where("node != neighbour").select("node", "neighbour")
    components = min_by_component(
        points.withColumn("least_id", F.col("vec_id")), edges, "least_id"
    )
    results = scratch.materialize(
        components.join(link_counts, "node", "left").drop("node", "cell")
    )
    results_by_vector = results.drop("vec_id").join(
        representatives.select("original", "vector"), "original"
    )
    frequent_results = lookup_join(frequent_rows, results_by_vector, ["vector"])
    n_links = F.coalesce("linked", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1
    component_id = F.coalesce("least_id", "vec_id")
    return union_exports(
        [results.where("original IS NULL"), frequent_results, rows.where(~is_valid)]
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).eqNullSafe(True).alias("kept"),
    )
