"""Assignment of vectors to cells in a ball tree.

Only the centres are stored. They are serialized with each task and cell assignments are recomputed
on every pass, so no level of the tree materializes or shuffles the vectors.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterdesk.llm.tables import as_matrix

# Maps each cell to (first child id, child centres, whether to split by hash instead of distance).
Level = dict[int, tuple[int, np.ndarray, bool]]

# Unit vectors quantized to this many steps have exact dot products, regardless of summation order.
_GRID_STEPS = 2**24
_CENTRE_TYPE = pa.struct(
    {"parent": pa.int64(), "cell": pa.int64(), "centre": pa.list_(pa.float64())}
)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors in double precision, scaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, starts[1:]))


def build_level(sampled_centres: pa.Table) -> Level:
    """Assign ids to the children of each ``cell``, given their centres' ``vector`` and ``rank``."""
    sampled_centres = sampled_centres.sort_by(
        [("cell", "ascending"), ("rank", "ascending")]
    )
    level = {}
    for cell, indices in _group_indices_by_value(sampled_centres["cell"].to_numpy()):
        centres = normalize_vectors(as_matrix(sampled_centres["vector"].take(indices)))
        level[cell] = (
            int(indices[0]),
            centres,
            sampled_centres["stuck"][indices[0]].as_py(),
        )
    return level


def list_centres(level: Level) -> pa.Table:
    """Return the ``parent``, ``cell`` and ``centre`` of every child cell in a level."""
    children = [
        (parent, cell, centre)
        for parent, (first_child, centres, _) in level.items()
        for cell, centre in enumerate(centres, first_child)
    ]
    return pa.Table.from_struct_array(pa.array(children, _CENTRE_TYPE))


def _find_nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each vector.

    Ties must break the same way on every pass, or the cell radii would no longer be valid.
    """
    return (np.rint(vectors * _GRID_STEPS) @ np.rint(centres * _GRID_STEPS).T).argmax(
        axis=1
    )


def _assign_cells(
    batches: Iterator[pa.RecordBatch], levels: Sequence[Level]
) -> Iterator[pa.RecordBatch]:
    """Route each point through ``levels``, choosing the nearest child centre at each level.

    Noisy copies are all closer to their original than to each other, so distance may never separate
    them. Points in a ``stuck`` cell are therefore hash-partitioned using the per-level hashes in
    ``lots``, which keeps the tree depth logarithmic in the number of points.
    """
    for batch in batches:
        for root, root_indices in _group_indices_by_value(batch["cell"].to_numpy()):
            points = pa.table(batch.take(root_indices))
            vectors = normalize_vectors(as_matrix(points["vector"]))
            hashes = as_matrix(points["lots"])
            cells = np.full(len(points), root)
            assigned_centres = np.empty_like(vectors)
            for level, level_hashes in zip(levels, hashes.T):
                for parent, indices in _group_indices_by_value(cells):
                    first_child, centres, split_by_hash = level[parent]
                    child = (
                        level_hashes[indices] % len(centres)
                        if split_by_hash
                        else _find_nearest_centre(vectors[indices], centres)
                    )
                    cells[indices], assigned_centres[indices] = (
                        first_child + child,
                        centres[child],
                    )
            assignments = {
                "cell": cells,
                "distance": np.linalg.norm(vectors - assigned_centres, axis=1),
            }
            input_columns = {
                name: points[name] for name in points.column_names if name != "lots"
            }
            yield from pa.table(input_columns | assignments).to_batches()


def place(root_points: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Return the points with their last-level ``cell`` and their ``distance`` from its centre."""
    hashes = F.array(
        [F.xxhash64(F.lit(depth), "vector") for depth in range(len(levels))]
    )
    schema = root_points.withColumn("distance", F.lit(0.0)).schema
    assign = partial(_assign_cells, levels=tuple(levels))
    return root_points.withColumn("lots", hashes).mapInArrow(assign, schema)
