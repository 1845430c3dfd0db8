"""Connected components: edges are reduced within each task, then merged across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.operators.graph import connected_components
from afterdesk.operators.joins import join_on


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union edges into ``roots`` in place; it maps each node to the smallest in its component.

    A task that emits only each node's root preserves the components with fewer edges than nodes.
    """
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def min_by_component(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Replace each ``node``'s ``value_col`` with the minimum over its component of ``edges``."""
    labeled_df = connected_components(edges).join(
        nodes.select("node", value_col), "node"
    )
    labeled_df = scratch.materialize(labeled_df)
    component_min_df = labeled_df.groupBy("label").agg(F.min(value_col).alias("_least"))
    node_min_df = join_on(
        labeled_df.select("node", "label"), component_min_df, ["label"]
    ).drop("label")
    joined_df = nodes.join(node_min_df, "node", "left")
    return joined_df.withColumn(value_col, F.coalesce("_least", value_col)).drop(
        "_least"
    )
