"""Connected components, each labelled with its minimum node id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenlake.llm.runtime import Store


def local_connected_components(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each node's component, computed in memory within a task.

    ``left`` and ``right`` are edge endpoints, given as indices into ``ids``. Linking each node to
    its minimum id preserves connectivity with one edge per node instead of one per pair.
    """
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    left = nodes[left]
    right = nodes[right]
    root = np.arange(len(unique_ids))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    return unique_ids[root[nodes]]


def connected_components(links: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``id`` to its ``component``, the minimum id reachable from it.

    ``links`` is an edge list with two id columns. Each iteration hooks a node's smaller neighbours
    to the smallest one and does one step of pointer jumping, until every component is a star. Based
    on Kiveris et al., "Connected components in MapReduce and beyond" (2014). Adjacency lists are
    never collected, and the edges of a large component, which share one skewed join key, are split
    across tasks.
    """
    a, b = F.col("a"), F.col("b")
    edges = store(
        links.toDF("a", "b")
        .where(a != b)
        .select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component"))
    )
    while True:
        min_neighbours = store(edges.groupBy("id").agg(F.min("component").alias("low")))
        is_min_neighbour = F.col("component") == F.col("low")
        updated_edges = store(
            edges.join(min_neighbours, "id")
            .join(min_neighbours.toDF("low", "lower"), "low", "left")
            .groupBy(
                F.when(is_min_neighbour, F.col("id"))
                .otherwise(F.col("component"))
                .alias("id"),
                F.coalesce("lower", "low").alias("component"),
            )
            .agg(
                F.bool_or(~is_min_neighbour | F.col("lower").isNotNull()).alias("moved")
            )
        )
        edges = updated_edges.drop("moved")
        if updated_edges.where("moved").isEmpty():
            return edges
