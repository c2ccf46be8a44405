"""Connected components, computed on a Spark edge table or in memory for a small graph within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.operators.joins import lookup_join
from formbook.sources.tables import stage


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the minimum node in its connected component.

    Each edge must point from a ``node`` to a smaller ``root``. Each iteration keeps only a node's edge to
    its minimum neighbour (its parent), reattaches the other neighbours to that parent, and shortcuts to the
    grandparent (Liu and Tarjan 2019). The edge count never increases, and the components converge to star
    graphs in roughly O(log n) iterations.
    """
    edges = stage(edges.distinct())
    while True:
        parents = stage(edges.groupBy("node").agg(F.min("root").alias("parent")))
        parent = F.col("parent")
        is_min_edge = F.col("root") == F.col("parent")
        hooked_edges = lookup_join(edges, parents, ["node"], "root").select(
            F.when(is_min_edge, F.col("node")).otherwise(F.col("root")).alias("node"),
            parent,
            is_min_edge.alias("kept"),
        )
        grandparents = parents.select(
            F.col("node").alias("parent"), parent.alias("grandparent")
        )
        next_edges = stage(
            lookup_join(hooked_edges, grandparents, ["parent"], "node", like=parents)
            .groupBy("node", F.coalesce("grandparent", parent).alias("root"))
            .agg(
                F.bool_and(F.col("kept") & F.col("grandparent").isNull()).alias(
                    "settled"
                )
            )
        )
        edges = next_edges.drop("settled")
        if not next_edges.filter(~F.col("settled")).count():
            return edges


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's component, given edges as ``src`` and ``dst`` index arrays."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
