"""Local (single-task) and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from statlens.llm.tables import checkpoint_table
from statlens.operators.joins import salted_join


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node id in each node's component, for nodes 0 to ``num_nodes - 1``."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    joined = salted_join(
        edges,
        _min_parent_per_node(edges).withColumnRenamed("node", "parent"),
        "parent",
        "left",
    )
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    joined = salted_join(edges, _min_parent_per_node(edges), "node")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_child) AND count(*) > 1 AS torn"))
        .where("torn")
        .count()
        == 0
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list, returning (node, root) for each non-root node.

    The root is the minimum node of the component. Alternating large-star and small-star steps (Kiveris et al., SoCC
    2014) converge in a logarithmic number of iterations on long chains, and no task has to hold an entire component.
    """
    pairs = edge_list.toDF("a", "b").where("a != b")
    edges = checkpoint_table(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS parent").distinct()
    )
    step, next_step = _small_star, _large_star
    while not _is_star_forest(edges):
        edges, step, next_step = checkpoint_table(step(edges)), next_step, step
    return edges.withColumnRenamed("parent", "root")
