"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it reaches: ``(node, component)``.

    Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond"): each links nodes to the smallest
    neighbour, until only stars remain. A step keeps at most as many edges as
    it got, and its joins can be split where one node has most of them. Nodes
    without an edge to another node get no row.
    """
    edges = edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    before = None
    while True:
        edges = stored(edges, "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or now[0] == 0:
            return edges.selectExpr("a AS node", "b AS component").union(
                edges.selectExpr("b AS node", "b AS component").distinct()
            )
        before = now
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.union(edges.selectExpr("b AS a", "a AS b"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.where("b > a").join(least, "a").selectExpr("b AS a", "root AS b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(least, "a").where("b <> root").selectExpr("b AS a", "root AS b")
    return moved.union(least.selectExpr("a", "root AS b")).distinct()


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after adding edges between positions ``a`` and ``b``.

    ``labels`` starts as ``arange``; each position's label is the smallest
    position of its component.
    """
    while True:
        high, low = np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        apart = high != low
        if not apart.any():
            return labels
        root = np.arange(len(labels))
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root = root[root]
        labels = root[labels]
