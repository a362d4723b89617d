"""Connected components of a graph given by its edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import kept


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the edges (a, b) and the smallest node it is connected to."""
    nodes, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = inverse[: len(a)], inverse[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[u], root[v])
        new = root.copy()
        np.minimum.at(new, root[u], low)
        np.minimum.at(new, root[v], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (two long columns a, b).

    Alternates two steps until the edges stop changing: each node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Both steps are an aggregate and a join, so a node with very many neighbours
    is combined before the shuffle and split by adaptive execution in the join.
    Every round is stored in the shared checkpoint folder. Roots are the
    smallest nodes. An edge from a node to itself names a node without others.
    """
    alone = edges.where("a = b").select("a").distinct()
    now = kept(edges.where("a <> b")
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        both = now.union(now.select("b", "a"))
        large = both.where("b > a").join(_smallest(both), "a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        low = _smallest(large)
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", "low")).where("a <> b").distinct())
        now = kept(small)
    linked = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = linked.select(F.col("root").alias("node"), "root")
    return linked.union(roots).union(alone.select(F.col("a").alias("node"), F.col("a").alias("root"))) \
        .groupBy("node").agg(F.min("root").alias("root"))
