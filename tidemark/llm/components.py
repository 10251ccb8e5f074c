"""Connected components of a large, distributed list of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the smallest node reachable.

    Alternates two steps until nothing changes: each node points its larger
    neighbours at its smallest one, then its smaller neighbours.  Every round
    is checkpointed, so a lost executor costs one round at most.
    """
    edges = _directed(links.select("a", "b")).checkpoint()
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = _directed(large)
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = _directed(small.unionByName(least.toDF("a", "b"))).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    children = edges.toDF("node", "root")
    return children.unionByName(children.select(F.col("root").alias("node"), "root").distinct())


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ends.where("a <> b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union of the groups of a[i] and b[i], in place; a group's label is its smallest index."""
    while True:
        apart = labels[a] != labels[b]
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        np.minimum.at(labels, high, low)
        while True:  # point every label at its group's root
            further = labels[labels]
            if (further == labels).all():
                break
            labels[:] = further
