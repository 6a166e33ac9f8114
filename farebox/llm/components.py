"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import stored


def local_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the edges (a, b) but the smallest of its component, with that smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = ends[: len(a)], ends[len(a) :], np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b):
            np.minimum.at(new, root[end], low)
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    other = root != np.arange(len(nodes))
    return nodes[other], nodes[root[other]]


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node ``u`` to the smallest node among them and ``u``.

    With ``larger_only`` those above ``u``, given edges in both directions;
    otherwise all of them and ``u`` itself, given edges down from ``u``.
    """
    smallest = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    linked = edges.join(smallest, "u")
    if larger_only:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return linked.select(F.col("v").alias("u"), F.col("low").alias("v")).union(smallest.select("u", F.col("low").alias("v"))).where("u <> v")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node with an edge: node, component.

    ``edges`` has two columns of integers, in any direction, repeated or not.
    Nodes are linked to ever smaller neighbours, first from above and then from
    below, until each is linked to the smallest of its component; the number of
    edges never grows and no node's neighbours are gathered in one place. Each
    pass is written to the shared folder.
    """
    u, v = edges.columns
    edges = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u <> v").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = mark
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = stored(_to_smallest(_to_smallest(both, True).distinct(), False).distinct(), "links")
