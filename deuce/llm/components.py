"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deuce.llm.staging import staged


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``size`` items reaches over the links a[i]-b[i]."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        open_links = root[a] != root[b]
        a, b = a[open_links], b[open_links]
    while (root != root[root]).any():
        root = root[root]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a, b) but the components' own roots.

    ``component`` is the smallest node that can be reached.  Each step points
    larger neighbours, then smaller ones, at a node's smallest neighbour; steps
    repeat until all links lead straight to their root, about log(longest chain)
    times.  Minima are combined before the shuffle and joined back, so a node
    with very many links never gathers them in one task.  Rows with a null end
    and self-links count for nothing.
    """
    edges = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select("node", F.col("root").alias("component"))
        seen = state
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        larger = (
            both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        ).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", "low"), F.struct(F.col("root").alias("node"), "low"))).alias("e")
        )
        edges = staged(smaller.where("e.node <> e.low").select("e.node", F.col("e.low").alias("root")).distinct(), "links")
