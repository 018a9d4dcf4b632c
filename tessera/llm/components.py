"""Connected components of items that share keys, with every step on the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import IterationStore, cut_lineage


def link_classes(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest member of the component of each of n items under the links (i, j)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def shared_key_components(members: DataFrame) -> DataFrame:
    """Component of each node that shares a key with another node, as ``(node, component)``.

    ``members`` has rows ``(key, node)``.  Two nodes with a key in common are connected; the component is
    named by its smallest node.  Names form trees, as the node that a name belongs to has a name itself.  A
    round takes the name's name, finds the smallest of these under each key, and passes it to all nodes
    of the key and to the nodes that they are named by.  So rounds grow with the logarithm of the longest
    chain.  Rows are combined before they are shuffled; a key that very many nodes share costs one row a task.
    """
    shared = members.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    state = cut_lineage(members.join(shared.where("low < high"), "key").select("key", "node", "low"))
    names, lows = IterationStore(), IterationStore()
    named = names.keep(state.groupBy("node").agg(F.min("low").alias("name")))
    while True:
        above = named.select(F.col("node").alias("name"), F.col("name").alias("top"))
        tops = names.keep(named.join(above, "name").select("node", "name", "top"))
        known = state.select("key", "node").join(tops, "node")
        low = lows.keep(known.groupBy("key").agg(F.min("top").alias("low"), F.max("top").alias("high")))
        if low.where("low < high").isEmpty():
            return tops.select("node", F.col("top").alias("component"))
        found = known.join(low.select("key", "low"), "key").select(F.explode(F.array("node", "name")).alias("node"), F.col("low").alias("name"))
        found = found.unionByName(tops.select("node", F.col("top").alias("name")))
        named = names.keep(found.groupBy("node").agg(F.min("name").alias("name")))
