"""Connected components: inside a task with arrays, across the cluster with joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rocznik.llm.storage import saved


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node that each of the nodes 0..size-1 reaches over the links a[i]-b[i]."""
    label = np.arange(size)
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        open_ = low < high
        if not open_.any():
            return label
        a, b = a[open_], b[open_]
        np.minimum.at(label, high[open_], low[open_])
        while (label != (up := label[label])).any():
            label = up


class LinkFolder:
    """Gathers links between the nodes of one task and keeps only what joins them, so memory stays at one link a node."""

    def __init__(self, size: int, buffer: int = 1 << 21):
        self.size, self.buffer, self.held, self.count = size, buffer, [], 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        if len(a):
            self.held.append((a, b))
            self.count += len(a)
            if self.count > self.buffer:
                self.links()

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """At most size - 1 links with the same components as all links added."""
        if not self.held:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        label = local_components(self.size, *(np.concatenate(x) for x in zip(*self.held)))
        node = np.flatnonzero(label != np.arange(self.size))
        self.held, self.count = [(node, label[node])], 0
        return self.held[0]


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of links(a, b): component is the smallest id it reaches.

    Each round points every neighbour above a node, then every neighbour below it, at the smallest id seen
    there, which halves the depth of long chains. Rounds are checkpointed to the session's shared folder, and
    a node with very many links is only ever aggregated or joined, never gathered.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        above = above.distinct()
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
        links = saved(below.where("a <> b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
