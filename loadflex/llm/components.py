"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import stored


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over the links ``a[i]``-``b[i]``."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that isn't the smallest of its component.

    Rounds of two steps turn each component into a star around its smallest node: every node
    first links its larger neighbours to its smallest one, then its smaller neighbours.
    Minima are found before rows are joined to them, so a node with very many links is
    spread over tasks.  Rounds grow with the logarithm of the longest path.
    """
    def state(table: DataFrame):
        return table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    def linked(table: DataFrame, keep: str) -> DataFrame:
        least = table.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        return table.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")

    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = state(links)
    while before[0]:
        large = linked(links.union(links.select(F.col("b"), F.col("a"))), "b > a")
        large = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        own = large.groupBy("a").agg(F.min("b").alias("b"))
        links = stored(linked(large, "true").union(own).distinct(), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
