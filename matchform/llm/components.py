"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has long columns ``a`` and ``b``.  Alternates large-star and
    small-star steps: every node's larger, then smaller neighbours are moved to
    its smallest one, until all of a component hangs on its smallest node.  The
    link count never grows, and each round is written to the shared checkpoint
    folder, so a lost executor costs no more than a round.  Null ends and
    self-links are ignored.  Returns ``node`` and ``component_id``, without
    nodes that have no link.
    """
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = materialize(pairs, "links")
    before = _digest(pairs)
    while True:
        both = pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), "root")
        pairs = small.filter("a <> root").select("a", F.col("root").alias("b")).distinct()
        pairs = materialize(pairs, "links")
        now = _digest(pairs)
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(roots)


def _digest(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


class Forest:
    """Joins rows 0..n-1 of one task into trees, given arrays of linked rows."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def _flatten(self) -> None:
        while True:
            up = self.parent[self.parent]
            if np.array_equal(up, self.parent):
                return
            self.parent = up

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Joins a[i] with b[i] for every i; each tree's root is its smallest row."""
        while len(a):
            ra, rb = self.parent[a], self.parent[b]
            apart = ra != rb
            a, b = a[apart], b[apart]
            high, low = np.maximum(ra[apart], rb[apart]), np.minimum(ra[apart], rb[apart])
            np.minimum.at(self.parent, high, low)
            self._flatten()

    def members(self) -> np.ndarray:
        """The rows that hang on another row, their roots being parent[rows]."""
        return np.flatnonzero(self.parent != np.arange(len(self.parent)))
