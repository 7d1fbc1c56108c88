"""Connected components of a graph that is too large for one machine.

Edges are rewired in turns: every node first ties its larger neighbours, then
its smaller ones, to the smallest node it knows. The graph shrinks to one star
per component in a number of turns that grows with the logarithm of its size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsentry.llm.batches import durable

MAX_TURNS = 60


def _tie(edges: DataFrame) -> DataFrame:
    """Tie each node's neighbours, as listed in ``node, other``, to the smallest of them and itself."""
    smallest = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(smallest, "node")


def _turn(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    large = _tie(both).filter(F.col("other") > F.col("node")).select(
        F.col("other").alias("node"), F.least("node", "least").alias("other")
    ).distinct()
    tied = _tie(large)
    small = tied.filter(F.col("other") != F.col("least")).select(F.col("other").alias("node"), F.col("least").alias("other"))
    return small.unionByName(tied.select("node", F.col("least").alias("other"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of each node that has an edge.

    ``edges`` has two long columns, ``node`` and ``other``; direction, repeats
    and loops do not matter. Returns ``node`` and ``root``; the smallest node of
    a component has no row of its own. No edges give an empty result.
    """
    pairs = edges.filter("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    state = durable(pairs.distinct())
    seen = None
    for _ in range(MAX_TURNS):
        mark = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return state.select("node", F.col("other").alias("root"))
        seen, state = mark, durable(_turn(state))
    raise RuntimeError(f"the components did not settle within {MAX_TURNS} turns")


class LocalComponents:
    """Components among the numbered nodes of one task, from arrays of edges."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            low = np.minimum(self.root[a], self.root[b])
            before = self.root.copy()
            for side in (a, b):
                np.minimum.at(self.root, self.root[side], low)
                np.minimum.at(self.root, side, low)
            while not np.array_equal(self.root, jumped := self.root[self.root]):
                self.root = jumped
            if np.array_equal(before, self.root):
                return
