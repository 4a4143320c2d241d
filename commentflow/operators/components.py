"""Connected components of a graph of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LINKS = 500_000  # up to so many, the smallest neighbours of all nodes are broadcast
LINKS_PER_TASK = 100_000  # small graphs need no more tasks than this


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _pairs(*pairs: tuple[str, str]) -> Column:
    """One row ``a, b`` for each of the given pairs of columns."""
    return F.inline(F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in pairs]))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected links ``a, b``; ``root`` is the smallest node it reaches.

    Large-star and small-star steps alternate: each hangs neighbours under the
    smallest node in sight, until nothing moves. The steps needed grow with the
    logarithm of the longest path. No node's neighbours are gathered in one place.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state, seen = _state(edges), None
    while state[0] and state != seen:
        tasks = 1 + state[0] // LINKS_PER_TASK
        near = F.broadcast if state[0] <= BROADCAST_LINKS else lambda frame: frame
        both = edges.coalesce(tasks).select(_pairs(("a", "b"), ("b", "a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(near(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = large.join(near(large.groupBy("a").agg(F.min("b").alias("m"))), "a")
        edges = small.select(_pairs(("a", "m"), ("b", "m"))).where("a > b").distinct().coalesce(tasks).checkpoint()
        state, seen = _state(edges), state
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
