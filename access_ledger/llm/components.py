"""Connected components of a graph of any size, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``root``, the smallest node it reaches.

    ``links`` has two long columns, ``a`` and ``b``.  Roots and nodes without links have no
    row.  In each round every node ties its larger neighbours, then its smaller ones, to the
    smallest it knows; rounds end when nothing changes, after about the logarithm of the
    longest path.  Each round is written to the checkpoint folder.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("root"), F.col("node")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.filter("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(lowest, "node").filter("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = small.union(lowest).distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    return edges


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
