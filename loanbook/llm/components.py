"""Connected components of a large graph by repeated contraction.

In each round every node moves to the neighbour that comes first in a
scrambled order, and the edges are redrawn between what is left. The scrambled
order keeps chains of moves short, so a constant share of the nodes goes in
every round and a handful of rounds suffices. Minima are combined before the
shuffle, so a node with very many links is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.lineage import materialise_table


def _scrambled(node: Column) -> Column:
    """A one-to-one mix of the bits of a long."""
    for shift, amount in ((F.shiftleft, 21), (F.shiftrightunsigned, 35), (F.shiftleft, 4)):
        node = node.bitwiseXOR(shift(node, amount))
    return node


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for the ends of ``edges`` (longs ``a``, ``b``).

    Repeated edges, edges given both ways and loops are fine; edges with a null
    end are ignored. Without edges the result is empty.
    """
    ids = materialise_table(edges.where(F.col("a") != F.col("b")).select("a", "b").distinct())
    left = ids.select(_scrambled(F.col("a")).alias("a"), _scrambled(F.col("b")).alias("b"))
    nodes = (ids.select(F.explode(F.array("a", "b")).alias("node")).distinct()
             .withColumn("root", _scrambled(F.col("node"))))
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        moves = materialise_table(both.groupBy("a").agg(F.min("b").alias("to")).where(F.col("to") < F.col("a")))
        to_a = moves.select("a", F.col("to").alias("to_a"))
        to_b = moves.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        ends = (F.coalesce("to_a", "a"), F.coalesce("to_b", "b"))
        left = materialise_table(left.join(to_a, "a", "left").join(to_b, "b", "left")
                           .select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
                           .where(F.col("a") != F.col("b")).distinct())
        nodes = materialise_table(nodes.join(moves.withColumnRenamed("a", "root"), "root", "left")
                                  .select("node", F.coalesce("to", "root").alias("root")))
    smallest = materialise_table(nodes.groupBy("root").agg(F.min("node").alias("component")))
    return nodes.join(smallest, "root").select("node", "component")


class Links:
    """Union-find over the positions of one task's group, to report each component once."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)

    def edges(self, names) -> list[tuple[int, int]]:
        """(member, first member) of every component with several members."""
        return [(int(names[i]), int(names[r])) for i in range(len(self.parent)) if (r := self.root(i)) != i]
