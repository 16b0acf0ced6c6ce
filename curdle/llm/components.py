"""Connected components of a graph given as links between 64-bit nodes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curdle.llm.tables import stored


class Joined:
    """Groups of nodes that a task has joined so far; tells which links add to them."""

    def __init__(self) -> None:
        self._above: dict[int, int] = {}

    def _top(self, node: int) -> int:
        above = self._above
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    def new(self, links: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        """The links that join two groups: fewer than there are nodes, and they connect the same."""
        for a, b in links:
            top, other = self._top(a), self._top(b)
            if top != other:
                self._above[other] = top
                yield a, b


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the least node linked to a, or a itself if that is less."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def component_roots(links: DataFrame) -> DataFrame:
    """Map every linked node to the least node it can reach: columns ``node, root``.

    ``links`` has columns ``a`` and ``b``. Alternating star steps hang larger neighbours, then the
    smaller ones, under the least; the number of steps grows with the logarithm of the longest
    chain. Every step is written to the shared folder.
    """
    current = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        starred = _least_neighbour(larger.distinct())
        smaller = starred.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b")
        current = stored(smaller.distinct(), "components")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
