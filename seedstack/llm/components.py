"""Connected components of a graph that is given as links.

Each round lets every node hand its neighbours to the smallest node it knows,
first its larger neighbours, then its smaller ones.  This halves distances, so
a few rounds turn every component into a star around its smallest node.  A node
with very many neighbours is only ever joined and aggregated, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedstack.llm.common import staged


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _to_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node that isn't smallest.

    ``links`` has two long columns ``a`` and ``b`` in any direction; links of a
    node with itself and nulls are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = staged(links, "links"), None
    while (now := _digest(links)) != before and now[0]:
        before = now
        links = staged(_to_smaller(_to_larger(links).distinct()).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
