"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to its smallest neighbour.  Links only ever
    move to smaller nodes, so their number never grows.  Minima are combined
    before the shuffle and joins on a node with very many links can be split,
    so no node's links meet in one task.
    """
    links = saved(_ordered(links), "links")
    before = None
    while (now := _digest(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _ordered(_with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        nearer = _with_smallest(links)
        links = saved(_ordered(nearer.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            nearer.select("a", F.col("least").alias("b")))), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _with_smallest(links: DataFrame) -> DataFrame:
    """(a, b, least): every link with the smallest node among a and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
