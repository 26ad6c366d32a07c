"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.shared import keep


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each vertex at its smallest one: the larger neighbours, or the rest."""
    both = links.union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b"), F.least("a", "b"))
    both = both.toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a"), F.least("a", "m").alias("m"))
    met = both.join(least, "a")
    moved = met.where(F.col("b") > F.col("a")).select("b", "m") if larger else met.select("b", "m").union(least)
    return moved.toDF("a", "b").where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``a`` and the smallest vertex ``b`` of its component, for every other vertex.

    ``links`` has the columns a and b. Stars are contracted until each component is one star;
    the number of steps grows with the logarithm of the number of vertices.
    """
    links = keep(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        links = keep(_star(_star(links, larger=True), larger=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
