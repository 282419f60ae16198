"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicurate.llm.repeats import store


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select("b", "a"))
    smallest = store(both.groupBy("a").agg(F.min("b").alias("low")), "smallest-neighbours")
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them; links run from large to small."""
    smallest = store(links.groupBy("a").agg(F.min("b").alias("low")), "smallest-neighbours")
    moved = links.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest)


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node but the smallest of each component.

    ``links`` has two columns of node numbers.  Large stars and small stars
    alternate until every component is one star around its smallest node; the
    number of steps grows with the logarithm of the number of nodes.  Every
    step is written to the shared work folder, so a lost executor costs at
    most one step.  So are the smallest neighbours, which lets Spark split the
    join where one node has very many links.
    """
    links = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = store(links.distinct(), "links"), None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == before or not seen[0]:
            return links.toDF("node", "component")
        links, before = store(_small_star(_large_star(links)).distinct(), "links"), seen
