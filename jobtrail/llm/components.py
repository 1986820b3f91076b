"""Connected components of a graph whose links do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b: long) is connected with, as (node, root).

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its
    smallest neighbour, and then so are its smaller ones.  Both keep the components and shorten the paths,
    until each component is a star around its smallest node.  Hubs are joined, never gathered, so a node
    may have any number of links.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = stored(small.where("a <> b").distinct(), "links")
