"""Connected components of links between documents, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.llm.tables import land


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a``, ``b``); the component is its smallest node.

    Each round replaces every node's links by links to its smallest neighbour, first from the
    larger neighbours and then from the smaller ones, until every component is a star around
    its smallest node. The number of rounds grows with the logarithm of the links. Hot nodes
    are safe: neighbours are never gathered, only their minimum. Links of a node to itself count.
    """
    own = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = land(own, "components")
    state = None
    while True:
        both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v >= u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        joined = larger.join(least, "u")
        star = joined.select("u", F.col("m").alias("v")).unionAll(joined.select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = land(star.distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
        state = now
