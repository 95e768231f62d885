"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlane.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (``a``, ``b``) and the smallest node it is connected with.

    Returns ``node`` and ``root``. Edges are moved towards smaller nodes, in turn from all
    neighbours and from smaller ones, until every node hangs on its root. The number of
    rounds grows with the logarithm of the longest path; no step needs the neighbours of
    a node in one place.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "components")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b")).distinct()
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours of a node move to the node's smallest neighbour.
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                             F.col("m").alias("b"))
        links = stored(larger.where("a > b").distinct(), "components")
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        # So do its smaller neighbours, and the node itself.
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", "m"))
        links = stored(smaller.where("a > b").distinct(), "components")
