"""Connected components of a table of links, by repeated joins.

Every round does a large-star and a small-star step: a node passes the smallest node
it knows of to its larger, then to its smaller neighbours. Links turn into stars
around the smallest node of each component in a number of rounds that grows with the
logarithm of the longest chain, and their number never grows. Minima are combined
before the shuffle, so a node with very many links is no burden for one task. All joins
are merge joins: broadcasts of every round would pile up in the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.workspace import work_root


def _star(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links ``(a, b)`` with ``a > b``."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")).hint("merge")
    links = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
             .unionAll(lowest.where("m < a").select("a", F.col("m").alias("b"))).distinct())
    lowest = links.groupBy("a").agg(F.min("b").alias("m")).hint("merge")
    return (links.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionAll(lowest.select("a", F.col("m").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of ``links``: the smallest node it is linked to.

    ``links`` has two columns of one orderable type; their order within a row, repeated
    rows and links of a node to itself don't matter. Rows with a null are ignored. No
    links give an empty table. Rounds are cut off from each other by checkpoints.
    """
    work_root(links.sparkSession)
    first, second = links.columns
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    links = links.where("a > b").distinct().checkpoint()
    state = None
    while True:
        found = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found
        links = _star(links).checkpoint()
