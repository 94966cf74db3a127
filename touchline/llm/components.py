"""Connected components of a link table by alternating star contractions.

Each round hangs the neighbours of a node on the smallest of them, first those
larger than the node, then the others.  Links stay a table throughout: Spark
takes minima before it shuffles and splits large partitions of the joins, so a
node with very many links is no burden for one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.store import materialize


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _contract(links: DataFrame) -> DataFrame:
    """One round on links with ``a`` > ``b``."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _smallest_neighbour(both).select("a", F.least("a", "low").alias("low"))
    large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    large = materialize(large, "links")
    low = _smallest_neighbour(large)
    small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return materialize(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its smallest reachable node) for a table of links ``a``, ``b``.

    Roots themselves have no row, nor has a node without links.  Links of a
    node with itself and repeated ones do no harm; a null end is no link.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    state = None
    while True:
        new = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, links = new, _contract(links)
