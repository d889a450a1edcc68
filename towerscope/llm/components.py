"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerscope.llm.common import stored


def _toward_smallest(links: DataFrame, *, larger: bool) -> DataFrame:
    """Link every neighbour of a node that is larger (or else smaller) than it to the
    smallest node around it, the node itself included."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else both.where("b < a")
    smallest = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = (around.where("b > a") if larger else around).join(smallest, "a")
    new = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        new = new.union(smallest.select("a", F.col("least").alias("b")))
    return new.where("a <> b").distinct()


def component_roots(links: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for all nodes but the roots.

    ``links`` has two columns of numbers; their order, repeated links and links of a
    node to itself don't matter.  Alternating large-star and small-star steps bring
    every component to a star around its smallest node; each step is stored, and what
    reaches the driver is a checksum that tells when nothing changes any more.
    """
    left, right = links.columns
    stars = stored(links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                   .where("a <> b").distinct(), name)
    before = None
    while True:
        stars = stored(_toward_smallest(_toward_smallest(stars, larger=True), larger=False), name)
        state = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
