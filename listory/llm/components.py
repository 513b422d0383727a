"""Connected components of a link table, by alternating star contractions.

Each round points the larger neighbours of every node, then the smaller ones,
at its smallest neighbour (large-star and small-star), until nothing changes.
Neighbour lists are never gathered: a round is one ``min`` per node with
map-side combining and one join, which adaptive execution splits for hot nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listory.session import checkpoint_dir


def _star(links: DataFrame) -> DataFrame:
    """Re-point each node's links (u, v) to the smallest of u and its v."""
    smallest = links.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return links.join(smallest, "u")


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it is connected with.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and
    self-links don't matter, nulls are ignored.  Returns ``node, component``
    for every node with a link to another; no links give an empty table.
    """
    checkpoint_dir(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .filter("a is not null and b is not null and a <> b").distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = links.union(links.select("v", "u")).toDF("u", "v")
        large = _star(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _star(large)
        links = (small.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("low").alias("v")),
                                                F.struct("u", F.col("low").alias("v")))).alias("link"))
                 .select("link.*").filter("u <> v").distinct().checkpoint())
