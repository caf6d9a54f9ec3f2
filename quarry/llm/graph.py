"""Connected components of a link table, by alternating star contractions.

Each round links every node's larger neighbours, then its smaller ones, to the smallest node around
it (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). A node's neighbours are
never gathered: the smallest one is an aggregate with map-side combining, and the rest is a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def _around(links: DataFrame) -> DataFrame:
    """Every link (u, v) with the smallest node among u and its neighbours."""
    least = links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return links.join(least, "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _around(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    near = _around(down)
    return (near.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(near.select("u", F.col("m").alias("v"))).where("u <> v").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links(u, v)``; the component is its smallest node.

    Links are undirected; self-links and repeats do no harm. Nodes without a link are not returned.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("u <> v").distinct().checkpoint()
    seen = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
        links = _small_star(_large_star(links)).checkpoint()
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(links.select("v", "v")).distinct())
