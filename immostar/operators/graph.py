"""Connected components of links, or of items that share keys.

Links are contracted to stars: in turn, every node passes its smallest
neighbour to its larger neighbours, then to its smaller ones. Chains shorten
by about half each time, so the number of steps grows with the logarithm of
the longest chain. The loop ends only when all links form stars: every node has
one link to a smaller node, and that node has none.

A popular node or key costs its number of links, never pairs of neighbours:
the smallest neighbour is an aggregate that combines before the shuffle. It is
written before it is joined back, so that Spark can split a hot node's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostar.sources.scratch import stored


def _are_stars(links: DataFrame) -> bool:
    """Whether each ``_a`` has one link and is never a ``_b``."""
    ends = links.select(F.col("_a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("_b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where("up > 0 AND up + down > 1").isEmpty()


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``links`` has one row for each link between ``a`` and ``b``. Returns
    ``node`` and ``component`` (the smallest node it reaches) for every node
    with a link to another."""
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("_a"), F.least(a, b).alias("_b")).distinct()
    pairs = stored(pairs, "links")
    while not _are_stars(pairs):
        both = pairs.unionByName(pairs.select(F.col("_b").alias("_a"), F.col("_a").alias("_b")))
        least = both.groupBy("_a").agg(F.min("_b").alias("_m")).select("_a", F.least("_a", "_m").alias("_m"))
        larger = both.join(stored(least, "least-neighbours"), "_a").where(F.col("_b") > F.col("_a")).select(F.col("_b").alias("_a"), F.col("_m").alias("_b")).distinct()
        larger = stored(larger, "links-to-larger")
        least = stored(larger.groupBy("_a").agg(F.min("_b").alias("_m")), "least-neighbours")
        smaller = larger.join(least, "_a").where(F.col("_b") != F.col("_m")).select(F.col("_b").alias("_a"), F.col("_m").alias("_b"))
        pairs = stored(smaller.unionByName(least.select("_a", F.col("_m").alias("_b"))).distinct(), "links")
    return pairs.select(F.col("_a").alias("node"), F.col("_b").alias("component")).unionByName(
        pairs.select(F.col("_b").alias("node"), F.col("_b").alias("component")).distinct()
    )


def connected_components(memberships: DataFrame, item: str, key: str) -> DataFrame:
    """``memberships`` has one row per (item, key); items that share a key are
    linked. Returns one row per item that shares a key with another: ``item``,
    ``component`` (the smallest item of its component in the column's sort
    order) and ``size``."""
    m = memberships.select(F.col(item).alias("_i"), F.col(key).alias("_k")).where(F.col("_i").isNotNull() & F.col("_k").isNotNull())
    first = m.groupBy("_k").agg(F.min("_i").alias("_f"), F.max("_i").alias("_l")).where(F.col("_f") != F.col("_l")).drop("_l")
    found = stored(link_components(m.join(first, "_k"), "_i", "_f"), "components")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").select(F.col("node").alias(item), "component", "size")
