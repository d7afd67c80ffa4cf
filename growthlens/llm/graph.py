"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """The smallest reachable node for every node that has a link to another one.

    Returns ``node, component``.  Nodes can be of any type that Spark orders.
    Null ends, loops and repeated links have no effect.

    Each round joins every node to the smallest neighbour of its neighbours.
    Larger neighbours are linked to the smallest one ("large star"), then
    smaller ones are ("small star"), until every node links straight to its
    component's smallest node.  This takes about log(nodes) rounds, also on
    long chains.  Minima are combined before the shuffle and stored before they
    are joined, so that adaptive execution can split a node with very many links.
    """
    a, b = F.col(left), F.col(right)
    links = (edges.where(a.isNotNull() & b.isNotNull() & (a != b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .distinct().checkpoint())
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m")).checkpoint()
        large = (links.select(F.col("v").alias("u"), F.col("u").alias("w"))
                 .join(least, "u").select(F.col("w").alias("u"), F.col("m").alias("v")))
        large = large.where("u != v").distinct().checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        small = large.join(least, "u")
        links = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v")))
                 .where("u != v").distinct().checkpoint())
        # The sum of hashes tells whether the set of links has changed.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(links.select(F.col("v").alias("node"), F.col("v").alias("component"))
                       .distinct())
