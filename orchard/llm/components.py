"""Connected components of a graph of links, as repeated joins and grouped minima.

Each round points every node's larger neighbours at its smallest neighbour, then does the
same among the smaller ones, until every component is a star around its smallest node. The
number of rounds grows with the logarithm of the longest chain. No round gathers a
component in one place: minima are aggregated before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.sources.storage import materialize


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node with a link; ``component`` is its smallest node.

    ``links`` has columns ``a`` and ``b`` in any order, repeats included. Every round is
    written below ``folder``, which cuts the lineage.
    """
    spark = links.sparkSession
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for step in range(1 << 10):
        stars = materialize(spark, stars, f"{folder}/{step}")
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.crc32(F.hex("a")))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        upper = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Every node that has no larger neighbour keeps its own smallest one.
        upper = upper.unionByName(smallest.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        smallest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = lower.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct()
    raise RuntimeError("the components did not settle")
