"""Connected components of a graph given by its links, without gathering it anywhere.

Alternates two steps until nothing changes: every node links its larger neighbours to the
smallest node it knows, then its smaller ones.  Each step is a grouped minimum and a join,
so no group is ever collected, and chains shrink by a constant factor each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundra.llm.common import settle


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Replace links (a, b) with a > b by links from a, and from each b, to a's smallest b."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    joined = links.join(least, "a")
    pairs = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
    return joined.select(F.explode(pairs).alias("p")).select("p.*").where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) between ids: one row (node, component) per linked node, where the
    component is the smallest id reachable.  Links of a node to itself or to NULL are ignored."""
    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()

    current = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a > b").distinct())
    before, now = None, state(current)
    while now != before:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        current = settle(_towards_smallest(large))
        before, now = now, state(current)
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
