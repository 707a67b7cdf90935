"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import attach
from stowage.session import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of links (a, b) with a < b that is not its component's smallest: node, smallest.

    Alternates two steps until nothing changes: every node ties its larger neighbours,
    then its smaller ones, to the smallest that it knows. Chains shorten by half each
    time, and the number of links never grows. Nodes with very many links are reduced to
    their minimum before the shuffle and joined back in parts.
    """
    links = links.select("a", "b")
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            return links.select(F.col("b").alias("node"), F.col("a").alias("smallest"))
        state = found
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = attach(links, lowest, "a", "inner").select(F.col("m").alias("a"), "b").where("a < b").distinct()
        lowest = larger.groupBy("b").agg(F.min("a").alias("m"))
        tied = attach(larger, lowest, "b", "inner")
        smaller = tied.select(F.col("m").alias("a"), F.col("a").alias("b")).union(tied.select(F.col("m"), "b"))
        links = cut_lineage(smaller.where("a < b").distinct())
