"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.texts import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach, as (``node``, ``root``).

    ``links`` has two long columns ``a`` and ``b``.  Each round hangs every
    node's larger neighbours, then its smaller ones, below its smallest
    neighbour, until the graph is a set of stars.  Nodes alone or with NULL are
    left out.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stage(links, "components"), None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if found == before or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = found
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select("b", "least")
        links = stage(least.union(smaller).toDF("a", "b").distinct(), "components")
