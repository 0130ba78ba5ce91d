"""Connected components of a large sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Link every node to the smallest node it can reach.

    ``links`` has two long columns, ``u`` and ``v``. Alternating steps hang the larger, then
    the smaller neighbours of every node under the smallest of them, until only stars are
    left; the number of rounds grows with the logarithm of the graph. Every round is written
    to shared storage, so the lineage stays short.

    Returns ``u`` and its ``root`` for all nodes but the roots themselves.
    """
    edges = settle(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .where("u != v").distinct(), "links")
    before = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == before or not state[0]:
            return edges.withColumnRenamed("v", "root")
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        roots = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(roots, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(roots.withColumnRenamed("m", "v")))
        edges = settle(small.distinct(), "links")
