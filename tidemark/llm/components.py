"""Connected components of a graph given as an edge table, by alternating star steps.

Each step replaces a node's edges by edges to the smallest node it knows:
first for its larger neighbours, then for its smaller ones.  The number of
edges never grows, hubs are combined before the shuffle, and a few rounds
settle long chains.  Every round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.workfiles import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node it is connected to) for every node but the roots.

    ``edges`` has two columns of one ordered type; direction, repeats and
    loops do not matter, and edges with a null end are left out.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = stored(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        now = stored(_small_star(_large_star(now)), "edges")
