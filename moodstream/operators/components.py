"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """One row per node that has an edge: node, component (the smallest node it reaches).

    ``edges`` has two long columns, ``a`` and ``b``.  Loops and edges with a null end are
    ignored, repeats are harmless.  Each step lets every node point its larger neighbours at its
    smallest one, then each node's smaller neighbours at the smallest of them; after a few steps,
    about the logarithm of the longest path, only stars are left.  Neighbour lists are never
    gathered, and every step is written to the shared checkpoint folder.
    """
    spark = edges.sparkSession
    pairs = (
        edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    before = None
    while True:
        pairs = cut_lineage(pairs, spark, "components", "pairs")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = pairs.union(pairs.select("low", "high")).toDF("node", "next")
        smallest = both.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("node", "least").alias("least"))
        upward = both.where("next > node").join(smallest, "node").select(F.col("next").alias("high"), F.col("least").alias("low"))
        upward = upward.distinct()
        lowest = upward.groupBy("high").agg(F.min("low").alias("least"))
        ends = F.explode(F.array("high", "low")).alias("high")
        pairs = upward.join(lowest, "high").select(ends, F.col("least").alias("low")).where("high <> low").distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        pairs.select("low", "low").distinct()
    )
