"""Connected components of a graph held in a table, in rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import settled


def _toward_minimum(edges: DataFrame) -> DataFrame:
    """One round: hang the larger neighbours of each node, then the smaller ones, on the smallest node around it."""
    around = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
        edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    )
    least = around.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    edges = edges.join(least, edges.low == least.node).select(F.col("least").alias("low"), "high").distinct()
    least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    moved = edges.join(least, edges.high == least.node).where("low != least").select(F.col("least").alias("low"), F.col("low").alias("high"))
    return moved.unionByName(least.select(F.col("least").alias("low"), F.col("node").alias("high"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one ordered type, in any direction; a repeated link or a link of a
    node to itself adds nothing.  Returns (node, root) for every node with a link to another; an empty
    table gives an empty one.  Each round replaces the links by shorter ones towards the smallest
    nodes and is written to the checkpoint folder, so a lost executor costs one round at most.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).distinct()
    edges, before = settled(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        edges, before = settled(_toward_minimum(edges)), state
