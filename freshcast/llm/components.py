"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshcast.session import new_run_dir


def _to_smallest(neighbours: DataFrame) -> DataFrame:
    """Each (node, other) with the smallest id among the node and all its others.

    The smallest is found by an aggregate and joined back, so a node with very many neighbours is
    combined before the shuffle and its rows can be split over tasks.
    """
    smallest = neighbours.groupBy("node").agg(F.min("other").alias("least"))
    return neighbours.join(smallest, "node").select("node", "other", F.least("node", "least").alias("least"))


def _star_round(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, then its smaller ones, onto the smallest node they share."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    larger = _to_smallest(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
    smaller = _to_smallest(larger)
    return (smaller.select(F.explode(F.array("other", "node")).alias("node"), F.col("least").alias("other"))
            .filter("node <> other").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(node, other)``, where component is the smallest id reachable.

    Each round writes its edges to the shared work folder, which keeps plans short and lets a lost
    executor be replaced from there. The number of rounds grows with the logarithm of the longest path.
    Edges from a node to itself and missing ids are ignored.
    """
    spark = edges.sparkSession
    path, state = new_run_dir(spark, "components"), None
    edges = edges.filter("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    for step in range(100):
        edges.write.parquet(f"{path}/{step}")
        edges = spark.read.parquet(f"{path}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("other").alias("component")).unionByName(
                edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        state, edges = now, _star_round(edges)
    raise RuntimeError("the components did not settle in 100 rounds")
