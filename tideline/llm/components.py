"""Connected components of a graph too large for one machine.

Every round makes each node's larger neighbours, and then its smaller ones,
neighbours of the smallest node it knows (large star and small star).  Both
steps are a minimum per node, combined before the shuffle, and a join that Spark
can split where one node has most of the edges.  The rounds end when each
component is a star around its smallest node, after a number of rounds that
grows with the logarithm of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline import workspace


def _star(edges: DataFrame, smaller: bool) -> DataFrame:
    """Join a node's neighbours to the least node among them and itself."""
    both = edges.select("a", "b")
    if not smaller:
        both = both.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = both.join(least, "a")
    if smaller:  # b < a: all of them, and the node itself, move to the least
        moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    else:
        moved = linked.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge in ``edges`` (a, b).

    A component is named by its smallest node.  Direction, repeated edges and
    edges from a node to itself don't matter; edges with a null are left out.
    """
    spark = edges.sparkSession
    root = workspace.new_run_dir(spark, "components")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    before, step = None, 0
    while True:
        edges.write.parquet(f"{root}/{step}")
        edges = spark.read.parquet(f"{root}/{step}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before, step = now, step + 1
        edges = _star(_star(edges, smaller=False), smaller=True)
    tops = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops.withColumn("component", F.col("node")))
