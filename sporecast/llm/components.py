"""Connected components of an edge table, by repeated star contraction.

Each round links every node's larger neighbours to its smallest neighbour, then
the node and its smaller neighbours to the smallest of them, until the edges
form stars around the smallest node of each component. Minimums are written
before they are joined back, so that Spark can split the join of a node with very
many neighbours. Rounds lie in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.session import delete_path, work_path


def _least(spark: SparkSession, edges: DataFrame, path: str) -> DataFrame:
    edges.groupBy("node").agg(F.min("low").alias("least")).write.parquet(path)
    return spark.read.parquet(path)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Rows of (node, component) for every node that an edge (a, b) names; the component is its smallest node.

    The result reads a table under the checkpoint folder.
    """
    path = work_path(spark, "components")
    smaller, larger = F.least("a", "b"), F.greatest("a", "b")
    edges.where("a != b").select(larger.alias("node"), smaller.alias("low")).distinct().write.parquet(f"{path}/0")
    step, seen = 0, None
    while True:
        current = spark.read.parquet(f"{path}/{step}")
        state = tuple(current.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("node", "low"), 20))).first())
        if state == seen or state[0] == 0:
            break
        seen = state
        both = current.union(current.select("low", "node"))
        least = _least(spark, both, f"{path}/{step}-large")
        large = (
            both.join(least, "node")
            .where("low > node")
            .select(F.col("low").alias("node"), F.least("least", "node").alias("low"))
            .distinct()
        )
        large.write.parquet(f"{path}/{step}-edges")
        large = spark.read.parquet(f"{path}/{step}-edges")
        small = large.join(_least(spark, large, f"{path}/{step}-small"), "node")
        (
            small.select(F.col("low").alias("node"), F.col("least").alias("low"))
            .union(small.select("node", F.col("least").alias("low")))
            .where("node != low")
            .distinct()
            .write.parquet(f"{path}/{step + 1}")
        )
        for done in (f"{step}", f"{step}-large", f"{step}-edges", f"{step}-small"):
            delete_path(spark, f"{path}/{done}")
        step += 1
    members = spark.read.parquet(f"{path}/{step}")
    return members.select("node", F.col("low").alias("component")).union(
        members.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
