"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Columns `node` and `component`, the smallest node reachable, for links (`a`, `b`).

    Labels spread to neighbours, and each node then takes its label's own label, which halves
    the distance left. Every round is written below `folder`, a new folder that all executors reach.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct()
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component"))
    turn = 0
    while True:
        labels.write.parquet(f"{folder}/round-{turn}")
        labels = spark.read.parquet(f"{folder}/round-{turn}")
        heard = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        least = heard.union(labels.select("node", "component")).groupBy("node").agg(F.min("component").alias("component"))
        known = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        nearer = least.join(known, "component").select("node", F.least("component", "further").alias("component"))
        turn += 1
        nearer.write.parquet(f"{folder}/round-{turn}-next")
        nearer = spark.read.parquet(f"{folder}/round-{turn}-next")
        if nearer.join(labels, ["node", "component"], "left_anti").isEmpty():
            return nearer
        labels = nearer
