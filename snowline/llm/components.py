"""Connected components of a graph of any size, found by rewiring links towards the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); the component is its smallest node.

    Each turn links every node's larger neighbours, then its smaller ones, to the smallest
    node it knows. Paths shorten geometrically, and the links stay no more than there were.
    The turns end when a turn changes nothing: all links then lead straight to the smallest
    node. Each turn's links are written to the session's checkpoint folder.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    while True:
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link")).select("link.*")
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "node")
        small = large.join(least, F.col("a") == F.col("node")).select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        turned = small.select("link.a", "link.b").where("a <> b").distinct().checkpoint()
        changed = turned.exceptAll(links).take(1) or links.exceptAll(turned).take(1)
        links = turned
        if not changed:
            roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
