"""Connected components of a link table, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links(a, b)``, two columns of one type: ``node, component``, the
    component named by its smallest node.

    Each step merges every node into its smallest neighbour, if that is smaller, and keeps only the
    links between what is left, so they soon run out. Tables are written between steps; joins read
    them from there, so a node with very many links is split.
    """
    left = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = left.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    while not left.isEmpty():
        merged = stored(left.groupBy("a").agg(F.least("a", F.min("b")).alias("into")), "merged")
        labels = stored(labels.join(merged.withColumnRenamed("a", "component"), "component", "left")
                        .select("node", F.coalesce("into", "component").alias("component")), "labels")
        ends = left.join(merged, "a").select(F.col("into").alias("from"), "b").distinct()
        left = stored(ends.join(merged.withColumnRenamed("a", "b"), "b").select(F.col("from").alias("a"), F.col("into").alias("b"))
                      .where("a <> b").distinct(), "links")
    return labels
