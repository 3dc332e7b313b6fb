"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of ``links(a, b)``.

    ``component`` is the smallest node reachable. In each round every node takes the least
    label among its own and its neighbours', and then the label of that label. A node with
    very many links costs one row for each task before the shuffle.
    """
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    links = checkpointed(links.where("a <> b").select(both.alias("link")).select("link.*").distinct())
    labels = checkpointed(links.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component")
    ))
    while True:
        seen = links.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        least = seen.union(labels).groupBy("node").agg(F.min("component").alias("near"), F.max("component").alias("far"))
        target = labels.select(F.col("node").alias("near"), "component")
        moved = checkpointed(least.join(target, "near").select("node", "component", (F.col("far") > F.col("component")).alias("open")))
        labels = moved.select("node", "component")
        if moved.where("open").isEmpty():
            return labels
