"""Connected components of a link table, by least labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b): the least node that it can reach.

    Nodes without links are not listed. Each round takes the least label among neighbours
    and then that label's own label, so that the rounds grow with the logarithm of a
    chain's length. Labels are checkpointed each round; only a count reaches the driver.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")).checkpoint()
    changed = labels.limit(1).count()
    while changed:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        least = labels.join(near, labels["node"] == near["a"]).select("node", F.col("component").alias("was"), F.least("component", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("beyond"))
        new = least.join(jump, "label").select("node", F.least("label", "beyond").alias("component"), "was").checkpoint()
        changed = new.where(F.col("component") != F.col("was")).count()
        labels = new.select("node", "component")
    return labels
