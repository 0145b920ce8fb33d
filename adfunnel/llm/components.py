"""Connected components of a graph whose groups may be of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.shared import stored


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links``; the label is the smallest node of its component.

    ``links`` holds pairs (a, b) of non-null longs. Each round a node takes the
    smallest label among its neighbours, and then the label that its new label's node
    has, which halves long chains. Labels only fall, so the rounds end. What joins a
    hot label is written out first: a small table is then broadcast, and of a large one
    Spark can split the hot partition.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, F.col("a") == F.col("node")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        lower = stored(lower, "labels")
        via = lower.select(F.col("node").alias("via"), F.col("label").alias("via_label"))
        jumped = lower.join(via, F.col("label") == F.col("via")).select(
            "node", "old", F.least("label", "via_label").alias("label")
        )
        jumped = stored(jumped, "labels")
        labels = jumped.select("node", "label")
        if jumped.where("label < old").isEmpty():
            return labels
