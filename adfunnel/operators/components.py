"""Connected components of a bipartite graph, as iterated DataFrame joins.

Left nodes (devices) carry a label, initially themselves. Each round, every
right node (an ID number) takes the smallest label among its left
neighbours, then every left node takes the smallest label among its right
neighbours, and finally the label of its label when that is smaller (pointer
jumping, which shortens long chains geometrically). Labels only decrease and
always name a node of the same component, so when a round changes nothing
each component carries its smallest left node as label. Only edges and one label
per node are ever shuffled: no pairs of neighbours are generated, so a node
with a huge degree costs one partially aggregated group, not a quadratic
blow-up. Every round is checkpointed to ``spark.checkpoint.dir``, which cuts
the lineage and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_checkpoint_dir(spark) -> str:
    """The session's reliable checkpoint folder; iterative jobs cut lineage there."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Component label (smallest left node) of every left and every right node.

    ``edges`` holds (left, right) pairs without NULLs. Returns
    ``(left_labels, right_labels)`` with columns (node, label).
    """
    require_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct().checkpoint(eager=True)
    labels = e.select(F.col("l").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint(eager=True)
    while True:  # labels only fall, so this ends
        right_labels = (
            e.join(labels, e["l"] == labels["node"])
            .groupBy("r")
            .agg(F.min("label").alias("label"))
        )
        spread = (
            e.join(right_labels, "r")
            .groupBy(F.col("l").alias("node"))
            .agg(F.min("label").alias("label"))
        )
        # Pointer jumping: a label is itself a left node; adopt that node's label when smaller.
        via = spread.select(F.col("node").alias("via"), F.col("label").alias("via_label"))
        new = (
            spread.join(via, spread["label"] == via["via"], "left")
            .select("node", F.least("label", F.coalesce("via_label", "label")).alias("label"))
            .checkpoint(eager=True)
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") < F.col("old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    right_labels = (
        e.join(labels, e["l"] == labels["node"])
        .groupBy(F.col("r").alias("node"))
        .agg(F.min("label").alias("label"))
    )
    return labels, right_labels
