"""Connected components of an edge list, as repeated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.session import shared_root


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``src``, ``dst``) with the smallest node of its component.

    Each round lets every node take the smallest label among its neighbours
    and then jumps each label to its own label (pointer jumping), which
    halves path lengths. Labels are checkpointed to the shared checkpoint
    folder every round, so lineage stays short and a lost executor only
    repeats the current round. Returns ``node``, ``component``.
    """
    shared_root(spark)
    e = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
        .checkpoint()
    )
    labels = (
        e.groupBy(F.col("src").alias("node"))
        .agg(F.min("dst").alias("m"))
        .select("node", F.least("node", "m").alias("component"))
        .checkpoint()
    )
    while True:
        seen = labels.select(F.col("node").alias("dst"), F.col("component").alias("c"))
        best = e.join(seen, "dst").groupBy(F.col("src").alias("node")).agg(F.min("c").alias("c"))
        step = labels.join(best, "node", "left").select(
            "node",
            F.col("component").alias("before"),
            F.least("component", F.coalesce("c", "component")).alias("component"),
        )
        hop = step.select(F.col("node").alias("component"), F.col("component").alias("up"))
        jumped = (
            step.join(hop, "component", "left")
            .select(
                "node",
                F.least("component", F.coalesce("up", "component")).alias("component"),
                "before",
            )
            .withColumn("moved", F.col("component") != F.col("before"))
            .checkpoint()
        )
        labels = jumped.select("node", "component")
        if jumped.filter("moved").limit(1).count() == 0:
            return labels
