"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import write_new_table


def _written(rows: DataFrame) -> DataFrame:
    return write_new_table(rows, new_work_dir(rows.sparkSession, "components"))


def _led_to_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) with the components of ``links``: what a node has among smaller ones is linked to the smallest of these instead.

    Groups whose nodes are all linked over many others thus keep about one link per node.
    """
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).filter("node <> near")
    least = down.withColumn("low", F.min("near").over(Window.partitionBy("node")))
    return least.select(F.explode(F.array("node", "near")).alias("a"), F.col("low").alias("b")).filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node of ``links(a, b)``: root is the smallest node it can reach.

    Nodes are of any type with an order, structs included.  Each step gives
    every node the smallest label around it and then the label of that label,
    so the steps grow with the logarithm of the longest path.  A node with
    many links costs one pre-aggregated row per task.
    """
    fewer = _written(_led_to_smallest(links))
    edges = fewer.union(fewer.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = _written(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
    while True:
        seen = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("root").alias("near"))
        hooked = labels.join(seen, labels.node == seen.a).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        # A root that learned of a smaller label passes it on to all that point to it.
        lower = hooked.groupBy(F.col("old").alias("via")).agg(F.min("root").alias("low"))
        jumped = hooked.join(lower, hooked.old == lower.via).select("node", "old", F.least("root", "low").alias("root"))
        up = jumped.select(F.col("node").alias("via"), F.col("root").alias("top"))
        labels = _written(jumped.join(up, jumped.root == up.via).select(
            "node", F.col("top").alias("root"), (F.col("top") < F.col("old")).alias("moved")))
        if not labels.filter("moved").limit(1).count():
            return labels.select("node", "root")
        labels = labels.select("node", "root")
