"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinari.llm.exchange import settled
from opinari.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (columns ``a`` and ``b``); the smallest node names a component.

    In each round every node takes the smallest label among its neighbours and then the label
    of that label, so labels spread in long strides. Rounds are checkpointed to the shared folder.
    """
    shared_dir(links.sparkSession)
    both = settled(links.select(F.explode(F.expr("array(struct(a, b), struct(b as a, a as b))")).alias("end")).select("end.*"))
    labels = settled(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near")))
        lower = labels.join(near, labels.node == near.a).select("node", "label", F.least("label", "near").alias("lower"))
        onward = labels.select(F.col("node").alias("lower"), F.col("label").alias("onward"))
        least = F.least("lower", "onward")
        moved = settled(lower.join(onward, "lower").select("node", least.alias("label"), (least < F.col("label")).alias("moved")))
        labels = moved.select("node", "label")
        if moved.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
