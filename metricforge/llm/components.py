"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricforge.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Columns node and root for every node of ``links`` (a long, b long); root is the least node it reaches.

    Each step gives a node the least label around it and then follows that
    label to its own.  Both steps aggregate before they shuffle, so a node
    with very many links is no bottleneck.  Links and labels stay distributed.
    """
    both = stored(links.select("a", "b").unionAll(links.select(F.col("b"), F.col("a"))).toDF("node", "other").distinct(), "links")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "labels")
    while True:
        near = both.join(labels.toDF("other", "root"), "other").groupBy("node").agg(F.min("root").alias("near"))
        hooked = labels.join(near, "node").select("node", "root", F.least("root", "near").alias("near"))
        beyond = labels.select(F.col("node").alias("near"), F.col("root").alias("beyond"))
        moved = stored(hooked.join(beyond, "near", "left").select(
            "node", F.least("near", "beyond").alias("root"), (F.least("near", "beyond") < F.col("root")).alias("moved")), "labels")
        labels = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return labels
