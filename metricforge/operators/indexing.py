"""Dense row indexes without a single-task ranking window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_index(df: DataFrame, by: str, name: str = "idx") -> DataFrame:
    """Number the rows of each ``by`` group 0 .. n-1.

    Rows are numbered within their partition, and each partition's first
    number per group is the running count of the earlier partitions (a table
    of partitions x groups).  No task ever holds more than one input
    partition.  ``df`` should be checkpointed first so that a recomputed
    partition keeps its row order.
    """
    base = df.checkpoint().withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    counts = base.groupBy("_pid", by).agg(F.count("*").alias("_cnt"))
    w = Window.partitionBy(by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).drop("_cnt")
    local = F.row_number().over(Window.partitionBy("_pid", by).orderBy("_mid")) - 1
    return (base.withColumn("_local", local).join(offsets, ["_pid", by])
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_pid", "_mid", "_local", "_off"))
