"""Running totals over a global order without a single-task window.

The rows are range-partitioned by the order key; each partition computes
its own running totals, and the totals of all earlier partitions (one row
per partition) are added as an offset.  Work per task is one range
partition, however many rows there are in all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order: str, cols: list[str], descending: bool = False,
                   partitions: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over all rows at or before each row in
    ``order`` (rows must have distinct ``order`` values, e.g. after an
    aggregation by it)."""
    key = F.col(order).desc() if descending else F.col(order).asc()
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    parted = (df.repartitionByRange(n, key).sortWithinPartitions(key)
              .withColumn("_pid", F.spark_partition_id()))
    # range bounds come from a deterministic sample and the order values are
    # distinct, so a recomputed partition has the same rows: caching suffices
    parted = parted.cache()
    local_w = Window.partitionBy("_pid").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    totals = parted.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    off_w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(off_w), F.lit(0)).alias(f"_o_{c}")
                                      for c in cols])
    out = parted.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, *[(F.col(f"_o_{c}") + F.sum(c).over(local_w)).alias(prefix + c) for c in cols])
