"""Positions of rows in a total order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricforge.llm.storage import stored


def positions(df: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Add position, from 0 on, of each row in its group by ``order`` (NULL first), and size, the group's rows.

    Rows are dealt out by ranges and numbered within their range; what a group has in
    earlier ranges is added, from a table of one row for each range and group.
    A group of any size is spread over many tasks.  Rows that are equal in all of
    ``order`` get positions in no fixed order.
    """
    keys = [F.col(c).asc_nulls_first() for c in [*groups, *order]]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    ranged = stored(ranged, "ranges").withColumn("_range", F.shiftright("_at", 33))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*groups, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    counts = counts.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(groups)], F.col("_range").alias("_r"), "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_n").over(Window.partitionBy(*groups)).alias("size"))
    same = F.col("_range") == F.col("_r")
    for i, c in enumerate(groups):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    position = (F.col("_at") - F.col("_first") + F.col("_before")).alias("position")
    return ranged.join(counts, same).select(*df.columns, position, "size")
