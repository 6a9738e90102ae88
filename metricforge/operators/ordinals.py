"""The k-th event of every key in order of time, without sorting all events of a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Widths of the time ranges that are counted, in microseconds, each within the one before: a day, a minute, 10 ms, 1 us.
WIDTHS = (86_400_000_000, 60_000_000, 10_000, 1)


def kth_time(events: DataFrame, ranks: DataFrame, key: str, at: str = "at") -> DataFrame:
    """Columns of ``key`` and ``at``: the microsecond of the key's k-th event.

    ``events`` has one row for each key, ``at`` (microseconds) and count n, ``ranks`` the key and k from 1 on; a key with
    fewer than k events has no row.  Events are counted by ranges of time; only those in the range
    that holds the k-th are then counted by finer ranges.  A key has at most a few thousand
    ranges at once (or its number of days), however many events it has.
    """
    events = events.join(ranks, key)
    for width in WIDTHS:
        events = events.withColumn("_range", F.floor(F.col(at) / width))
        so_far = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
        ranges = events.groupBy(key, "_range", "k").agg(F.sum("n").alias("_n")).withColumn("_total", F.sum("_n").over(so_far))
        holds = ranges.where((F.col("_total") >= F.col("k")) & (F.col("_total") - F.col("_n") < F.col("k")))
        holds = holds.select(key, "_range", (F.col("k") - F.col("_total") + F.col("_n")).alias("k"))
        events = holds if width == 1 else events.drop("k").join(holds, [key, "_range"])
    return events.select(key, F.col("_range").alias(at))
